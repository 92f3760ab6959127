"""Build the stop search catalog, name index and map markers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer
from kerbside.functions.text import is_not_blank, non_blank, trim_whitespace
from kerbside.operators.network.catalog import with_line_labels
from kerbside.operators.network.served import parse_stop_lists


def build_search_catalog(stops: DataFrame, replies: DataFrame) -> DataFrame:
    """Enrich each stop with the operator's latest name and address, preferring the GTFS name."""
    latest_non_null_template = """(max(struct(ingested_at, ingest_id, position, {0} AS text))
        FILTER (WHERE {0} IS NOT NULL)).text AS {0}"""
    operator_stops = (
        parse_stop_lists(replies)
        .selectExpr(
            "ingested_at", "ingest_id", "posexplode(stops) AS (position, entry)"
        )
        .selectExpr(
            "*",
            f"{integer('entry.stop', 'BIGINT')} AS stop_id",
            f"{non_blank('entry.name')} AS api_name",
            f"{non_blank('entry.postalAddress')} AS address",
        )
        .groupBy("stop_id")
        .agg(
            expr(latest_non_null_template.format("api_name")),
            expr(latest_non_null_template.format("address")),
        )
    )
    return stops.join(operator_stops, "stop_id", "left").selectExpr(
        "stop_id",
        f"coalesce({non_blank('stop_name')}, api_name) AS stop_name",
        f"""CASE WHEN {is_not_blank("stop_name")} THEN 'gtfs'
                 WHEN api_name IS NOT NULL THEN 'api'
                 ELSE 'none' END AS name_source""",
        "api_name",
        "address",
    )


def get_named_zone_stops(stops: DataFrame) -> DataFrame:
    """Return the in-scope stops that have a non-blank name, with that name trimmed."""
    return stops.filter(f"in_scope AND {is_not_blank('stop_name')}").selectExpr(
        "stop_id",
        f"{trim_whitespace('stop_name')} AS stop_name",
        "stop_lat",
        "stop_lon",
    )


def build_name_index(stops: DataFrame) -> DataFrame:
    """Group in-scope stops by upper-cased name, returning the lowest-ID stop and the stop count."""
    return (
        get_named_zone_stops(stops)
        .groupBy(expr("upper(stop_name) AS name_key"))
        .agg(
            expr("min(struct(stop_id, stop_name, stop_lat, stop_lon)) AS first_stop"),
            expr("count(*) AS stop_count"),
        )
        .selectExpr("name_key", "first_stop.*", "stop_count")
    )


def build_map_markers(stops: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Return each in-scope stop with its line labels and a serialized GeoJSON Feature."""
    return with_line_labels(stops.filter("in_scope"), stop_lines).selectExpr(
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "line_labels",
        "size(line_labels) AS line_count",
        """to_json(struct(
            'Feature' AS type,
            struct('Point' AS type, array(stop_lon, stop_lat) AS coordinates) AS geometry,
            struct(
                CAST(stop_id AS STRING) AS stop_id,
                coalesce(stop_name, '') AS stop_name,
                line_labels AS lines) AS properties)) AS feature""",
    )
