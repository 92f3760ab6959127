"""Operator-reported stops for each line, which take precedence over the GTFS schedule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer
from kerbside.functions.text import is_not_blank, non_blank
from kerbside.operators.common.json_objects import flatten_arrays
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.network.catalog import Catalog, get_in_scope_stop_ids
from kerbside.operators.polls.replies import LATEST_FIRST_ORDER, parse_valid_replies

STOP_LINE_KEY = ["stop_id", "line_id", "direction_id"]

_STOP_LIST_FIELDS = "data ARRAY<STRUCT<stops ARRAY<STRUCT<stop STRING, name STRING, postalAddress STRING>>>>"


def parse_stop_lists(replies: DataFrame) -> DataFrame:
    """Parse each valid line_stops reply into a ``stops`` array in route order."""
    return parse_valid_replies(replies, "line_stops", _STOP_LIST_FIELDS).selectExpr(
        "resource_key",
        "ingested_at",
        "ingest_id",
        f"{flatten_arrays('body.data.stops')} AS stops",
    )


def _get_latest_path_stops(replies: DataFrame) -> DataFrame:
    """Explode the latest stop list for each line and path into one row per entry.

    ``stop_id`` is null for unparseable entries, repeat occurrences of a stop, and the single
    placeholder row produced for an empty list.
    """
    line_id = "left(resource_key, length(resource_key) - 2)"
    path_replies = replies.filter(
        f"right(resource_key, 2) IN (':1', ':2') AND {is_not_blank(line_id)}"
    )
    return (
        first_per_key(
            parse_stop_lists(path_replies), ["resource_key"], LATEST_FIRST_ORDER
        )
        .selectExpr(
            f"{line_id} AS line_id",
            "if(endswith(resource_key, '1'), 1, 2) AS path",
            "stops.name AS names",
            f"transform(stops.stop, stop -> {integer('stop', 'BIGINT')}) AS numbers",
        )
        .selectExpr("*", "posexplode_outer(numbers) AS (position, number)")
        .selectExpr(
            "line_id",
            "path",
            "position",
            "if(array_position(numbers, number) = position + 1, number, NULL) AS stop_id",
            "get(names, position) AS listed_name",
        )
    )


def build_served_stops(
    replies: DataFrame, stops: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per in-scope stop, line and direction that the operator serves.

    Path 1 maps to direction 0. In the operator's convention direction 0 runs toward ``name_b``,
    so ``name_a`` and ``name_b`` are swapped relative to the line dimension.
    """
    in_scope_stops = join_lookup(
        _get_latest_path_stops(replies), stops.filter("in_scope"), ["stop_id"], "inner"
    )
    line_names = lines.selectExpr(
        "line_id", "line_label", "name_a AS toward_0", "name_b AS toward_1"
    )
    return join_lookup(in_scope_stops, line_names, ["line_id"]).selectExpr(
        "CAST(stop_id AS STRING) AS stop_id",
        "line_id",
        "path - 1 AS direction_id",
        "coalesce(line_label, line_id) AS line_label",
        f"coalesce({non_blank('stop_name')}, {non_blank('listed_name')}, '') AS stop_name",
        "stop_lat",
        "stop_lon",
        "direction_text",
        "toward_1 AS name_a",
        "toward_0 AS name_b",
        "position = 0 AS is_terminus",
        "catalog_loaded_at",
    )


def find_schedule_differences(served_stops: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the in-scope (stop, line, direction) keys where operator and GTFS data differ."""
    operator_stops = served_stops.selectExpr(
        "CAST(stop_id AS BIGINT) AS stop_id",
        "line_id",
        "direction_id",
        "is_terminus AS starts",
    )
    scheduled_stops = join_lookup(
        catalog.stop_lines,
        get_in_scope_stop_ids(catalog.stops),
        ["stop_id"],
        "left_semi",
    )
    return (
        operator_stops.join(scheduled_stops, STOP_LINE_KEY, "full")
        .filter("starts IS DISTINCT FROM is_terminus")
        .selectExpr(
            *STOP_LINE_KEY,
            """CASE WHEN is_terminus IS NULL THEN 'operator_only'
                    WHEN starts IS NULL THEN 'gtfs_only'
                    ELSE 'terminus' END AS difference""",
        )
    )


def infer_path_directions(replies: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Match each line and path to the GTFS direction with which it shares the most stops."""
    scheduled_directions = stop_lines.groupBy("line_id", "stop_id").agg(
        expr("bool_or(direction_id = 0) AS in_0"),
        expr("bool_or(direction_id = 1) AS in_1"),
    )
    return (
        join_lookup(
            _get_latest_path_stops(replies),
            scheduled_directions,
            ["line_id", "stop_id"],
        )
        .groupBy("line_id", "path")
        .agg(
            expr("count(stop_id) AS listed_stops"),
            expr("count_if(in_0) AS shared_0"),
            expr("count_if(in_1) AS shared_1"),
        )
        .selectExpr(
            "*",
            """CASE WHEN shared_0 > shared_1 THEN 0
                    WHEN shared_1 > shared_0 THEN 1 END AS best_direction""",
            """CASE WHEN best_direction IS NULL THEN 'undecided'
                    WHEN best_direction = path - 1 THEN 'confirmed'
                    ELSE 'reversed' END AS verdict""",
        )
    )
