"""Build the catalog of stops and lines from the GTFS feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.geo import metres_from_centre
from kerbside.functions.literals import literal
from kerbside.functions.numbers import integer, number, stop_number
from kerbside.functions.text import WHITESPACE, is_not_blank, non_blank
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.settings import Settings
from kerbside.sources.gtfs import GtfsFeed


@dataclass(frozen=True)
class Catalog:
    """Reference tables used to enrich poll data."""

    stops: DataFrame
    lines: DataFrame
    stop_lines: DataFrame


def build_stop_dimension(feed_stops: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per stop number, with its coordinates and whether it is in the zone.

    Duplicates are resolved by keeping the row whose raw string values sort first. If either
    coordinate is non-blank but cannot be parsed, both are set to null.
    """
    numbered_stops = feed_stops.selectExpr(
        "*", f"{stop_number('stop_id')} AS number"
    ).filter("number IS NOT NULL")
    dedup_order = (
        "stop_id, ifnull(stop_name, ''), ifnull(stop_lat, ''), ifnull(stop_lon, '')"
    )
    distance = metres_from_centre("lat", "lon", settings.zone)
    return (
        first_per_key(numbered_stops, ["number"], dedup_order)
        .selectExpr("*", f"{number('stop_lat')} AS lat", f"{number('stop_lon')} AS lon")
        .selectExpr(
            "number AS stop_id",
            "nullif(stop_name, '') AS stop_name",
            f"if(lon IS NULL AND {is_not_blank('stop_lon')}, NULL, lat) AS stop_lat",
            f"if(lat IS NULL AND {is_not_blank('stop_lat')}, NULL, lon) AS stop_lon",
            "CAST(NULL AS STRING) AS direction_text",
            f"coalesce({distance} <= {literal(settings.zone.radius_m)}, false) AS in_scope",
            f"{literal(settings.loaded_on())} AS catalog_loaded_at",
        )
    )


def get_in_scope_stop_ids(stops: DataFrame) -> DataFrame:
    """Return the ``stop_id`` of every stop in the zone."""
    return stops.filter("in_scope").selectExpr("stop_id")


def line_labels(routes: DataFrame) -> DataFrame:
    """Return one row per line with its display label, falling back to the line ID."""
    return (
        routes.filter(is_not_blank("route_id"))
        .groupBy(expr("route_id AS line_id"))
        .agg(
            expr(
                f"coalesce(min({non_blank('route_short_name')}), route_id) AS line_label"
            )
        )
    )


def derive_line_names(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each line's label and most frequent headsign per direction.

    ``name_a`` is the headsign for direction 0 and ``name_b`` for direction 1.
    """
    mode_template = (
        "(min(struct(-count, headsign)) FILTER (WHERE direction = {})).headsign"
    )
    headsigns = (
        trips.groupBy(
            expr("route_id AS line_id"),
            expr(f"{integer('direction_id')} AS direction"),
            expr(f"{non_blank('trip_headsign')} AS headsign"),
        )
        .count()
        .filter("headsign IS NOT NULL")
        .groupBy("line_id")
        .agg(
            expr(f"{mode_template.format(0)} AS name_a"),
            expr(f"{mode_template.format(1)} AS name_b"),
        )
    )
    return line_labels(routes).join(headsigns, "line_id", "left")


def build_stop_line_graph(feed: GtfsFeed, settings: Settings) -> DataFrame:
    """Return one row per scheduled stop, line and direction, flagging stops where a trip starts."""
    trips = (
        feed.trips.filter(is_not_blank("trip_id"))
        .selectExpr(
            "trip_id",
            "route_id AS line_id",
            f"{integer('direction_id')} AS direction_id",
        )
        .filter("direction_id IN (0, 1)")
        .distinct()
    )
    stops = (
        feed.stops.selectExpr("stop_id", f"{stop_number('stop_id')} AS number")
        .filter("number IS NOT NULL")
        .distinct()
    )
    stop_times = join_lookup(feed.stop_times, trips, ["trip_id"], "inner")
    edges = (
        join_lookup(stop_times, stops, ["stop_id"], "inner")
        .groupBy("number", "line_id", "direction_id")
        .agg(expr(f"bool_or({integer('stop_sequence')} <=> 1) AS is_terminus"))
    )
    return join_lookup(
        edges, line_labels(feed.routes), ["line_id"], "inner"
    ).selectExpr(
        "number AS stop_id",
        "line_id",
        "line_label",
        "is_terminus",
        "direction_id",
        f"{literal(settings.loaded_on())} AS catalog_loaded_at",
    )


def build_line_dimension(catalog: Catalog, settings: Settings) -> DataFrame:
    """Return the catalog's lines, flagging those that serve an in-scope stop."""
    in_scope_lines = (
        join_lookup(
            catalog.stop_lines,
            get_in_scope_stop_ids(catalog.stops),
            ["stop_id"],
            "left_semi",
        )
        .selectExpr("line_id", "true AS calls_in_zone")
        .distinct()
    )
    return catalog.lines.join(in_scope_lines, "line_id", "left").selectExpr(
        "line_id",
        "line_label",
        "name_a",
        "name_b",
        "calls_in_zone IS NOT NULL AS in_scope",
        f"{literal(settings.loaded_on())} AS catalog_loaded_at",
    )


def with_line_labels(stops: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Add ``line_labels``: the sorted labels of the lines serving each stop, or an empty array."""
    labels = stop_lines.groupBy("stop_id").agg(
        expr("sort_array(collect_set(line_label)) AS line_labels")
    )
    return stops.join(labels, "stop_id", "left").withColumn(
        "line_labels", expr("coalesce(line_labels, array())")
    )


def build_poll_list(stops: DataFrame, override: str = "") -> DataFrame:
    """Return the stops to poll: the comma-separated override if given, else all in-scope stops.

    The IDs are collected into one row because the poller expects a single line of text.
    """
    override_ids = [
        stop_id for token in override.split(",") if (stop_id := token.strip(WHITESPACE))
    ]
    if override_ids:
        return stops.sparkSession.sql(
            "SELECT true AS is_manual, CAST(:count AS BIGINT) AS stop_count, :ids AS stop_ids",
            args={"count": len(override_ids), "ids": ",".join(override_ids)},
        )
    return (
        get_in_scope_stop_ids(stops)
        .selectExpr(
            "count(*) AS stop_count", "sort_array(collect_list(stop_id)) AS ids"
        )
        .selectExpr(
            "false AS is_manual",
            "stop_count",
            "array_join(CAST(ids AS ARRAY<STRING>), ',') AS stop_ids",
        )
    )
