"""Queries over stops, lines, calendars and route shapes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.literals import literal
from kerbside.jobs import catalog as catalog_jobs
from kerbside.jobs import exports
from kerbside.operators.network import catalog, connectivity, served, shapes, stop_names
from kerbside.operators.network.feed_checks import build_feed_report
from kerbside.plans.extract import REPLAY_SETTINGS, Extract
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.scratch import staged

POLL_LIST_OVERRIDES = {
    "default": "",
    "only_commas": " , ,",
    "manual": " 207, ,114,207 ",
}


def catalog_bootstrap(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Run the daily catalog job and return its table of stops, lines and directions."""
    data = Extract(spark, folder, settings)
    catalog_jobs.load_catalog(data.lake, data.feed, settings)
    return data.lake.read(tables.STOP_LINES)


def catalog_stops_dim(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Load the stop dimension with stop numbers, coordinates and an in-scope flag."""
    data = Extract(spark, folder, settings)
    catalog_jobs.load_stops(data.lake, data.feed, settings)
    return data.lake.read(tables.STOPS)


def catalog_lines_dim(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Load the line dimension with labels, headsigns and an in-scope flag."""
    data = Extract(spark, folder, settings)
    catalog_jobs.load_lines(data.lake, data.catalog, settings)
    return data.lake.read(tables.LINES)


def served_stops_seed(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Load the in-scope combinations of stop, line and direction served by the operator."""
    data = Extract(spark, folder, settings)
    catalog_jobs.load_served_stops(
        data.lake, data.feed_replies, data.feed, data.stops, data.lines
    )
    return data.lake.read(tables.SERVED_STOPS)


def service_calendar_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each date's day type from the operator's calendar, falling back to the GTFS calendar."""
    data = Extract(spark, folder)
    catalog_jobs.load_calendar(data.lake, data.feed_replies, data.feed)
    return data.lake.read(tables.SERVICE_CALENDAR)


def poll_list_resolve(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Export the default list of stops to poll and return the resolved list for each override."""
    data = Extract(spark, folder, settings)
    exports.export_poll_list(data.lake, data.stops)
    poll_lists = (
        catalog.build_poll_list(data.stops, override).selectExpr(
            f"{literal(name)} AS list_name", "*"
        )
        for name, override in POLL_LIST_OVERRIDES.items()
    )
    return reduce(DataFrame.union, poll_lists)


def gtfs_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the GTFS records that the catalog load would skip or drop."""
    return build_feed_report(Extract(spark, folder).feed)


def served_vs_gtfs_diff(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """List in-scope mismatches between the operator's served stops and the GTFS schedule."""
    data = Extract(spark, folder, settings)
    return served.find_schedule_differences(data.served, data.catalog)


def path_direction_check(spark: SparkSession, folder: str) -> DataFrame:
    """Verify for each line that the operator's paths 1 and 2 map to directions 0 and 1."""
    data = Extract(spark, folder)
    return served.infer_path_directions(data.feed_replies, data.stop_lines)


def stop_name_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich GTFS stop names with the operator's names and addresses."""
    data = Extract(spark, folder)
    return stop_names.build_search_catalog(data.stops, data.feed_replies)


def stop_name_index(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Index in-scope stops by name."""
    return stop_names.build_name_index(Extract(spark, folder, settings).stops)


def stop_map_features(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Export each in-scope stop as a map marker with the lines that serve it."""
    data = Extract(spark, folder, settings)
    markers = staged(stop_names.build_map_markers(data.stops, data.stop_lines))
    exports.export_stop_markers(data.lake, markers)
    return markers


def shape_clip(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Clip each route shape to its first contiguous section within the map zone."""
    return shapes.clip_shapes(
        shapes.build_polylines(Extract(spark, folder).feed.shapes), settings.zone
    )


def shape_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each route shape by dropping points too close to the last retained point."""
    return shapes.simplify_shapes(
        shapes.build_polylines(Extract(spark, folder).feed.shapes)
    )


def route_shapes_extract(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Export one clipped, simplified polyline per label and direction for in-scope lines."""
    data = Extract(spark, folder, settings)
    lines = catalog.build_line_dimension(data.catalog, settings)
    exports.export_route_shapes(data.lake, data.feed, lines, settings)
    return data.lake.read(tables.ROUTE_SHAPES)


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the network's connected components to identify isolated lines."""
    return connectivity.find_connected_components(Extract(spark, folder).stop_lines)


def rides_from_interchange(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of rides from the best-connected stop to every other stop."""
    return connectivity.count_rides_from_busiest_stop(Extract(spark, folder).stop_lines)
