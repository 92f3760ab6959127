"""Daily loads of the bus network's reference data."""

import logging

from pyspark.sql import DataFrame

from kerbside.functions.numbers import stop_number
from kerbside.jobs.integrity import require_tables_exist
from kerbside.operators.network import catalog as operators
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.network.feed_checks import require_directions
from kerbside.operators.network.served import build_served_stops
from kerbside.operators.network.service_calendar import build_service_calendar
from kerbside.operators.network.shapes import index_points
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def stored_catalog(lake: Lakehouse) -> Catalog:
    """Read the most recently loaded catalogue, or raise ``MissingTableError`` if there is none."""
    require_tables_exist(lake, tables.STOPS, tables.LINES, tables.STOP_LINES)
    return Catalog(
        lake.read(tables.STOPS), lake.read(tables.LINES), lake.read(tables.STOP_LINES)
    )


def load_catalog(lake: Lakehouse, feed: GtfsFeed, settings: Settings) -> dict[str, int]:
    """Overwrite the stop, line and stop-line tables and the list of stops to poll.

    Raises:
        InvalidFeedError: If any of the four required files is missing. Raised before any write.
    """
    graph = operators.build_stop_line_graph(feed, settings)
    report, edge_count = run_concurrently(
        lake.spark,
        lambda: load_stops(lake, feed, settings),
        lambda: lake.replace(tables.STOP_LINES, graph),
    )
    stops = lake.read(tables.STOPS)
    line_names = operators.derive_line_names(feed.routes, feed.trips)
    line_count, _ = run_concurrently(
        lake.spark,
        lambda: load_lines(
            lake, Catalog(stops, line_names, lake.read(tables.STOP_LINES)), settings
        ),
        lambda: lake.replace(tables.POLL_LIST, operators.build_poll_list(stops)),
    )
    return report | {"stop_lines": edge_count, "lines": line_count}


def load_stops(lake: Lakehouse, feed: GtfsFeed, settings: Settings) -> dict[str, int]:
    """Overwrite the stop dimension and return counts of stops and feed rows with no stop number."""
    lake.replace(tables.STOPS, operators.build_stop_dimension(feed.stops, settings))
    skipped_count = feed.stops.selectExpr(
        f"count_if({stop_number('stop_id')} IS NULL)"
    ).scalar()
    counts = lake.read(tables.STOPS).selectExpr(
        "count(*) AS stops", "count_if(in_scope) AS stops_in_scope"
    )
    report = counts.withColumn("skipped_stop_rows", skipped_count).first().asDict()
    log.info("loaded stops: %s", report)
    return report


def load_lines(lake: Lakehouse, catalog: Catalog, settings: Settings) -> int:
    """Overwrite the line dimension and return the row count."""
    return lake.replace(tables.LINES, operators.build_line_dimension(catalog, settings))


def load_served_stops(
    lake: Lakehouse,
    replies: DataFrame,
    feed: GtfsFeed,
    stops: DataFrame,
    lines: DataFrame,
) -> int:
    """Overwrite the served (stop, line, direction) combinations and return the row count.

    Raises:
        InvalidFeedError: If no trip has a direction. Raised before any write.
    """
    require_directions(feed.trips)
    return lake.replace(tables.SERVED_STOPS, build_served_stops(replies, stops, lines))


def load_calendar(lake: Lakehouse, replies: DataFrame, feed: GtfsFeed) -> int:
    """Overwrite the service calendar and return the number of dates with a day type."""
    return lake.replace(
        tables.SERVICE_CALENDAR, build_service_calendar(replies, feed.calendar)
    )


def load_shape_points(lake: Lakehouse, feed: GtfsFeed) -> int:
    """Overwrite the typed, ordered shape points, skipping malformed rows, and return the count."""
    return lake.replace(tables.SHAPE_POINTS, index_points(feed.shapes))
