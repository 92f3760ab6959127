"""File exports for the poller, the map and other teams."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.errors import EmptyResultError
from kerbside.operators.network import shapes
from kerbside.operators.network.catalog import build_poll_list
from kerbside.operators.polls.redaction import redact_payloads
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.scratch import staged


def export_poll_list(lake: Lakehouse, stops: DataFrame, override: str = "") -> None:
    """Write the stops to poll as one line of text.

    Raises:
        EmptyResultError: If there are no stops to poll. The previous list is left unchanged.
    """
    poll_list = build_poll_list(stops, override).filter("stop_count > 0")
    lake.replace(tables.POLL_LIST, poll_list, allow_empty=False)


def export_stop_markers(lake: Lakehouse, markers: DataFrame) -> int:
    """Write the stop markers as newline-delimited GeoJSON Features and return the count."""
    return lake.replace(tables.STOP_MARKERS, markers)


def export_route_shapes(
    lake: Lakehouse, feed: GtfsFeed, lines: DataFrame, settings: Settings
) -> int:
    """Write one polyline per label and direction for the lines in the zone and return the count.

    Raises:
        EmptyResultError: If no trip belongs to a line in the zone.
    """
    candidates = staged(shapes.find_shape_candidates(feed.trips, lines))
    if candidates.isEmpty():
        raise EmptyResultError("no trip belongs to a line in the zone")
    route_shapes = shapes.select_route_shapes(feed.shapes, candidates, settings.zone)
    return lake.replace(tables.ROUTE_SHAPES, route_shapes)


def export_redacted_payloads(lake: Lakehouse, sources: dict[str, DataFrame]) -> int:
    """Write the given reply tables' payloads with credentials redacted and return the count."""
    tagged_dfs = (
        df.withColumn("source_table", lit(name)) for name, df in sources.items()
    )
    replies = reduce(DataFrame.unionByName, tagged_dfs)
    return lake.replace(tables.REDACTED_PAYLOADS, redact_payloads(replies))
