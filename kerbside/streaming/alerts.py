"""Streaming job for alert snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.jobs.stop_line import store_alerts
from kerbside.operators.serving.alerts import with_alerts
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.streaming.runner import start, with_heartbeat


def track_alerts(
    lake: Lakehouse,
    replies: DataFrame,
    load_lines: Callable[[], DataFrame],
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """On every trigger, update the stored alerts and recompute each line's active alert."""

    def process_batch(batch_df: DataFrame) -> None:
        line_ids = load_lines().selectExpr("line_id")
        store_alerts(lake, batch_df, line_ids)
        lake.replace(
            tables.LINE_ALERTS,
            with_alerts(line_ids, lake.read(tables.ALERTS), settings),
        )

    return start("track_alerts", lake, with_heartbeat(replies), process_batch, interval)
