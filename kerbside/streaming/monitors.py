"""Streaming jobs that maintain the monitoring tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.chat import feedback
from kerbside.operators.polls import monitoring
from kerbside.operators.polls.arrivals import poll_times
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.landing import repartition_small_scan
from kerbside.sources.scratch import cached
from kerbside.streaming.runner import start, with_heartbeat


def count_arrivals(
    lake: Lakehouse, polls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count polls and arrivals per stop and minute.

    Each poll is stored once and the windows affected by a micro-batch are recomputed from the
    stored rows, so duplicate polls and replayed batches are not double-counted.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            monitoring.count_arrivals_per_poll(repartition_small_scan(batch_df))
        ) as incoming_df:
            result = lake.append_new(tables.POLL_SIZES, incoming_df)
            in_range_df = lake.read(tables.POLL_SIZES, result.partitions).filter(
                result.times
            )
            affected_df = in_range_df.join(
                incoming_df, list(tables.MINUTE_COUNTS.key), "left_semi"
            )
            lake.upsert(
                tables.MINUTE_COUNTS, monitoring.count_polls_per_minute(affected_df)
            )

    return start("count_arrivals", lake, polls, process_batch, interval)


def watch_freshness(
    lake: Lakehouse,
    polls: DataFrame,
    load_stops: Callable[[], DataFrame],
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each stop's latest poll time and recompute freshness for all stops on every trigger."""

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = lake.read(tables.STOP_FRESHNESS).filter(
            "last_poll_at IS NOT NULL"
        )
        times_df = existing_df.selectExpr("stop_id", "last_poll_at").union(
            poll_times(repartition_small_scan(batch_df))
        )
        latest_df = times_df.groupBy("stop_id").agg(
            expr("max(last_poll_at) AS last_poll_at")
        )
        lake.replace(
            tables.STOP_FRESHNESS,
            monitoring.compute_freshness(latest_df, load_stops(), settings),
        )

    return start(
        "watch_freshness", lake, with_heartbeat(polls), process_batch, interval
    )


def count_votes(
    lake: Lakehouse, vote_log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count votes per channel and hour. The state store grows by one row per group."""
    counts = feedback.count_hourly_feedback(feedback.validate_feedback(vote_log))
    return start(
        "count_votes",
        lake,
        counts,
        lambda df: lake.upsert(tables.HOURLY_VOTES, df),
        interval,
    )
