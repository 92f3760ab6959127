"""Time gaps between consecutive events per key.

A window partitioned only by key would sort the full history of the busiest stop or line in a
single task. Instead, each key's events are partitioned into time buckets that are sorted
independently, and only the bucket boundaries are combined afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.times import HOUR_S, micros_between, time_bucket_start, utc_date


def with_previous_time(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_at``, the timestamp of the key's previous event, or null for the first."""
    return _with_adjacent_time(
        events, keys, time_col, ", ".join([time_col, *tiebreakers]), "previous_at"
    )


def with_next_time(events: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``next_at``, the timestamp of the key's next event, or null for the last."""
    return _with_adjacent_time(events, keys, time_col, f"{time_col} DESC", "next_at")


def _with_adjacent_time(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: str,
    output_col: str,
) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}"
    hour_window = f"{partition_by}, _hour ORDER BY {order_by}"
    full_hour_window = (
        f"{hour_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    bucketed = events.selectExpr(
        "*", f"{time_bucket_start(time_col, HOUR_S)} AS _hour"
    ).selectExpr(
        "*",
        f"lag({time_col}) OVER ({hour_window}) AS {output_col}",
        f"last({time_col}) OVER ({full_hour_window}) AS _hour_end",
    )
    boundary_events = bucketed.filter(f"{output_col} IS NULL").withColumn(
        output_col, expr(f"lag(_hour_end) OVER ({partition_by} ORDER BY {order_by})")
    )
    return (
        bucketed.filter(f"{output_col} IS NOT NULL")
        .union(boundary_events)
        .drop("_hour", "_hour_end")
    )


def count_daily_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Count ``events`` by key, UTC day and ``gap_micros`` since the previous event.

    The day's first event has a null gap. ``last_at`` is the latest event time in the group.
    Each day is computed independently, so it can be stored and overwritten separately.
    """
    previous_time = f"lag({time_col}) OVER (PARTITION BY {', '.join(keys)}, day ORDER BY {time_col})"
    return (
        events.selectExpr(*keys, time_col, f"{utc_date(time_col)} AS day")
        .selectExpr("*", f"{micros_between(previous_time, time_col)} AS gap_micros")
        .groupBy(*keys, "day", "gap_micros")
        .agg(expr("count(*) AS events"), expr(f"max({time_col}) AS last_at"))
    )


def fill_cross_day_gaps(daily_gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill in gaps across day boundaries; only each key's first event keeps a null gap.

    The result stays small regardless of event count: a key's gaps sum to the time span covered,
    so a day has at most 416 distinct whole-second gaps and ten years about 25,000. An exact
    ``percentile`` weighted by ``events`` therefore needs little memory.
    """
    previous_last_at = f"""max(last_at) OVER (
        PARTITION BY {", ".join(keys)} ORDER BY day
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    cross_day_gap = micros_between(previous_last_at, "last_at")
    return daily_gaps.selectExpr(
        *keys, f"coalesce(gap_micros, {cross_day_gap}) AS gap_micros", "events"
    )
