"""Observed frequency: the median time between consecutive samples of a line's buses.

Sightings are deduplicated across stops to one sample per line, bus and minute, keeping the earliest
timestamp. Weekdays and weekends are measured separately. With many polled stops, this metric
reflects the polling rate more than the timetable; cross-check it with
``passages.compute_line_headways``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.times import (
    DAY_S,
    MICROS_PER_MINUTE,
    MINUTE_S,
    micros_between,
    add_seconds,
    time_bucket_start,
)
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.common.timeline import (
    fill_cross_day_gaps,
    count_daily_gaps,
    with_previous_time,
)
from kerbside.operators.network.service_calendar import day_window
from kerbside.settings import Settings

LINE_WINDOW_KEY = ["line_id", "day_window"]
DAY_WINDOWS = ("weekday", "weekend")
WARMUP_S = DAY_S
# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000


def sightings(facts: DataFrame) -> DataFrame:
    """Select the poll facts that have a bus, a known line and a known day type."""
    return (
        facts.filter("map_ok AND line_id IS NOT NULL AND bus_id IS NOT NULL")
        .selectExpr(
            "line_id",
            f"{day_window('day_type')} AS day_window",
            "bus_id",
            "datetime_polling AS observed_at",
        )
        .filter("day_window IS NOT NULL")
    )


def reduce_to_samples(bus_sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings into samples. Can be reapplied to combine samples across batches."""
    return (
        bus_sightings.groupBy(
            *LINE_WINDOW_KEY,
            "bus_id",
            expr(f"{time_bucket_start('observed_at', MINUTE_S)} AS minute"),
        )
        .agg(expr("min(observed_at) AS observed_at"), expr("count(*) AS source_rows"))
        .drop("minute")
    )


def compute_daily_gaps(bus_sightings: DataFrame) -> DataFrame:
    """Compute a daily histogram of gaps between samples per line and day window."""
    return count_daily_gaps(
        reduce_to_samples(bus_sightings), LINE_WINDOW_KEY, "observed_at"
    )


def frequencies(daily_gaps: DataFrame, settings: Settings) -> DataFrame:
    """Compute the sample size and, if sufficient, the exact median gap per line and day window."""
    median_exprs, size_exprs = [], []
    for window in DAY_WINDOWS:
        sample_size = f"sum(if(day_window = '{window}', events, 0))"
        median = (
            f"percentile(if(day_window = '{window}', gap_micros, NULL), 0.5, events)"
        )
        median_exprs.append(
            f"if({sample_size} >= {settings.min_headway_samples}, {median} / {MICROS_PER_MINUTE}, NULL)"
            f" AS freq_observed_{window}_min"
        )
        size_exprs.append(f"{sample_size} AS freq_sample_size_{window}")
    # Repartition by line so the window function and the aggregation share one shuffle.
    gaps = fill_cross_day_gaps(daily_gaps.repartition("line_id"), LINE_WINDOW_KEY)
    return gaps.groupBy("line_id").agg(*map(expr, median_exprs + size_exprs))


def compute_observed_frequencies(
    bus_sightings: DataFrame, settings: Settings
) -> DataFrame:
    """Compute ``frequencies`` directly from sightings."""
    return frequencies(compute_daily_gaps(bus_sightings), settings)


def compute_sample_gaps(bus_sightings: DataFrame) -> DataFrame:
    """Return each sample with the minutes since the previous one for its line and day window."""
    return with_previous_time(
        reduce_to_samples(bus_sightings), LINE_WINDOW_KEY, "observed_at", ["bus_id"]
    ).selectExpr(
        "* EXCEPT (previous_at)",
        f"{micros_between('previous_at', 'observed_at')} / {MICROS_PER_MINUTE} AS gap_minutes",
    )


def compute_approx_frequencies(
    bus_sightings: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the approximate median gap per line and day window using a fixed-size sketch."""
    median = f"percentile_approx(gap_minutes, 0.5, {QUANTILE_ACCURACY})"
    return (
        compute_sample_gaps(bus_sightings)
        .groupBy(*LINE_WINDOW_KEY)
        .agg(
            expr("count(*) AS sample_size"),
            expr(
                f"if(count(*) >= {settings.min_headway_samples}, {median}, NULL) AS headway_min"
            ),
        )
    )


def compute_warmup(bus_sightings: DataFrame, settings: Settings) -> DataFrame:
    """Report when each line and day window had enough samples, and whether it took under a day."""
    min_samples = settings.min_headway_samples
    all_samples = reduce_to_samples(bus_sightings)
    warmup_times = (
        first_per_key(all_samples, LINE_WINDOW_KEY, "observed_at", min_samples)
        .groupBy(*LINE_WINDOW_KEY)
        .agg(
            expr("min(observed_at) AS first_observed_at"),
            expr(
                f"if(count(*) = {min_samples}, max(observed_at), NULL) AS gate_reached_at"
            ),
        )
    )
    warmup_count = (
        f"count_if(observed_at < {add_seconds('first_observed_at', WARMUP_S)})"
    )
    return (
        join_lookup(all_samples, warmup_times, LINE_WINDOW_KEY)
        .groupBy(*LINE_WINDOW_KEY)
        .agg(
            expr("count(*) AS observations"),
            expr("min(first_observed_at) AS first_observed_at"),
            expr("min(gate_reached_at) AS gate_reached_at"),
            expr(f"{warmup_count} AS warmup_observations"),
            expr(f"{warmup_count} >= {min_samples} AS ready_after_warmup"),
        )
    )
