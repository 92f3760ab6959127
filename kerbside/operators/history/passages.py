"""Infer actual bus arrivals at stops (passages) from ETAs that count down to zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    utc_date,
)
from kerbside.operators.common.sizing import estimate_num_partitions
from kerbside.operators.common.timeline import with_previous_time
from kerbside.settings import Settings

# Session timeout: a longer gap between sightings of a bus starts a new approach.
APPROACH_GAP_S = 180
# An approach counts as a passage if its final ETA is at or below this threshold.
ARRIVAL_THRESHOLD_S = 60
# Longer gaps between passages are treated as polling outages, not service gaps.
MAX_HEADWAY_MINUTES = 60

_BUS_AT_STOP_KEY = ["stop_id", "line_id", "bus_id"]


def detect_passages(facts: DataFrame) -> DataFrame:
    """Return one row per approach of a bus to a stop that ended in an arrival.

    Each sighting starts as its own approach. Approaches are sessionized within each day and then
    merged across midnight, so a bus's sightings can be partitioned by day. The partition count
    scales with the input size.
    """
    num_partitions = estimate_num_partitions(facts)
    single_sightings = (
        facts.filter(
            "map_ok AND line_id IS NOT NULL AND bus_id IS NOT NULL AND eta_seconds >= 0"
        )
        .selectExpr("*", f"{utc_date('datetime_polling')} AS day")
        .repartition(num_partitions, *_BUS_AT_STOP_KEY, "day")
        .groupBy(*_BUS_AT_STOP_KEY, "day", expr("datetime_polling AS first_seen_at"))
        .agg(
            expr("min(eta_seconds) AS first_eta_seconds"),
            expr("min(direction_id) AS direction_id"),
            expr("bool_or(day_type = 'LA') AS on_working_day"),
        )
        .selectExpr(
            "*",
            "first_seen_at AS last_seen_at",
            "first_eta_seconds AS last_eta_seconds",
            "1L AS sightings",
        )
    )
    has_arrived = f"last_eta_seconds <= {ARRIVAL_THRESHOLD_S}"
    # Approaches away from midnight are already complete, so those with no arrival can be dropped.
    is_near_midnight = (
        f"{utc_date(add_seconds('first_seen_at', -APPROACH_GAP_S))} < day"
        f" OR {utc_date(add_seconds('last_seen_at', APPROACH_GAP_S))} > day"
    )
    daily_approaches = _sessionize_approaches(
        single_sightings, [*_BUS_AT_STOP_KEY, "day"]
    )
    candidates = daily_approaches.filter(
        f"{has_arrived} OR {is_near_midnight}"
    ).repartition(num_partitions, *_BUS_AT_STOP_KEY)
    approaches = _sessionize_approaches(candidates, _BUS_AT_STOP_KEY)
    return approaches.filter(has_arrived).selectExpr(
        *_BUS_AT_STOP_KEY,
        "first_seen_at",
        "direction_id",
        "first_eta_seconds",
        "sightings",
        f"{add_seconds('last_seen_at', 'last_eta_seconds')} AS passed_at",
        "on_working_day",
    )


def _sessionize_approaches(approaches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive approaches per key that are at most ``APPROACH_GAP_S`` seconds apart."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_seen_at"
    gap_micros = micros_between(
        f"lag(last_seen_at) OVER ({window_spec})", "first_seen_at"
    )
    return (
        approaches.selectExpr(
            "*", f"{gap_micros} > {APPROACH_GAP_S * MICROS_PER_SECOND} AS is_new"
        )
        .selectExpr(
            "*",
            f"count_if(is_new) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS chain",
        )
        .groupBy(*keys, "chain")
        .agg(
            expr("min(first_seen_at) AS first_seen_at"),
            expr("min_by(first_eta_seconds, first_seen_at) AS first_eta_seconds"),
            expr("min_by(on_working_day, first_seen_at) AS on_working_day"),
            expr("max(last_seen_at) AS last_seen_at"),
            expr("max_by(last_eta_seconds, last_seen_at) AS last_eta_seconds"),
            expr("min(direction_id) AS direction_id"),
            expr("sum(sightings) AS sightings"),
        )
        .drop("chain")
    )


def compute_line_headways(
    passages: DataFrame, settings: Settings, *extra_group_cols: str
) -> DataFrame:
    """Compute the exact median headway per line, in minutes.

    A headway is the gap between consecutive buses at the same stop in the same direction. An exact
    median is cheap here: it stores one counter per distinct value, and whole-second gaps of up to
    an hour have low cardinality.
    """
    passages_with_direction = passages.filter("direction_id IS NOT NULL")
    median_minutes = f"median(gap_micros) / {MICROS_PER_MINUTE}"
    return (
        with_previous_time(
            passages_with_direction, ["stop_id", "line_id", "direction_id"], "passed_at"
        )
        .selectExpr("*", f"{micros_between('previous_at', 'passed_at')} AS gap_micros")
        .filter(f"gap_micros <= {MAX_HEADWAY_MINUTES * MICROS_PER_MINUTE}")
        .groupBy("line_id", *extra_group_cols)
        .agg(
            expr("count(*) AS gaps"),
            expr("count(DISTINCT stop_id) AS stops"),
            expr(
                f"if(count(*) >= {settings.min_headway_samples}, {median_minutes}, NULL) AS headway_min"
            ),
        )
    )


def compute_window_headways(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute the headways shown to riders: ``compute_line_headways`` per ``day_window``."""
    day_window_expr = (
        "CASE on_working_day WHEN true THEN 'weekday' WHEN false THEN 'weekend' END"
    )
    passages = detect_passages(facts).selectExpr(
        "*", f"{day_window_expr} AS day_window"
    )
    return compute_line_headways(passages, settings, "day_window").filter(
        "day_window IS NOT NULL"
    )
