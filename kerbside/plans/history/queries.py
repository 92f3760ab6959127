"""Queries over historical poll facts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.times import HOUR_S
from kerbside.jobs import scoring
from kerbside.operators.history import headways, passages, rollups
from kerbside.plans.extract import REPLAY_SETTINGS, Extract
from kerbside.settings import Settings
from kerbside.sources import tables

TRAIN_BEFORE = datetime(2026, 9, 15, tzinfo=UTC)


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return Extract(spark, folder).read("arrival_history")


def headway_observed(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Compute each line's median minutes between samples for weekdays and weekends."""
    return headways.compute_observed_frequencies(
        headways.sightings(_read_history(spark, folder)), settings
    )


def headway_approx(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Estimate each line's observed frequency with a fixed-size sketch."""
    return headways.compute_approx_frequencies(
        headways.sightings(_read_history(spark, folder)), settings
    )


def headway_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List each bus sample with the time since the line's previous sample."""
    return headways.compute_sample_gaps(
        headways.sightings(_read_history(spark, folder))
    )


def headway_warmup(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Report how long each line took to reach the minimum sample size for a frequency estimate."""
    return headways.compute_warmup(
        headways.sightings(_read_history(spark, folder)), settings
    )


def history_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate row keys in the history."""
    return rollups.duplicate_keys(_read_history(spark, folder))


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append history by quarter-hour, compact it, and report daily totals and before/after file counts."""
    data = Extract(spark, folder)
    table = tables.POLL_HISTORY
    history = data.read("arrival_history")
    quarter_hour_expr = f"pmod(unix_seconds(ingested_at), {HOUR_S}) DIV {HOUR_S // 4}"
    for quarter_hour in range(4):
        data.lake.append(table, history.filter(f"{quarter_hour_expr} = {quarter_hour}"))
    files_before = data.lake.files_per_day(table).selectExpr(
        "day AS poll_date", "files AS files_before"
    )
    data.lake.compact(table)
    files_after = data.lake.files_per_day(table).selectExpr(
        "day AS poll_date", "files AS files_after"
    )
    daily_totals = rollups.compute_daily_control_totals(data.lake.read(table))
    return daily_totals.join(files_before, "poll_date").join(files_after, "poll_date")


def eta_slot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the next two buses that the serving table would have shown at each poll."""
    return rollups.build_slot_history(_read_history(spark, folder))


def line_status_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the history into service status per line and five-minute window."""
    return rollups.aggregate_line_status(_read_history(spark, folder))


def wait_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate wait time percentiles per line and day type."""
    return rollups.compute_wait_percentiles(_read_history(spark, folder))


def bus_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each bus's actual arrival time at each stop from successive ETAs."""
    return passages.detect_passages(_read_history(spark, folder)).drop("on_working_day")


def passage_headways(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Measure each line's headway between buses that pass the same stop."""
    return passages.compute_line_headways(
        passages.detect_passages(_read_history(spark, folder)), settings
    )


def eta_correction_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a bias correction model on the operator's ETAs and predict actual waits for later buses."""
    data = Extract(spark, folder)
    scoring.correct_etas(data.lake, data.read("arrival_history"), train_before)
    return data.lake.read(tables.ETA_PREDICTIONS)
