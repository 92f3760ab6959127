"""Queries over raw API responses, derived poll facts and polling health."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import EmptyResultError
from kerbside.functions.literals import literal, literals
from kerbside.jobs import exports, ingest, next_bus
from kerbside.operators.polls import (
    arrivals,
    facts,
    labels,
    monitoring,
    observations,
    replies,
)
from kerbside.plans.extract import EARLIER_RUN_OFFSET, REPLAY_SETTINGS, Extract
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.scratch import staged

FIRST_LOAD_BEFORE = datetime(2026, 10, 24, tzinfo=UTC)

_METRIC_SCHEMA = "metric STRING, value BIGINT"
_RUN_SCHEMA = """run_no INT, polls_read BIGINT, inserted BIGINT, total_rows BIGINT,
    high_water_mark TIMESTAMP"""


def _create_report_df(
    spark: SparkSession, rows: list[tuple], columns: str
) -> DataFrame:
    structs = ", ".join(
        f"CAST(struct({literals(row)}) AS STRUCT<{columns}>)" for row in rows
    )
    return spark.sql(f"SELECT inline(array({structs}))")


def tables_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables, load bronze, rerun table creation, and report table sizes."""
    data = Extract(spark, folder)
    next_bus.create_tables(data.lake)
    ingest.append_polls(data.lake, data.read("raw_arrivals"))
    next_bus.create_tables(data.lake)
    return next_bus.get_table_sizes(data.lake)


def bronze_poll_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append successful polls to bronze, quarantine failed calls, and return the bronze table."""
    data = Extract(spark, folder)
    ingest.ingest_polls(data.lake, data.read("raw_arrivals"))
    return data.lake.read(tables.BRONZE_POLLS)


def failed_poll_calls(spark: SparkSession, folder: str) -> DataFrame:
    """List arrival API calls that were rejected or got no response, with the stop and failure reason."""
    return replies.failed_calls(Extract(spark, folder).read("raw_arrivals"))


def bronze_envelope_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append responses from all sources to one bronze table, with source and content hash."""
    data = Extract(spark, folder)
    ingest.ingest_replies(data.lake, data.read("raw_arrivals"), data.read("raw_feeds"))
    return data.lake.read(tables.BRONZE_REPLIES)


def silver_observations_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load observations with UTC poll times and resolved lines, deduplicated by key."""
    data = Extract(spark, folder)
    next_bus.append_observations(data.lake, data.resolved)
    return data.lake.read(tables.OBSERVATIONS)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine polls and arrivals that produce no observation, with the rejection reason."""
    data = Extract(spark, folder)
    next_bus.quarantine_rejects(data.lake, data.resolved)
    return data.lake.read(tables.QUARANTINE).drop("ingested_at")


def silver_incremental_append(
    spark: SparkSession, folder: str, first_load_before: datetime = FIRST_LOAD_BEFORE
) -> DataFrame:
    """Run an initial silver load, an incremental load and a rerun with no new data, and report each."""
    data = Extract(spark, folder)
    raw_arrivals = data.read("raw_arrivals")
    initial_filter = f"ingested_at < {literal(first_load_before)}"
    run_metrics = []
    for run_no, batch_filter in enumerate(
        [initial_filter, f"NOT {initial_filter}", None], start=1
    ):
        if batch_filter:
            ingest.append_polls(data.lake, raw_arrivals.filter(batch_filter))
        result = next_bus.load_silver(
            data.lake, data.stored_catalog, keep_rejects=False
        )
        total_rows, watermark = next_bus.get_row_count_and_watermark(
            data.lake, tables.OBSERVATIONS
        )
        run_metrics.append(
            (run_no, result.polls_read, result.inserted, total_rows, watermark)
        )
    return _create_report_df(spark, run_metrics, _RUN_SCHEMA)


def medallion_full_run(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Run the full next-bus pipeline, rerun the per-minute transform, and return summary metrics."""
    data = Extract(spark, folder, settings)
    next_bus.run_pipeline(data.lake, data.feed, data.read("raw_arrivals"), settings)
    rerun_result = next_bus.transform(data.lake, settings)
    rerun_metrics = _create_report_df(
        spark, [("second_run_inserted", rerun_result.inserted)], _METRIC_SCHEMA
    )
    return next_bus.summarize_pipeline(data.lake).union(rerun_metrics)


def tables_query_by_name(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Register the tables in Spark SQL, load them twice, and query them by name to summarize each line."""
    # Use a separate session to avoid table name collisions with the caller's session.
    data = Extract(spark.newSession(), folder, settings)
    data.lake.name_in_sql(next_bus.PIPELINE_TABLES)
    raw_arrivals = data.read("raw_arrivals")
    initial_settings = replace(settings, as_of=settings.now() - EARLIER_RUN_OFFSET)
    with suppress(EmptyResultError):
        initial_batch = raw_arrivals.filter(
            f"ingested_at < {literal(initial_settings.now())}"
        )
        next_bus.run_pipeline(data.lake, data.feed, initial_batch, initial_settings)
    next_bus.run_pipeline(data.lake, data.feed, raw_arrivals, settings)
    return staged(next_bus.summarize_lines(data.spark), spark)


def silver_arrives_load(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Append denormalized poll facts, including polls with no bus and arrivals with unknown lines."""
    data = Extract(spark, folder, settings)
    catalog, served_stops, calendar = run_concurrently(
        spark,
        lambda: data.stored_catalog,
        lambda: data.stored_served,
        lambda: data.stored_calendar,
    )
    data.lake.append_new(
        tables.POLL_FACTS,
        facts.build_poll_facts(data.polls, catalog, served_stops, calendar),
    )
    return data.lake.read(tables.POLL_FACTS)


def arrival_direction_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten arrivals and resolve their line and direction from the label and headsign."""
    data = Extract(spark, folder)
    return arrivals.resolve_arrivals(data.polls, data.stored_catalog)


def line_resolution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which lookup resolves the arrivals for each line label."""
    data = Extract(spark, folder)
    return labels.build_resolution_report(data.polls, data.catalog)


def stop_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """List the label-to-line mappings reported by the live API at each stop, and when they were seen."""
    return labels.extract_reported_labels(Extract(spark, folder).polls)


def line_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each label's current background and text colour from the polls."""
    return labels.get_latest_label_colours(Extract(spark, folder).polls)


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find observation key collisions caused by concatenating fields without separators."""
    return observations.find_key_collisions(Extract(spark, folder).resolved)


def payload_secret_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Export all payloads with credentials redacted."""
    data = Extract(spark, folder)
    sources = {name: data.read(name) for name in ("raw_arrivals", "raw_feeds")}
    exports.export_redacted_payloads(data.lake, sources)
    return data.lake.read(tables.REDACTED_PAYLOADS)


def latest_poll_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each stop's latest poll into arrivals, with ETAs in minutes."""
    return monitoring.get_latest_arrivals(Extract(spark, folder).unparsed_polls)


def recent_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent polls as a liveness check."""
    return monitoring.get_recent_polls(Extract(spark, folder).unparsed_polls)


def poll_round_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls, successes, failures and arrivals per minute of polling."""
    return monitoring.count_calls_per_minute(
        Extract(spark, folder).read_texts("raw_arrivals")
    )


def api_quota_daily(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Compare each day's actual and projected API calls with the quota."""
    data = Extract(spark, folder, settings)
    return monitoring.compute_quota_usage(
        data.read("raw_arrivals"), data.read("raw_feeds"), settings
    )


def poll_cadence_report(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Compare each stop's actual polling interval with the target."""
    return monitoring.compute_poll_cadence(Extract(spark, folder).polls, settings)


def poll_outages(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """List every period in which a stop's data was stale."""
    return monitoring.detect_outages(Extract(spark, folder).polls, settings)


def fresh_coverage(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Compute the share of in-scope stops with fresh data for each minute."""
    data = Extract(spark, folder, settings)
    return monitoring.compute_coverage(data.polls, data.stops, settings)
