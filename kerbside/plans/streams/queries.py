"""Queries that run each streaming job to completion on an extract."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.times import utc_date
from kerbside.jobs.ingest import ingest_replies
from kerbside.jobs.stop_line import run_daily
from kerbside.operators.polls.replies import filter_accepted_polls
from kerbside.operators.serving.alerts import ALERT_COLUMNS, get_known_line_ids
from kerbside.operators.serving.stop_line import ARRIVAL_COLUMNS
from kerbside.plans.extract import REPLAY_SETTINGS, Extract
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.streaming import alerts, arrivals, monitors


def _read_poll_stream(data: Extract) -> DataFrame:
    return filter_accepted_polls(data.stream("raw_arrivals"))


def stream_poll_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw polls to the bronze table exactly once."""
    data = Extract(spark, folder)
    arrivals.ingest_polls(data.lake, data.stream("raw_arrivals")).awaitTermination()
    return data.lake.read(tables.BRONZE_POLLS).selectExpr(
        "ingest_id",
        "ingested_at",
        f"{utc_date('ingested_at')} AS ingested_date",
        "request_stop_id",
        "payload_json",
    )


def stream_silver_arrivals(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Transform polls into bus facts and store them, deduplicated by row key."""
    data = Extract(spark, folder, settings)
    polls = _read_poll_stream(data)
    arrivals.store_bus_facts(
        data.lake, polls, lambda: data.stored_catalog
    ).awaitTermination()
    return data.lake.read(tables.BUS_FACTS)


def stream_gold_eta(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Incrementally update the next-bus table; an empty poll clears the arrivals for its stop."""
    data = Extract(spark, folder, settings)
    polls = _read_poll_stream(data)
    arrivals.serve_next_bus(
        data.lake, polls, lambda: data.catalog, settings
    ).awaitTermination()
    return data.lake.read(tables.NEXT_BUS)


def stream_stop_line_service(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Run the daily job, then stream arrival and alert updates per stop, line and direction."""
    data = Extract(spark, folder, settings)
    ingest_replies(data.lake, data.read("raw_arrivals"), data.read("raw_feeds"))
    run_daily(data.lake, data.feed, settings)
    responses = data.lake.stream(tables.BRONZE_REPLIES)
    arrivals.serve_stop_lines(data.lake, responses, settings).awaitTermination()
    serving_df = data.lake.read(tables.STOP_LINE_SERVICE)
    return serving_df.selectExpr(
        *tables.STOP_LINE_SERVICE.key, *ARRIVAL_COLUMNS, *ALERT_COLUMNS
    )


def stream_arrivals_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count polls and arrivals per stop and minute."""
    data = Extract(spark, folder)
    monitors.count_arrivals(data.lake, _read_poll_stream(data)).awaitTermination()
    return data.lake.read(tables.MINUTE_COUNTS)


def stream_headway_refresh(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Refresh the observed frequency of the lines in each micro-batch of arrival history."""
    data = Extract(spark, folder, settings)
    facts = data.stream("arrival_history")
    arrivals.track_frequencies(data.lake, facts, settings).awaitTermination()
    return data.lake.read(tables.LINE_FREQUENCIES)


def stream_alerts_refresh(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Apply alert snapshots to the alert table and update each line's active alert."""
    data = Extract(spark, folder, settings)
    responses = data.stream("raw_feeds")
    line_ids = get_known_line_ids(data.feed.routes)
    alerts.track_alerts(
        data.lake, responses, lambda: line_ids, settings
    ).awaitTermination()
    return data.lake.read(tables.LINE_ALERTS)


def stream_stop_freshness(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Flag stops with no accepted poll within the staleness threshold."""
    data = Extract(spark, folder, settings)
    polls = _read_poll_stream(data)
    monitors.watch_freshness(
        data.lake, polls, lambda: data.stops, settings
    ).awaitTermination()
    return data.lake.read(tables.STOP_FRESHNESS)


def stream_feedback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count likes, dislikes and rejected records per channel and hour."""
    data = Extract(spark, folder)
    monitors.count_votes(data.lake, data.stream("feedback_log")).awaitTermination()
    return data.lake.read(tables.HOURLY_VOTES)
