"""The three jobs that maintain the serving table keyed by stop, line and direction.

The daily job determines which rows exist and owns the catalogue columns. The arrivals job runs
every minute and owns the arrival and frequency columns. The alerts job runs every five minutes
and owns the alert columns. Each job updates only its own columns, so they can run in any order
or concurrently.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from kerbside.functions.literals import literal
from kerbside.jobs import catalog as catalog_jobs
from kerbside.jobs.frequencies import refresh_frequencies
from kerbside.jobs.ingest import ingest_replies
from kerbside.jobs.integrity import require_unique_keys, require_tables_exist
from kerbside.operators.common.keyed import merge_columns
from kerbside.operators.network.feed_checks import require_directions
from kerbside.operators.polls.facts import build_poll_facts
from kerbside.operators.polls.replies import (
    IS_ALERTS_CALL,
    IS_ARRIVALS_CALL,
    filter_accepted_polls,
)
from kerbside.operators.serving import alerts, stop_line
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse
from kerbside.streaming.runner import run_incremental, with_heartbeat

SERVING_TABLE = tables.STOP_LINE_SERVICE

# Defaults for new rows until the job that owns the column has run; other columns default to null.
_INITIAL_VALUES = {
    "freq_sample_size_weekday": 0,
    "freq_sample_size_weekend": 0,
    "alert_active": False,
}


def run_daily(lake: Lakehouse, feed: GtfsFeed, settings: Settings) -> dict[str, int]:
    """Reload the network from the GTFS feed and bronze, and sync the serving rows with it.

    Raises:
        InvalidFeedError: If no trip has a direction. Raised before anything is written.
    """
    require_tables_exist(lake, tables.BRONZE_REPLIES)
    require_directions(feed.trips)
    return catalog_jobs.load_catalog(lake, feed, settings) | _load_services(
        lake, feed, settings
    )


def _load_services(
    lake: Lakehouse, feed: GtfsFeed, settings: Settings
) -> dict[str, int]:
    replies = lake.read(tables.BRONZE_REPLIES)
    stops = lake.read(tables.STOPS)
    lines = lake.read(tables.LINES)
    served_count, date_count = run_concurrently(
        lake.spark,
        lambda: catalog_jobs.load_served_stops(lake, replies, feed, stops, lines),
        lambda: catalog_jobs.load_calendar(lake, replies, feed),
    )
    sync_serving_rows(lake, lake.read(tables.SERVED_STOPS), settings)
    return {"served": served_count, "dates": date_count}


def run_arrivals(
    lake: Lakehouse,
    replies: DataFrame,
    settings: Settings,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Store poll facts from the replies and merge arrivals and frequencies into the serving table.

    Args:
        lake: The lakehouse. The daily job must have run at least once.
        replies: Bronze replies, which may overlap with those of earlier runs.
        settings: Configuration for the run.
        history: Historical poll facts that predate these tables, to include in the frequencies.
    """
    require_tables_exist(lake, tables.SERVED_STOPS, tables.SERVICE_CALENDAR)
    served_stops = lake.read(tables.SERVED_STOPS)
    calendar = lake.read(tables.SERVICE_CALENDAR)
    polls = filter_accepted_polls(replies)
    facts = build_poll_facts(
        polls, catalog_jobs.stored_catalog(lake), served_stops, calendar
    )
    append_result = lake.append_new(tables.POLL_FACTS, facts)

    # Read the facts back from the table to include any written by an earlier, interrupted run.
    stored_facts = lake.read(tables.POLL_FACTS, append_result.partitions).filter(
        append_result.times
    )
    all_facts = (
        stored_facts
        if history is None
        else history.unionByName(stored_facts.selectExpr(*history.columns))
    )
    refresh_frequencies(lake, all_facts, settings)
    merge_arrivals(lake, served_stops, stored_facts, settings)
    return {"facts": append_result.inserted}


def run_alerts(
    lake: Lakehouse, replies: DataFrame, lines: DataFrame, settings: Settings
) -> dict[str, int]:
    """Store the latest alerts and merge each line's active alert into its serving rows."""
    alert_count = store_alerts(lake, replies, lines)
    keys = lake.read(SERVING_TABLE).selectExpr(*SERVING_TABLE.key)
    _merge_into_serving_table(
        lake,
        alerts.with_alerts(keys, lake.read(tables.ALERTS), settings),
        alerts.ALERT_COLUMNS,
    )
    return {"alerts": alert_count}


def run_arrivals_incremental(
    lake: Lakehouse, settings: Settings, history: DataFrame | None = None
) -> dict[str, int]:
    """Apply ``run_arrivals`` to unprocessed bronze replies, including late-arriving ones."""
    require_tables_exist(lake, tables.SERVED_STOPS, tables.SERVICE_CALENDAR)
    reply_stream = with_heartbeat(
        lake.stream(tables.BRONZE_REPLIES).filter(IS_ARRIVALS_CALL)
    )
    reports = run_incremental(
        "merge_arrivals",
        lake,
        reply_stream,
        lambda batch: run_arrivals(lake, batch, settings, history),
    )
    return {"facts": sum(report["facts"] for report in reports)}


def run_alerts_incremental(lake: Lakehouse, settings: Settings) -> dict[str, int]:
    """Apply ``run_alerts`` to unprocessed bronze replies, including late-arriving ones."""
    lines = catalog_jobs.stored_catalog(lake).lines
    reply_stream = with_heartbeat(
        lake.stream(tables.BRONZE_REPLIES).filter(IS_ALERTS_CALL)
    )
    reports = run_incremental(
        "merge_alerts",
        lake,
        reply_stream,
        lambda batch: run_alerts(lake, batch, lines, settings),
    )
    return reports[-1]


def run_all(
    lake: Lakehouse,
    feed: GtfsFeed,
    landed_replies: Collection[DataFrame],
    settings: Settings,
    history: DataFrame | None = None,
) -> dict[str, int]:
    """Build the full serving table from landed replies. Safe to rerun after a failure."""
    require_directions(feed.trips)
    ingest_report, catalog_report = run_concurrently(
        lake.spark,
        lambda: ingest_replies(lake, *landed_replies),
        lambda: catalog_jobs.load_catalog(lake, feed, settings),
    )
    report = ingest_report | catalog_report | _load_services(lake, feed, settings)
    report |= run_arrivals_incremental(lake, settings, history)
    report |= run_alerts_incremental(lake, settings)
    require_unique_keys(lake, SERVING_TABLE)
    return report


def sync_serving_rows(
    lake: Lakehouse, served_stops: DataFrame, settings: Settings
) -> None:
    """Insert and delete serving rows to match ``served_stops``, and update the catalogue columns."""
    updates = stop_line.with_day_type(
        served_stops, lake.read(tables.SERVICE_CALENDAR), settings
    )
    updates = stop_line.with_arrivals(
        updates, lake.read(tables.LEADING_FACTS), settings
    )
    _merge_into_serving_table(
        lake, updates, stop_line.CATALOG_COLUMNS, insert=True, delete=True
    )


def merge_arrivals(
    lake: Lakehouse, served_stops: DataFrame, facts: DataFrame, settings: Settings
) -> None:
    """Merge poll facts into the serving table. Older or duplicate facts have no effect."""
    stored_facts = lake.read(tables.LEADING_FACTS)
    candidates = stored_facts.unionByName(facts.selectExpr(*stored_facts.columns))
    lake.replace(tables.LEADING_FACTS, stop_line.select_top_facts(candidates))

    updates = stop_line.with_arrivals(
        served_stops, lake.read(tables.LEADING_FACTS), settings
    )
    updates = stop_line.with_frequencies(updates, lake.read(tables.LINE_FREQUENCIES))
    _merge_into_serving_table(
        lake,
        updates,
        stop_line.ARRIVAL_COLUMNS + stop_line.FREQUENCY_COLUMNS,
        insert=True,
    )


def store_alerts(lake: Lakehouse, replies: DataFrame, lines: DataFrame) -> int:
    """Overwrite each feed's alerts with its latest snapshot and return the row count.

    The snapshots are stored too: an empty snapshot produces no alert rows, so nothing else would
    show that it supersedes an older, late-arriving one.
    """
    candidates = lake.read(tables.ALERT_SNAPSHOTS).unionByName(
        alerts.parse_snapshots(replies)
    )
    lake.replace(tables.ALERT_SNAPSHOTS, alerts.get_latest_snapshots(candidates))
    return lake.replace(
        tables.ALERTS, alerts.explode_alerts(lake.read(tables.ALERT_SNAPSHOTS), lines)
    )


def _merge_into_serving_table(
    lake: Lakehouse,
    updates: DataFrame,
    update_columns: Collection[str],
    insert: bool = False,
    delete: bool = False,
) -> None:
    input_columns = set(updates.columns)
    source = updates.selectExpr(
        *(
            (
                name
                if name in input_columns
                else f"{literal(_INITIAL_VALUES.get(name))} AS {name}"
            )
            for name in SERVING_TABLE.columns
        )
    )

    def apply_merge(target: DataFrame) -> DataFrame:
        return merge_columns(
            target,
            source,
            SERVING_TABLE.key,
            update_columns,
            insert=insert,
            delete=delete,
        )

    lake.update(SERVING_TABLE, apply_merge)
