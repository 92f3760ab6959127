"""Queries for building the serving tables and answering rider lookups."""

from dataclasses import replace
from datetime import UTC, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.functions.literals import literal
from kerbside.jobs import next_bus as next_bus_jobs
from kerbside.jobs import stop_line as stop_line_jobs
from kerbside.jobs.catalog import load_served_stops
from kerbside.jobs.clock import refresh_clock
from kerbside.operators.network import shapes
from kerbside.operators.network.catalog import build_line_dimension
from kerbside.operators.network.served import STOP_LINE_KEY
from kerbside.operators.serving import (
    alerts,
    lookups,
    measures,
    next_bus,
    stop_line,
    stop_search,
)
from kerbside.plans.extract import EARLIER_RUN_OFFSET, REPLAY_SETTINGS, Extract
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.scratch import staged

# Offsets from the initial build at which the tables are refreshed, with no new data ingested.
IDLE_DURATIONS = (timedelta(minutes=2), timedelta(hours=1), timedelta(days=4, hours=14))


def _build_next_bus_board(
    data: Extract, settings: Settings, landed: str = "true"
) -> DataFrame:
    latest_times, catalog = run_concurrently(
        data.spark, lambda: data.latest_times(landed), lambda: data.stored_catalog
    )
    return next_bus.build_from_polls(
        latest_times, data.polls.filter(landed), catalog, settings
    )


def _build_service(data: Extract) -> None:
    raw_inputs = [data.read("raw_arrivals"), data.read("raw_feeds")]
    history = data.read("arrival_history")
    stop_line_jobs.run_all(data.lake, data.feed, raw_inputs, data.settings, history)


def gold_eta_rebuild(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Rebuild the next-bus table for every line at every polled stop."""
    data = Extract(spark, folder, settings)
    next_bus_jobs.rebuild_gold(data.lake, _build_next_bus_board(data, settings))
    return data.lake.read(tables.NEXT_BUS)


def gold_eta_partial_rebuild(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Incrementally update the next-bus table by stop in two runs, five minutes apart."""
    data = Extract(spark, folder, settings)
    earlier_settings = replace(settings, as_of=settings.now() - EARLIER_RUN_OFFSET)
    runs = [
        (earlier_settings, f"ingested_at < {literal(earlier_settings.now())}"),
        (settings, "true"),
    ]
    for run_no, (run_settings, predicate) in enumerate(runs, start=1):
        board = _build_next_bus_board(data, run_settings, predicate).withColumn(
            "written_by_run", lit(run_no)
        )
        next_bus_jobs.replace_stops(data.lake, board, tables.NEXT_BUS_BY_RUN)
    return data.lake.read(tables.NEXT_BUS_BY_RUN)


def gold_arrivals_merge(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Merge the next two buses per stop, line and direction into the serving table."""
    data = Extract(spark, folder, settings)
    facts = data.current_facts()
    stop_line_jobs.merge_arrivals(data.lake, data.stored_served, facts, settings)
    serving_df = data.lake.read(tables.STOP_LINE_SERVICE)
    return serving_df.selectExpr(*STOP_LINE_KEY, *stop_line.ARRIVAL_COLUMNS)


def gold_bus_positions(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Return map coordinates for each served stop and its next two buses."""
    data = Extract(spark, folder, settings)
    facts = data.current_facts(with_positions=True)
    return stop_line.get_bus_positions(
        data.stored_served, stop_line.select_top_facts(facts)
    )


def silver_alerts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the alerts from each feed's latest snapshot, one row per alert and line."""
    data = Extract(spark, folder)
    stop_line_jobs.store_alerts(
        data.lake, data.feed_replies, alerts.get_known_line_ids(data.feed.routes)
    )
    return data.lake.read(tables.ALERTS)


def gold_alerts_merge(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Run the alert job on a newly seeded serving table and return its alert columns."""
    data = Extract(spark, folder, settings)
    stop_line_jobs.sync_serving_rows(data.lake, data.served, settings)
    line_ids = alerts.get_known_line_ids(data.feed.routes)
    stop_line_jobs.run_alerts(data.lake, data.feed_replies, line_ids, settings)
    serving_df = data.lake.read(tables.STOP_LINE_SERVICE)
    return serving_df.selectExpr(*STOP_LINE_KEY, *alerts.ALERT_COLUMNS)


def gold_stop_line_build(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Build the full serving table from raw responses with the daily, arrivals and alert jobs."""
    data = Extract(spark, folder, settings)
    _build_service(data)
    return data.lake.read(tables.STOP_LINE_SERVICE)


def gold_clock_refresh(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Build the serving table and snapshot it after each of three refreshes with no new data."""
    data = Extract(spark, folder, settings)
    _build_service(data)
    snapshots = []
    for as_of in (settings.now() + offset for offset in IDLE_DURATIONS):
        refresh_clock(data.lake, replace(settings, as_of=as_of))
        snapshots.append(
            data.lake.read(tables.STOP_LINE_SERVICE).selectExpr(
                f"{literal(as_of)} AS as_of",
                *STOP_LINE_KEY,
                "updated_at",
                "eta_seconds_1",
                "is_stale",
                "day_type",
                *alerts.ALERT_COLUMNS,
            )
        )
    return reduce(DataFrame.union, snapshots)


def gold_daily_reseed(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Seed the serving table as of midnight UTC, reseed it as of now, and return the diff."""
    data = Extract(spark, folder, settings)
    midnight = datetime.combine(settings.now().astimezone(UTC), time(), UTC)
    snapshots = []
    for predicate in (f"ingested_at < {literal(midnight)}", "true"):
        responses = data.feed_replies.filter(predicate)
        load_served_stops(data.lake, responses, data.feed, data.stops, data.lines)
        stop_line_jobs.sync_serving_rows(
            data.lake, data.lake.read(tables.SERVED_STOPS), settings
        )
        snapshots.append(data.lake.read(tables.STOP_LINE_SERVICE))
    return stop_line.diff_served_stops(*snapshots)


def board_measures(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Return ETAs in minutes, today's frequency, the alert and a status for each serving row."""
    data = Extract(spark, folder, settings)
    return measures.build_business_view(data.full_service())


def board_badges(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Build a display card with rounded minutes and status badges for each serving row."""
    data = Extract(spark, folder, settings)
    return measures.build_display_cards(data.with_alerts(data.served_with_buses()))


def request_line_eta(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Look up the ETA for each requested line and stop."""
    data = Extract(spark, folder, settings)
    return lookups.line_etas(data.read("rider_requests"), data.served_with_buses())


def request_stop_board(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Look up the full arrivals board for each requested stop."""
    data = Extract(spark, folder, settings)
    return lookups.stop_boards(
        data.read("rider_requests"), _build_next_bus_board(data, settings)
    )


def request_stop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the scheduled lines for each stop board request, including unpolled stops."""
    data = Extract(spark, folder)
    return lookups.get_scheduled_lines(data.read("rider_requests"), data.catalog)


def request_stop_search(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """For each search request, find all stops whose name contains the search term."""
    data = Extract(spark, folder, settings)
    return stop_search.find_matching_stops(data.read("rider_requests"), data.stops)


def request_lines_by_name(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """List the lines serving each stop matched by a name search."""
    data = Extract(spark, folder, settings)
    return stop_search.find_lines_by_stop_name(
        data.read("rider_requests"), data.catalog
    )


def request_line_alert(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Look up the active alert for each requested line."""
    data = Extract(spark, folder, settings)
    return lookups.line_alerts(
        data.read("rider_requests"), data.with_alerts(data.served)
    )


def request_line_frequency(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Look up the service frequency for each requested line."""
    data = Extract(spark, folder, settings)
    return lookups.line_frequencies(
        data.read("rider_requests"), data.with_frequencies(data.served)
    )


def request_route_shape(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Look up the route polyline for each requested line and direction."""
    data = Extract(spark, folder, settings)
    lines = build_line_dimension(data.catalog, settings)
    candidates = staged(shapes.find_shape_candidates(data.feed.trips, lines))
    route_shapes = staged(
        shapes.select_route_shapes(data.feed.shapes, candidates, settings.zone)
    )
    return lookups.route_polylines(data.read("rider_requests"), route_shapes)
