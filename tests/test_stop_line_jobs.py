"""Tests for the daily, arrivals and alert jobs and their writes to the shared serving table."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from kerbside.errors import InvalidFeedError
from kerbside.jobs import stop_line
from kerbside.jobs.catalog import load_served_stops
from kerbside.jobs.ingest import ingest_replies
from kerbside.operators.serving.alerts import ALERT_COLUMNS
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.sources import tables
from kerbside.sources.landing import REPLIES_DDL
from tests.builders import NOW, ago, alert, make_df, make_snapshot
from tests.comparison import assert_tables_equal, get_expected_result, to_sorted_tuples

SERVICE_TABLE = tables.STOP_LINE_SERVICE
NEXT_BUS_COLUMNS = (
    "bus_id_1",
    "eta_seconds_1",
    "bus_id_2",
    "eta_seconds_2",
    "updated_at",
)


@pytest.fixture
def served(spark):
    def make_served_stops_df(*stop_ids: str):
        defaults = {"line_id": "12", "direction_id": 0, "is_terminus": True}
        rows = [
            defaults | {"stop_id": stop_id, "catalog_loaded_at": NOW.date()}
            for stop_id in stop_ids
        ]
        return make_df(spark, rows, tables.SERVED_STOPS.ddl)

    return make_served_stops_df


@pytest.fixture
def merge(spark, lake, served):
    def merge_facts(*facts: tuple):
        rows = [
            ("1", "12", 0, polled_at, bus_id, "Norte", eta)
            for polled_at, bus_id, eta in facts
        ]
        facts_df = make_df(spark, rows, tables.LEADING_FACTS.ddl)
        stop_line.merge_arrivals(lake, served("1"), facts_df, REPLAY_SETTINGS)
        return to_sorted_tuples(
            lake.read(SERVICE_TABLE).filter("stop_id = '1'"), *NEXT_BUS_COLUMNS
        )[0]

    return merge_facts


@pytest.fixture
def apply_alerts(spark, lake):
    def run(*snapshots: dict, as_of=NOW):
        lines_df = make_df(spark, [("12",)], "line_id STRING")
        replies_df = make_df(spark, list(snapshots), REPLIES_DDL)
        stop_line.run_alerts(
            lake, replies_df, lines_df, replace(REPLAY_SETTINGS, as_of=as_of)
        )
        return to_sorted_tuples(
            lake.read(SERVICE_TABLE), "alert_active", "alert_header"
        )

    return run


def test_merge_arrivals_handles_split_batches_duplicates_and_late_facts(merge):
    polled_at = ago(60)
    assert merge() == (None, None, None, None, NOW.replace(hour=0))
    assert merge((ago(200_000), "z", 5)) == ("z", 5, None, None, ago(200_000))
    assert merge((polled_at, "c", 900), (polled_at, "b", 540)) == (
        "b",
        540,
        "c",
        900,
        polled_at,
    )
    assert merge((polled_at, "a", 180), (polled_at, "d", None)) == (
        "a",
        180,
        "b",
        540,
        polled_at,
    )
    assert merge((polled_at, "a", 180), (ago(120), "late", 1)) == (
        "a",
        180,
        "b",
        540,
        polled_at,
    )
    assert merge((NOW, None, None)) == (None, None, None, None, NOW)


def test_each_job_preserves_columns_owned_by_other_jobs(
    lake, served, merge, apply_alerts
):
    merge((ago(60), "a", 180))
    before_df = lake.read(SERVICE_TABLE)
    roadworks_alert = alert("works", "12", "99")
    assert apply_alerts(make_snapshot("city", NOW, roadworks_alert)) == [
        (True, "Aviso works")
    ]
    assert_tables_equal(
        lake.read(SERVICE_TABLE).drop(*ALERT_COLUMNS), before_df.drop(*ALERT_COLUMNS)
    )

    merge((NOW, "b", 30))
    stop_line.sync_serving_rows(lake, served("1", "2"), REPLAY_SETTINGS)
    rows = to_sorted_tuples(
        lake.read(SERVICE_TABLE), "stop_id", "bus_id_1", "alert_active"
    )
    assert rows == [("1", "b", True), ("2", None, False)]

    stop_line.sync_serving_rows(lake, served("2"), REPLAY_SETTINGS)
    assert to_sorted_tuples(lake.read(SERVICE_TABLE), "stop_id") == [("2",)]


def test_alerts_clear_when_expired_or_removed_from_feed(merge, apply_alerts):
    merge()
    roadworks_alert = alert("works", "12", periods=[{"end": int(NOW.timestamp())}])
    assert apply_alerts(
        make_snapshot("city", ago(900), roadworks_alert), as_of=ago(1)
    ) == [(True, "Aviso works")]
    assert apply_alerts() == [(False, None)]

    assert apply_alerts(make_snapshot("city", ago(600), alert("open", "12"))) == [
        (True, "Aviso open")
    ]
    assert apply_alerts(make_snapshot("city", ago(300))) == [(False, None)]
    late_snapshot = make_snapshot("city", ago(400), alert("old", "12"), landed=NOW)
    assert apply_alerts(late_snapshot) == [(False, None)]


def test_rejects_feed_without_direction_ids(lake, odd):
    odd.feed.trips = odd.feed.trips.withColumn("direction_id", lit(" "))
    with pytest.raises(InvalidFeedError):
        load_served_stops(lake, odd.feed_replies, odd.feed, odd.stops, odd.lines)
    ingest_replies(lake, odd.read("raw_feeds"))
    with pytest.raises(InvalidFeedError):
        stop_line.run_daily(lake, odd.feed, REPLAY_SETTINGS)
    assert not lake.is_written(tables.SERVED_STOPS)
    assert not lake.is_written(tables.STOP_LINES)


def test_serving_table_is_independent_of_job_order_and_restarts(
    lake, odd, odd_folder, crash_once
):
    ingest_replies(lake, odd.read("raw_arrivals"), odd.read("raw_feeds"))
    replies_df = lake.read(tables.BRONZE_REPLIES)
    history_df = odd.read("arrival_history")
    stop_line.run_daily(lake, odd.feed, REPLAY_SETTINGS)
    stop_line.run_alerts(lake, replies_df, lake.read(tables.LINES), REPLAY_SETTINGS)
    crash_once(tables.DAILY_GAPS)
    with pytest.raises(OSError):
        stop_line.run_arrivals(lake, replies_df, REPLAY_SETTINGS, history_df)

    assert stop_line.run_arrivals(lake, replies_df, REPLAY_SETTINGS, history_df) == {
        "facts": 0
    }
    assert_tables_equal(
        lake.read(SERVICE_TABLE),
        get_expected_result("gold_stop_line_build", odd_folder),
    )
    assert_tables_equal(
        lake.read(tables.POLL_FACTS),
        get_expected_result("silver_arrives_load", odd_folder),
    )
