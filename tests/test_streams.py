"""Check that streams match batch results across out-of-order micro-batches and crash recovery."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.jobs import stop_line
from kerbside.jobs.ingest import ingest_replies
from kerbside.operators.polls.replies import filter_accepted_polls
from kerbside.operators.serving.alerts import get_known_line_ids
from kerbside.plans.extract import REPLAY_SETTINGS, SCHEMAS
from kerbside.sources import tables
from kerbside.sources.landing import REPLIES_DDL, Landing
from kerbside.streaming import alerts, arrivals, monitors
from tests.builders import ago, arrival, make_df, make_poll
from tests.comparison import assert_tables_equal, get_expected_result, to_sorted_tuples


@pytest.fixture
def replay(spark, lake, odd_folder, tmp_path, crash_once):
    """Replay a table in random order as three files, failing the second batch's target write."""

    def run(source_name: str, start_query, target_table):
        rows = pq.read_table(f"{odd_folder}/{source_name}.parquet")
        shuffled_indices = Random(1).sample(range(rows.num_rows), rows.num_rows)
        folder = tmp_path / "landing"
        folder.mkdir()

        def process_parts(*parts: int) -> None:
            for part in parts:
                pq.write_table(
                    rows.take(shuffled_indices[part::3]),
                    folder / f"part-{part}.parquet",
                )
            start_query(
                Landing(str(folder), SCHEMAS[source_name]).stream(spark, 1)
            ).awaitTermination()

        process_parts(0)
        crash_once(target_table)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            process_parts(1)
        process_parts(2)
        return lake.read(target_table)

    return run


@pytest.fixture
def idle(spark, tmp_path):
    """Restart a replayed stream with the clock advanced by one hour and no new input."""

    def run(source_name: str, start_query) -> None:
        stream_df = Landing(str(tmp_path / "landing"), SCHEMAS[source_name]).stream(
            spark, 1
        )
        start_query(
            stream_df, replace(REPLAY_SETTINGS, as_of=ago(-3_600))
        ).awaitTermination()

    return run


def test_polls_and_failed_calls_are_stored_exactly_once(replay, lake, odd_folder):
    bronze_df = replay(
        "raw_arrivals", lambda df: arrivals.ingest_polls(lake, df), tables.BRONZE_POLLS
    )
    assert_tables_equal(
        bronze_df, get_expected_result("bronze_poll_ingest", odd_folder)
    )
    assert_tables_equal(
        lake.read(tables.FAILED_CALLS),
        get_expected_result("failed_poll_calls", odd_folder),
    )


def test_bus_facts_are_stored_exactly_once(replay, lake, odd):
    def start_query(stream_df):
        return arrivals.store_bus_facts(
            lake, filter_accepted_polls(stream_df), lambda: odd.stored_catalog
        )

    facts_df = replay("raw_arrivals", start_query, tables.BUS_FACTS)
    candidates = get_expected_result("bus_fact_candidates", odd.folder)
    assert to_sorted_tuples(facts_df, "_rk") == sorted(
        set(to_sorted_tuples(candidates, "_rk"))
    )
    assert set(to_sorted_tuples(facts_df)) <= set(to_sorted_tuples(candidates))


def test_next_bus_uses_latest_poll_regardless_of_ingestion_order(replay, lake, odd):
    def start_query(stream_df):
        polls_df = filter_accepted_polls(stream_df)
        return arrivals.serve_next_bus(
            lake, polls_df, lambda: odd.stored_catalog, REPLAY_SETTINGS
        )

    next_bus_df = replay("raw_arrivals", start_query, tables.NEXT_BUS)
    assert_tables_equal(next_bus_df, get_expected_result("stream_gold_eta", odd.folder))


def test_arrival_counts_ignore_duplicates_across_batches(replay, lake, odd_folder):
    def start_query(stream_df):
        return monitors.count_arrivals(lake, filter_accepted_polls(stream_df))

    counts_df = replay("raw_arrivals", start_query, tables.MINUTE_COUNTS)
    assert_tables_equal(
        counts_df, get_expected_result("stream_arrivals_per_minute", odd_folder)
    )


def test_freshness_tracks_latest_poll_time_and_detects_outage(replay, idle, lake, odd):
    def start_query(stream_df, settings=REPLAY_SETTINGS):
        return monitors.watch_freshness(
            lake, filter_accepted_polls(stream_df), lambda: odd.stops, settings
        )

    freshness_df = replay("raw_arrivals", start_query, tables.STOP_FRESHNESS)
    assert_tables_equal(
        freshness_df, get_expected_result("stream_stop_freshness", odd.folder)
    )
    assert (False,) in to_sorted_tuples(freshness_df, "is_stale")
    idle("raw_arrivals", start_query)
    assert set(to_sorted_tuples(lake.read(tables.STOP_FRESHNESS), "is_stale")) == {
        (True,)
    }


def test_late_facts_split_stored_headways(replay, lake, odd_folder):
    def start_query(stream_df):
        return arrivals.track_frequencies(lake, stream_df, REPLAY_SETTINGS)

    frequencies_df = replay("arrival_history", start_query, tables.LINE_FREQUENCIES)
    assert_tables_equal(
        frequencies_df, get_expected_result("headway_observed", odd_folder)
    )


def test_keeps_latest_snapshot_per_feed_and_expires_alerts(replay, idle, lake, odd):
    def start_query(stream_df, settings=REPLAY_SETTINGS):
        return alerts.track_alerts(
            lake, stream_df, lambda: get_known_line_ids(odd.feed.routes), settings
        )

    line_alerts_df = replay("raw_feeds", start_query, tables.LINE_ALERTS)
    assert_tables_equal(
        line_alerts_df, get_expected_result("stream_alerts_refresh", odd.folder)
    )
    assert_tables_equal(
        lake.read(tables.ALERTS), get_expected_result("silver_alerts_load", odd.folder)
    )
    idle("raw_feeds", start_query)
    open_ended_count = (
        lake.read(tables.ALERTS).filter("map_ok AND active_period_end IS NULL").count()
    )
    assert to_sorted_tuples(
        lake.read(tables.LINE_ALERTS).selectExpr("sum(active_alerts)")
    ) == [(open_ended_count,)]


def test_votes_are_counted_exactly_once(replay, lake, odd_folder):
    counts_df = replay(
        "feedback_log", lambda df: monitors.count_votes(lake, df), tables.HOURLY_VOTES
    )
    assert_tables_equal(
        counts_df, get_expected_result("stream_feedback_counts", odd_folder)
    )


def test_bronze_stream_updates_serving_table(spark, lake, odd):
    def refresh_serving_table():
        stream_df = lake.stream(tables.BRONZE_REPLIES)
        arrivals.serve_stop_lines(lake, stream_df, REPLAY_SETTINGS).awaitTermination()
        return lake.read(tables.STOP_LINE_SERVICE)

    ingest_replies(lake, odd.read("raw_arrivals"), odd.read("raw_feeds"))
    stop_line.run_daily(lake, odd.feed, REPLAY_SETTINGS)
    service_df = refresh_serving_table()
    for name in ("gold_arrivals_merge", "gold_alerts_merge"):
        expected = get_expected_result(name, odd.folder)
        assert_tables_equal(service_df.select(expected.column_names), expected)

    row = service_df.filter("line_id = '12' AND upper(name_a) != upper(name_b)").first()
    destination = row.name_a if row.direction_id else row.name_b
    new_poll = make_poll(row.stop_id, ago(-90), arrival("12", "new", 45, destination))
    ingest_replies(lake, make_df(spark, [new_poll], REPLIES_DDL))
    assert to_sorted_tuples(
        refresh_serving_table().filter("bus_id_1 = 'new'"), "stop_id"
    ) == [(row.stop_id,)]
