"""Tests for the pipeline from landed polls to the next-bus table."""

from collections import Counter
from dataclasses import replace

import pytest

from kerbside.errors import DuplicateKeyError, EmptyResultError
from kerbside.jobs import exports, next_bus
from kerbside.jobs.catalog import load_catalog
from kerbside.jobs.ingest import ingest_polls
from kerbside.jobs.integrity import require_unique_keys
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.sources import tables
from kerbside.sources.landing import REPLIES_DDL
from tests.builders import NOW, ago, arrival, make_df, make_poll, reply
from tests.comparison import assert_tables_equal, get_expected_result, to_sorted_tuples


@pytest.fixture
def land(spark, lake):
    return lambda *replies: ingest_polls(
        lake, make_df(spark, list(replies), REPLIES_DDL)
    )


def test_ingest_without_valid_polls_raises_and_records_failed_calls(lake, land):
    with pytest.raises(EmptyResultError):
        land(
            make_poll(1, NOW, api_code="80"), reply("arrives", 12, None, api_code=None)
        )
    failed_calls = to_sorted_tuples(
        lake.read(tables.FAILED_CALLS), "requested_stop", "api_code"
    )
    assert failed_calls == [("1", "80"), ("12", None)]


def test_ingest_is_idempotent(land):
    replies = [make_poll(1, NOW), make_poll(1, NOW, api_code="80")]
    assert land(*replies, *replies) == {"polls": 1, "failed_calls": 1}
    assert land(*replies) == {"polls": 0, "failed_calls": 0}


def test_full_load_includes_polls_below_high_water_mark(lake, land, odd):
    land(make_poll(1, ago(60), arrival("12", 5, 100)))
    assert next_bus.load_silver(lake, odd.stored_catalog).inserted == 1
    land(make_poll(1, ago(120), arrival("12", 5, 160), arrival("unknown", 6, 10)))

    assert next_bus.load_silver(lake, odd.stored_catalog) == next_bus.SilverLoadStats(
        0, 0, 0
    )
    assert next_bus.load_silver(
        lake, odd.stored_catalog, False
    ) == next_bus.SilverLoadStats(2, 1, 1)


def test_late_arriving_poll_reaches_gold_without_reprocessing(lake, land, odd):
    load_catalog(lake, odd.feed, REPLAY_SETTINGS)
    land(make_poll(101, ago(60), arrival("12", 5, 100)))
    next_bus.transform(lake, REPLAY_SETTINGS)
    land(make_poll(1, ago(61), arrival("12", 6, 200), "junk", arrival("12", 7, 150)))

    assert next_bus.transform(lake, REPLAY_SETTINGS) == next_bus.SilverLoadStats(
        1, 2, 1
    )
    next_bus_df = lake.read(tables.NEXT_BUS).filter("line_id = '12'")
    assert to_sorted_tuples(next_bus_df, "stop_id", "eta_seconds") == [
        (1, 150),
        (101, 100),
    ]
    assert to_sorted_tuples(lake.read(tables.QUARANTINE), "position", "reason") == [
        (2, "missing_keys")
    ]


def test_rejects_are_counted_per_reason(lake, odd, odd_folder):
    reasons = get_expected_result("silver_quarantine", odd_folder)["reason"].to_pylist()
    assert next_bus.quarantine_rejects(lake, odd.resolved) == Counter(reasons)


def test_extreme_poll_timestamps_do_not_fail_load(lake, land, odd):
    for seconds, timestamp in enumerate(
        ["0001-01-01T00:00:00+02:00", "9999-12-31T23:59:59-05:00"]
    ):
        payload = {"datetime": timestamp, "data": [{"Arrive": [arrival("12", 5, 100)]}]}
        land(reply("arrives", 1, payload, ago(-seconds)))
        assert (
            next_bus.load_silver(lake, odd.stored_catalog, incremental=False).inserted
            == 1
        )


def test_empty_poll_clears_eta_and_missing_poll_time_leaves_it_unchanged(
    lake, land, odd
):
    def read_line_12_etas() -> list[tuple]:
        return to_sorted_tuples(
            lake.read(tables.NEXT_BUS).filter("line_id = '12'"),
            "eta_seconds",
            "is_stale",
        )

    load_catalog(lake, odd.feed, REPLAY_SETTINGS)
    land(make_poll(101, ago(120), arrival("12", 5, 420), arrival("12", 6, 184)))
    next_bus.transform(lake, REPLAY_SETTINGS)
    assert read_line_12_etas() == [(184, False)]

    land(make_poll(101, ago(61)))
    next_bus.transform(
        lake, replace(REPLAY_SETTINGS, poll_interval_s=30, stale_multiplier=2)
    )
    assert read_line_12_etas() == [(None, True)]

    land(reply("arrives", 101, "{}"))
    with pytest.raises(EmptyResultError):
        next_bus.transform(lake, REPLAY_SETTINGS)
    next_bus.transform(lake, REPLAY_SETTINGS, by_stop=True)
    assert read_line_12_etas() == [(None, True)]


def test_pipeline_recovers_from_crash_at_every_stage(lake, odd, odd_folder, crash_once):
    def run_pipeline() -> None:
        next_bus.run_pipeline(lake, odd.feed, odd.read("raw_arrivals"), REPLAY_SETTINGS)

    for table in (
        tables.LINES,
        tables.QUARANTINE,
        tables.OBSERVATIONS,
        tables.NEXT_BUS,
    ):
        crash_once(table)
        with pytest.raises(OSError):
            run_pipeline()
    run_pipeline()
    assert_tables_equal(
        lake.read(tables.OBSERVATIONS),
        get_expected_result("silver_observations_load", odd_folder),
    )
    assert_tables_equal(
        lake.read(tables.NEXT_BUS), get_expected_result("gold_eta_rebuild", odd_folder)
    )
    require_unique_keys(lake, tables.QUARANTINE)


def test_duplicate_key_raises_error(spark, lake):
    lake.replace(tables.STOPS, make_df(spark, [{"stop_id": 4}] * 2, tables.STOPS.ddl))
    with pytest.raises(DuplicateKeyError, match="'stop_id': 4"):
        require_unique_keys(lake, tables.STOPS)


def test_exports_raise_on_empty_zone(lake, odd):
    empty_stops_df = lake.read(tables.STOPS)
    empty_lines_df = lake.read(tables.LINES)
    with pytest.raises(EmptyResultError):
        exports.export_poll_list(lake, empty_stops_df, " , ")
    with pytest.raises(EmptyResultError):
        exports.export_route_shapes(lake, odd.feed, empty_lines_df, REPLAY_SETTINGS)
    exports.export_poll_list(lake, empty_stops_df, "7, 5,7")
    assert to_sorted_tuples(lake.read(tables.POLL_LIST)) == [("7,5,7",)]
