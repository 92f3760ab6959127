"""Check queries against their reference SQL on the sample and edge-case datasets."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.plans.registry import QUERIES, SQL_FILES
from tests.comparison import (
    assert_tables_equal,
    get_expected_result,
    records,
    to_sorted_tuples,
)

FOLDER_FIXTURES = ("sample_folder", "odd_folder")
QUERIES_WITH_SQL = sorted(QUERIES.keys() & SQL_FILES.keys())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["folder"]),
        )
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=FOLDER_FIXTURES)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name, folder):
    expected = get_expected_result(name, folder)
    assert expected.num_rows > 0
    assert_tables_equal(results[name, folder].result(), expected)


def test_map_markers_match_reference_sql_after_json_parsing(spark, folder):
    def parse_markers(markers):
        return {
            m["stop_id"]: m | {"feature": json.loads(m["feature"])}
            for m in records(markers)
        }

    markers_df = QUERIES["stop_map_features"](spark, folder)
    assert parse_markers(markers_df) == parse_markers(
        get_expected_result("stop_marker_contents", folder)
    )


def test_streamed_bus_facts_keep_one_source_arrival_per_key(spark, folder):
    actual = QUERIES["stream_silver_arrivals"](spark, folder).toArrow()
    candidates = get_expected_result("bus_fact_candidates", folder)
    assert to_sorted_tuples(actual, "_rk") == sorted(
        set(to_sorted_tuples(candidates, "_rk"))
    )
    assert set(to_sorted_tuples(actual)) <= set(to_sorted_tuples(candidates))


def test_history_compaction_leaves_one_file_per_day(spark, folder):
    daily_stats = QUERIES["history_compaction"](spark, folder).toArrow()
    expected = get_expected_result("history_days", folder)
    assert_tables_equal(
        daily_stats.drop_columns(["files_before", "files_after"]), expected
    )
    assert set(daily_stats["files_after"].to_pylist()) == {1}
    assert max(daily_stats["files_before"].to_pylist()) == 4
