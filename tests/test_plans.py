"""Tests for physical plan properties that determine job performance on large or skewed data."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.polls.facts import build_poll_facts
from kerbside.operators.polls.observations import build_observations
from kerbside.operators.polls.redaction import redact
from kerbside.operators.serving import stop_search
from kerbside.operators.serving.alert_feeds import feed_message_class
from kerbside.plans.registry import QUERIES
from kerbside.sources.scratch import staged


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(200_000).selectExpr(
        "id", "if(id % 3 > 0, 1, id % 1000) AS key"
    )
    lookup_df = spark.range(5_000).selectExpr("id % 1000 AS key").groupBy("key").count()
    joined_df = join_lookup(skewed_df, lookup_df, ["key"]).selectExpr("sum(id + count)")
    assert "skew=true" in get_executed_plan(joined_df)


def test_only_lookup_side_is_broadcast(spark):
    df = spark.range(10)
    lookup_df = spark.range(10_000).selectExpr("id", "-id AS value")
    assert "BuildLeft" not in get_executed_plan(
        join_lookup(df, lookup_df, ["id"], "inner")
    )


def test_observations_parse_and_shuffle_arrivals_once(odd):
    plan = get_executed_plan(build_observations(odd.resolved))
    assert plan.count("raw_arrivals.parquet") == 1
    assert plan.count("from_json(StructField(items") == 1
    assert "EqualTo(resource_kind,arrives)" in plan
    assert "SortMergeJoin" not in plan
    assert re.search(r"WindowGroupLimit \[datetime_polling.*Partial", plan)


def test_poll_facts_with_and_without_bus_share_one_parse_and_shuffle(odd):
    facts_df = build_poll_facts(
        odd.polls, odd.stored_catalog, odd.stored_served, odd.stored_calendar
    )
    plan = get_executed_plan(facts_df)
    assert plan.count("raw_arrivals.parquet") == 1
    assert plan.count("Exchange hashpartitioning(datetime_polling") == 1
    assert "SortMergeJoin" not in plan


def test_arrivals_are_not_shuffled_by_low_cardinality_service_date(odd):
    plan = odd.frequencies()._jdf.queryExecution().executedPlan().toString()
    assert re.search("BroadcastHashJoin .*service_date", plan)
    assert not re.search("Exchange hashpartitioning.*service_date", plan)


def test_passages_shuffle_sightings_once_then_only_sessions(spark, odd_folder):
    assert (
        get_executed_plan(QUERIES["bus_passages"](spark, odd_folder)).count(
            "Exchange hash"
        )
        == 2
    )


def test_stop_search_scans_each_input_once(odd, monkeypatch):
    plans = []

    def spy_staged(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return staged(df)

    monkeypatch.setattr(stop_search, "staged", spy_staged)
    spy_staged(stop_search.find_matching_stops(odd.read("rider_requests"), odd.stops))
    assert [
        "".join(plans).count(name) for name in ("rider_requests", "gtfs_stops")
    ] == [1, 1]


@pytest.mark.parametrize("name", ["poll_outages", "headway_gaps", "passage_headways"])
def test_time_bucketed_windows_scan_input_once(spark, odd_folder, name):
    assert get_executed_plan(QUERIES[name](spark, odd_folder)).count("FileScan") == 1


@pytest.mark.parametrize("name", ["api_quota_daily", "failed_poll_calls"])
def test_metadata_reports_prune_payload_column(spark, odd_folder, name):
    assert "payload" not in get_executed_plan(QUERIES[name](spark, odd_folder))


@pytest.mark.parametrize(
    "name",
    [
        "request_stop_search",
        "message_stop_mentions",
        "answer_eta_accuracy",
        "fresh_coverage",
    ],
)
def test_substring_and_time_range_matches_are_equi_joins(spark, odd_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize("function", [redact, feed_message_class])
def test_executor_code_unpickles_without_package_installed(function, tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['kerbside'] = None; pickle.load(sys.stdin.buffer)"
    pickled_function = cloudpickle.dumps(function)
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_function,
        cwd=tmp_path,
        check=True,
    )
