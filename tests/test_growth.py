"""Test that memory, broadcasts and disk usage stay bounded as tables grow, using synthetic data."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.jobs import integrity, scoring
from kerbside.jobs.ingest import append_polls
from kerbside.operators.history import passages, rollups
from kerbside.operators.network import connectivity
from kerbside.operators.polls import latest
from kerbside.operators.polls.arrivals import poll_times
from kerbside.operators.polls.replies import filter_accepted_polls, newest_per_stop
from kerbside.plans.chat import queries as chat
from kerbside.plans.extract import REPLAY_SETTINGS, Extract
from kerbside.sources import tables
from kerbside.sources.landing import HISTORY_DDL, REPLIES_DDL
from kerbside.sources.scratch import staged, staged_with
from tests.builders import NOW, ago, make_df, make_poll
from tests.comparison import to_sorted_tuples
from tests.test_boundaries import make_fact
from tests.test_sources import DDL, LOG_TABLE


def make_long_history(spark: SparkSession, num_rows: int = 100_000_000) -> DataFrame:
    """Build a large DataFrame of poll facts, used only for row counts and query planning."""
    return spark.range(num_rows).selectExpr(
        "string(id % 1000) AS stop_id",
        "string(id % 70) AS line_id",
        "int(id % 2) AS direction_id",
        "string(id % 13) AS bus_id",
        "int(id % 900) AS eta_seconds",
        "timestamp_seconds(id) AS datetime_polling",
        "timestamp_seconds(id + 1) AS ingested_at",
        "'LA' AS day_type",
        "true AS map_ok",
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def get_fact_shuffle_partition_counts(*plans: str) -> set[int]:
    """Return the partition counts of the fact shuffles that Spark cannot coalesce."""
    repartition_pattern = r"hashpartitioning\(stop_id.*, (\d+)\), REPARTITION_BY_NUM"
    return {
        int(count) for plan in plans for count in re.findall(repartition_pattern, plan)
    }


def capture_staged_plans(monkeypatch, module) -> list[str]:
    """Patch the module's `staged` to record plans in the returned list instead of running them."""
    plans = []

    def fake_staged(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return staged(df.limit(0))

    monkeypatch.setattr(module, "staged", fake_staged)
    return plans


def patch_long_history(monkeypatch) -> None:
    original_read = Extract.read

    def fake_read(extract: Extract, name: str) -> DataFrame:
        return (
            make_long_history(extract.spark)
            if name == "arrival_history"
            else original_read(extract, name)
        )

    monkeypatch.setattr(Extract, "read", fake_read)


def test_passage_partition_count_scales_with_history_size(spark):
    for num_rows, num_partitions in ((100_000_000, 200), (300_000_000, 600)):
        assert get_fact_shuffle_partition_counts(
            get_physical_plan(
                passages.detect_passages(make_long_history(spark, num_rows))
            )
        ) == {num_partitions}


def test_high_eta_sightings_are_counted_across_midnight(spark):
    seconds_since_midnight = 9 * 3_600
    facts = [
        make_fact("12", "arrives", seconds_since_midnight + 180, eta=200),
        make_fact("12", "arrives", seconds_since_midnight, eta=20),
        make_fact("12", "falls back", seconds_since_midnight + 1, eta=20),
        make_fact("12", "falls back", seconds_since_midnight - 179, eta=200),
    ]
    passages_df = passages.detect_passages(make_df(spark, facts, HISTORY_DDL))
    assert to_sorted_tuples(
        passages_df, "bus_id", "sightings", "first_eta_seconds"
    ) == [("arrives", 2, 200)]


def test_training_examples_use_bounded_partition_size(spark, lake, monkeypatch):
    plans = capture_staged_plans(monkeypatch, scoring)
    scoring.correct_etas(lake, make_long_history(spark), NOW)
    assert get_fact_shuffle_partition_counts(*plans) == {200}


def test_headways_use_bounded_partition_size(spark):
    headways_df = passages.compute_line_headways(
        passages.detect_passages(make_long_history(spark)), REPLAY_SETTINGS
    )
    assert get_fact_shuffle_partition_counts(get_physical_plan(headways_df)) == {200}


def test_chat_answers_use_bounded_partition_size_and_join_materialized_boards(
    spark, odd_folder, monkeypatch
):
    patch_long_history(monkeypatch)
    plans = capture_staged_plans(monkeypatch, chat)
    answers_df = chat.question_batch_answering(spark, odd_folder)
    assert get_fact_shuffle_partition_counts(*plans) == {200}
    assert re.search(r"FileScan parquet \[[^]]*board#", get_physical_plan(answers_df))


def test_inbox_answers_use_bounded_partition_size(spark, odd_folder, monkeypatch):
    patch_long_history(monkeypatch)
    plans = capture_staged_plans(monkeypatch, chat)
    chat.inbox_question_answering(spark, odd_folder)
    assert get_fact_shuffle_partition_counts(*plans) == {200}


def test_only_latest_ingested_payloads_are_sorted(spark, monkeypatch):
    sorted_row_counts = []

    def spy_newest_per_stop(df: DataFrame) -> DataFrame:
        sorted_row_counts.append(df.count())
        return newest_per_stop(df)

    monkeypatch.setattr(latest, "newest_per_stop", spy_newest_per_stop)
    landed_polls = [
        make_poll(stop, ago(stop + 60 * minutes))
        for stop in (1, 2)
        for minutes in range(20)
    ]
    undated_poll = {**make_poll(3, ago(0)), "ingested_at": None}
    polls_df = filter_accepted_polls(
        make_df(spark, [*landed_polls, landed_polls[0], undated_poll], REPLIES_DDL)
    )
    actual = sorted(latest.get_latest_poll_times(polls_df).collect())
    assert len(actual) == 3
    assert actual == sorted(poll_times(newest_per_stop(polls_df)).collect())
    assert sorted_row_counts == [4]


def test_daily_totals_do_not_aggregate_before_repartition(spark):
    plan = get_physical_plan(
        rollups.compute_daily_control_totals(make_long_history(spark))
    )
    assert get_fact_shuffle_partition_counts(plan) == {200}
    assert "Aggregate" not in plan.partition("REPARTITION_BY_NUM")[2]


def test_compaction_uses_one_task_per_output_file(spark, lake):
    df = make_df(spark, [(n, ago(n % 2 * 86_400), "") for n in range(200)], DDL)
    for _ in range(3):
        lake.append(LOG_TABLE, df)
    assert len(lake.compact(LOG_TABLE, rows_per_file=150)) == 2
    assert to_sorted_tuples(lake.files_per_day(LOG_TABLE), "rows", "files") == [
        (300, 2),
        (300, 2),
    ]
    compacted_files = [
        file for file in lake.read(LOG_TABLE).inputFiles() if "/_compacted/" in file
    ]
    assert len({re.search(r"/part-\d+", file)[0] for file in compacted_files}) == 4
    assert lake.compact(LOG_TABLE, rows_per_file=150) == []


def test_ride_count_does_not_broadcast_transfers(spark, monkeypatch):
    plans = []

    def spy_staged_with(df: DataFrame, aggregate: str) -> tuple[DataFrame, int | None]:
        plans.append(get_physical_plan(df))
        return staged_with(df, aggregate)

    monkeypatch.setattr(connectivity, "staged_with", spy_staged_with)
    chain = [(line + offset, str(line)) for line in range(4) for offset in (0, 1)]
    stop_lines_df = make_df(spark, chain, "stop_id BIGINT, line_id STRING")
    rides_df = connectivity.count_rides_from_busiest_stop(stop_lines_df)
    assert to_sorted_tuples(rides_df, "stop_id", "rides") == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert plans and "BuildLeft" not in "".join(plans)


def test_append_polls_deduplicates_before_writing(spark, lake, monkeypatch):
    existing_polls = [
        make_poll(1, ago(seconds)) for seconds in range(600, 200_000, 10_000)
    ]
    append_polls(lake, make_df(spark, existing_polls, REPLIES_DDL))
    original_write, writes = lake._write, []

    def spy_write(table: tables.Table, df: DataFrame):
        pending_write = original_write(table, df)
        writes.append((table, pending_write.rows))
        return pending_write

    monkeypatch.setattr(lake, "_write", spy_write)
    recent_poll = make_poll(1, ago(0))
    late_poll = make_poll(2, ago(100_600))
    incoming_df = make_df(
        spark, [*existing_polls, recent_poll, recent_poll, late_poll], REPLIES_DDL
    )
    assert [append_polls(lake, incoming_df)["polls"] for _ in range(2)] == [2, 0]
    assert [num_rows for table, num_rows in writes if table == tables.BRONZE_POLLS] == [
        2,
        0,
    ]
    assert lake.read(tables.BRONZE_POLLS).count() == len(existing_polls) + 2


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark, lake, monkeypatch):
    monkeypatch.setattr(integrity, "xxhash64", lambda *_: lit(0))
    lake.replace(
        tables.STOPS, make_df(spark, [{"stop_id": 4}, {"stop_id": 5}], tables.STOPS.ddl)
    )
    integrity.require_unique_keys(lake, tables.STOPS)
