"""Tests for table maintenance: SQL registration, compaction, retention and incremental run I/O."""

from pathlib import Path

import pytest

from kerbside.jobs import stop_line
from kerbside.jobs.ingest import ingest_replies
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.sources import tables
from kerbside.sources.files import Files
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.landing import REPLIES_DDL
from kerbside.streaming.runner import run_incremental
from tests.builders import NOW, ago, arrival, make_df, make_poll
from tests.comparison import to_sorted_tuples
from tests.test_sources import DDL, LOG_TABLE, STATE_TABLE, YESTERDAY


def ids(rows) -> list[int]:
    return [row_id for (row_id,) in to_sorted_tuples(rows, "id")]


def test_registered_table_returns_only_current_rows_across_sessions(spark, lake):
    lake.name_in_sql([STATE_TABLE])
    assert ids(spark.sql("SELECT id FROM state")) == []
    for row_id in (1, 2):
        lake.replace(STATE_TABLE, make_df(spark, [(row_id, NOW, "")], DDL))
    assert ids(spark.sql("SELECT id FROM state")) == [2]

    new_session = spark.newSession()
    Lakehouse(new_session, lake.root).name_in_sql([STATE_TABLE])
    assert ids(new_session.sql("SELECT id FROM state")) == [2]


def test_compaction_preserves_rows_without_stream_reprocessing(
    spark, lake, monkeypatch
):
    def append_rows(*rows: tuple) -> None:
        lake.append(LOG_TABLE, make_df(spark, [(*row, "") for row in rows], DDL))

    def read_new_ids() -> list[int]:
        return sorted(
            sum(run_incremental("reader", lake, lake.stream(LOG_TABLE), ids), [])
        )

    append_rows((1, YESTERDAY), (2, NOW))
    append_rows((2, NOW), (3, NOW))
    assert read_new_ids() == [1, 2, 2, 3]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Files, "publish", lambda *_: 1 / 0)
        lake.compact(LOG_TABLE)
    assert ids(lake.read(LOG_TABLE)) == [1, 2, 2, 3]

    assert lake.compact(LOG_TABLE) == [NOW.date()]
    assert lake.compact(LOG_TABLE) == []
    assert to_sorted_tuples(lake.files_per_day(LOG_TABLE), "rows", "files") == [
        (1, 1),
        (3, 1),
    ]
    append_rows((4, NOW))
    assert ids(lake.read(LOG_TABLE, [NOW.date()])) == [2, 2, 3, 4]
    assert (
        lake.append_new(LOG_TABLE, make_df(spark, [(3, NOW, "again")], DDL)).inserted
        == 0
    )
    assert lake.compact(LOG_TABLE) == [NOW.date()]
    assert read_new_ids() == [4]

    assert len(lake.superseded(LOG_TABLE)) == 4
    assert lake.remove_superseded(LOG_TABLE) == lake.superseded(LOG_TABLE) == []
    assert ids(lake.read(LOG_TABLE)) == [1, 2, 2, 3, 4]


def test_retention_is_opt_in_and_only_deletes_versions_from_current_run(spark, lake):
    rows = make_df(spark, [(1, NOW, "")], DDL)
    lake_with_retention = Lakehouse(spark, lake.root, keep_versions=1)
    for writer in (lake, lake, lake_with_retention, lake_with_retention):
        writer.replace(STATE_TABLE, rows)
    versions = sorted(
        int(path.name[-3:]) for path in Path(lake.root).glob("state/version=*")
    )
    assert versions == [1, 2, 4]
    assert len(lake_with_retention.remove_superseded(STATE_TABLE)) == 2


def test_incremental_run_does_not_read_or_rewrite_historical_partitions(
    spark, lake, odd
):
    def ingest_polls(*seconds_ago: int) -> None:
        polls = [
            make_poll(101, ago(seconds), arrival("12", 5, 90, "Norte"))
            for seconds in seconds_ago
        ]
        ingest_replies(lake, make_df(spark, polls, REPLIES_DDL))

    def list_historical_files(*lake_tables: tables.Table) -> set[Path]:
        files = (
            file
            for t in lake_tables
            for file in Path(lake.root, t.name).rglob("*.parquet")
        )
        return {file for file in files if f"_date={NOW.date()}" not in str(file)}

    ingest_replies(lake, odd.read("raw_feeds"))
    stop_line.run_daily(lake, odd.feed, REPLAY_SETTINGS)
    ingest_polls(*range(120, 21 * 86_400, 86_400))
    stop_line.run_arrivals_incremental(lake, REPLAY_SETTINGS)

    # Corrupt the historical files so that the job fails if it reads any of them.
    fact_tables = (tables.BRONZE_REPLIES, tables.POLL_FACTS, tables.BUS_SAMPLES)
    for file in list_historical_files(*fact_tables):
        file.write_bytes(b"deliberately corrupted")
    files_before = list_historical_files(*fact_tables, tables.DAILY_GAPS)
    ingest_polls(60)
    assert stop_line.run_arrivals_incremental(lake, REPLAY_SETTINGS)["facts"] > 0
    assert (
        list_historical_files(*fact_tables, tables.DAILY_GAPS) == files_before
        and len(files_before) > 40
    )
    assert (ago(60),) in to_sorted_tuples(
        lake.read(tables.STOP_LINE_SERVICE), "updated_at"
    )
