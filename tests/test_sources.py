"""Tests for GTFS feed readers, landing file readers and table storage."""

import csv
import json
import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from kerbside.errors import EmptyResultError, InvalidFeedError, StorageError
from kerbside.functions.times import utc_date
from kerbside.jobs.catalog import load_catalog, load_shape_points
from kerbside.jobs.ingest import ingest_vote_lines, count_stored_votes
from kerbside.plans.extract import REPLAY_SETTINGS
from kerbside.plans.network.queries import route_shapes_extract
from kerbside.sources import landing, tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Partition, Table
from kerbside.sources.scratch import CHECKPOINT_DIR_KEY, create_scratch_dir, staged
from tests.builders import NOW, ago, make_df, make_poll
from tests.comparison import (
    assert_tables_equal,
    get_expected_result,
    records,
    run_sql,
    to_sorted_tuples,
)

DDL = "id INT, at TIMESTAMP, note STRING"
BY_DAY = Partition("day", utc_date("at"))
LOG_TABLE = Table("log", DDL, ("id",), BY_DAY, append_only=True)
STATE_TABLE = Table("state", DDL, ("id",))
DAILY_TABLE = Table("daily", DDL, ("id",), BY_DAY)
YESTERDAY = ago(86_400)


def write_csv_feed(
    source_folder: str, folder: Path, exclude: tuple[str, ...] = ()
) -> str:
    """Write the GTFS feed as CSV with a byte-order mark, reversed columns and an unknown column."""
    folder.mkdir()
    for name in {"stops", "routes", "trips", "stop_times", "shapes"} - set(exclude):
        rows = run_sql(source_folder, f"SELECT *, 'a, \"b\"' AS extra FROM gtfs_{name}")
        columns = [
            column for column in rows.column_names[-2::-1] if column not in exclude
        ]
        columns.insert(1, "extra")
        with open(
            folder / f"{name}.txt", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(records(rows))
    return str(folder)


@pytest.mark.parametrize("zipped", [False, True])
def test_loads_same_catalog_from_csv_and_zip(spark, lake, odd_folder, tmp_path, zipped):
    path = write_csv_feed(odd_folder, tmp_path / "feed")
    if zipped:
        path = shutil.make_archive(str(tmp_path / "schedule"), "zip", tmp_path, "feed")
    report = load_catalog(lake, GtfsFeed(spark, path), REPLAY_SETTINGS)

    assert_tables_equal(
        lake.read(tables.STOPS), get_expected_result("catalog_stops_dim", odd_folder)
    )
    assert_tables_equal(
        lake.read(tables.LINES), get_expected_result("catalog_lines_dim", odd_folder)
    )
    assert_tables_equal(
        lake.read(tables.STOP_LINES),
        get_expected_result("catalog_bootstrap", odd_folder),
    )
    assert (report["stops"], report["stops_in_scope"], report["skipped_stop_rows"]) == (
        12,
        9,
        3,
    )
    (poll_list_path,) = Path(lake.root).glob("export_poll_list/version=*/*.txt")
    assert poll_list_path.read_text() == "-7,1,12,101,102,103,104,105,9000000001\n"


@pytest.mark.parametrize("missing", ["routes", "stop_times", "stop_lat"])
def test_incomplete_feed_fails_before_any_write(
    spark, lake, odd_folder, tmp_path, missing
):
    feed = GtfsFeed(spark, write_csv_feed(odd_folder, tmp_path / "feed", (missing,)))
    with pytest.raises(InvalidFeedError, match=missing):
        load_catalog(lake, feed, REPLAY_SETTINGS)
    assert not Path(lake.root).exists()


def test_trip_headsign_column_is_optional(spark, lake, odd_folder, tmp_path):
    feed = GtfsFeed(
        spark, write_csv_feed(odd_folder, tmp_path / "feed", ("trip_headsign",))
    )
    load_catalog(lake, feed, REPLAY_SETTINGS)
    assert set(to_sorted_tuples(lake.read(tables.LINES), "name_a", "name_b")) == {
        (None, None)
    }


def test_reads_replies_from_json_lines(spark, tmp_path):
    poll = make_poll(1, NOW)
    (tmp_path / "calls.json").write_text(
        json.dumps(poll | {"ingested_at": NOW.isoformat()})
    )
    assert records(
        landing.Landing(str(tmp_path), landing.REPLIES_DDL, "json").read(spark)
    ) == [poll]


def test_duplicate_vote_log_lines_get_unique_deterministic_ids(spark, tmp_path):
    (tmp_path / "votes.jsonl").write_text('{"feedback": "up"}\n' * 2 + "cut {\n")
    first_read, second_read = (
        to_sorted_tuples(landing.read_vote_lines(spark, str(tmp_path), "demo"))
        for _ in "12"
    )
    assert first_read == second_read
    assert len({row[0] for row in first_read}) == 3


def test_reingesting_vote_log_on_later_day_adds_only_new_lines(lake, tmp_path):
    log_path = tmp_path / "votes.jsonl"
    upvote_line = '{"feedback": "up", "ts": "2026-10-25T10:00:00Z"}\n'
    log_path.write_text(
        upvote_line + '{"feedback": "down"}\n\ncut {\n', encoding="utf-8-sig"
    )
    os.utime(log_path, (YESTERDAY.timestamp(),) * 2)
    assert ingest_vote_lines(lake, str(log_path), "demo") == {"votes": 2, "rejected": 1}
    with log_path.open("a") as file:
        file.write(upvote_line)
    assert ingest_vote_lines(lake, str(log_path), "demo") == {"votes": 1, "rejected": 0}
    assert to_sorted_tuples(count_stored_votes(lake, "demo")) == [(2, 1, 1)]


def test_reads_shapes_using_per_file_headers(spark, lake, tmp_path):
    files = {
        "a.csv": '"shape_id",shape_pt_lat,shape_pt_lon,shape_pt_sequence\r\n'
        '" x ",1,2,10\r\nx,1,?,3\r\n',
        "b.csv": "shape_pt_sequence,note,shape_pt_lon,shape_pt_lat,shape_id\n"
        '9.7,"a,\n""b""",4,3,x\n10,,2,1,x\n1,,6,5,"y,\nz"\n2,,6,5,\n7\n',
    }
    (tmp_path / "shapes.txt").mkdir()
    for name, text in files.items():
        (tmp_path / "shapes.txt" / name).write_bytes(text.encode("utf-8-sig"))
    assert load_shape_points(lake, GtfsFeed(spark, str(tmp_path))) == 4
    assert to_sorted_tuples(lake.read(tables.SHAPE_POINTS)) == [
        ("x", 1, 9, 4.0, 3.0),
        ("x", 2, 10, 2.0, 1.0),
        ("x", 3, 10, 2.0, 1.0),
        ("y,\nz", 1, 1, 6.0, 5.0),
    ]


def test_route_shapes_from_csv_match_reference_sql(spark, odd_folder, tmp_path):
    shapes_df = route_shapes_extract(
        spark, write_csv_feed(odd_folder, tmp_path / "feed")
    )
    assert_tables_equal(
        shapes_df, get_expected_result("route_shapes_extract", odd_folder)
    )


def test_append_new_skips_existing_keys_and_prunes_partitions(spark, lake):
    assert lake.append_new(LOG_TABLE, make_df(spark, [], DDL)).inserted == 0
    assert not lake.is_written(LOG_TABLE)
    lake.append_new(
        LOG_TABLE, make_df(spark, [(1, YESTERDAY, "a"), (2, NOW, "b")], DDL)
    )
    append_result = lake.append_new(
        LOG_TABLE, make_df(spark, [(2, NOW, "changed"), (3, NOW, "c")], DDL)
    )

    assert (append_result.inserted, append_result.partitions) == (
        1,
        [date(2026, 10, 26)],
    )
    assert to_sorted_tuples(lake.read(LOG_TABLE), "id", "note") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert to_sorted_tuples(lake.read(LOG_TABLE, [date(2026, 10, 25)]), "id") == [(1,)]
    assert to_sorted_tuples(lake.read(LOG_TABLE, since=date(2026, 10, 26)), "id") == [
        (2,),
        (3,),
    ]


def test_partial_write_is_not_visible_to_readers(spark, lake, crash_once):
    lake.append_new(LOG_TABLE, make_df(spark, [(1, NOW, "a")], DDL))
    new_df = make_df(spark, [(2, NOW, "b")], DDL)
    crash_once(LOG_TABLE)
    with pytest.raises(OSError):
        lake.append_new(LOG_TABLE, new_df)
    assert to_sorted_tuples(lake.read(LOG_TABLE), "id") == [(1,)]
    lake.append_new(LOG_TABLE, new_df)
    assert to_sorted_tuples(lake.read(LOG_TABLE), "id") == [(1,), (2,)]


def test_replace_respects_allow_empty(spark, lake):
    lake.replace(STATE_TABLE, make_df(spark, [(1, NOW, "a")], DDL))
    with pytest.raises(EmptyResultError):
        lake.replace(STATE_TABLE, make_df(spark, [], DDL), allow_empty=False)
    assert lake.read(STATE_TABLE).count() == 1
    lake.replace(STATE_TABLE, make_df(spark, [], DDL))
    assert lake.read(STATE_TABLE).count() == 0


@pytest.mark.parametrize("table", [STATE_TABLE, DAILY_TABLE])
def test_upsert_preserves_unmatched_rows(spark, lake, table):
    lake.upsert(
        table, make_df(spark, [(1, YESTERDAY, "a"), (2, NOW, "b"), (3, NOW, "c")], DDL)
    )
    lake.upsert(table, make_df(spark, [(3, NOW, "new"), (4, NOW, "d")], DDL))
    lake.upsert(table, make_df(spark, [], DDL))
    assert to_sorted_tuples(lake.read(table), "id", "note") == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (4, "d"),
    ]
    assert len(list(Path(lake.root).glob("*/day=2026-10-25/version=*"))) <= 1


def test_update_retries_after_concurrent_write_conflict(spark, lake):
    def make_insert(row_id: int):
        return lambda current_df: current_df.union(
            make_df(spark, [(row_id, NOW, "")], DDL)
        )

    concurrent_updates = [make_insert(1)]

    def update_with_conflict(current_df):
        if concurrent_updates:
            lake.update(STATE_TABLE, concurrent_updates.pop())
        return make_insert(2)(current_df)

    lake.update(STATE_TABLE, update_with_conflict)
    assert to_sorted_tuples(lake.read(STATE_TABLE), "id") == [(1,), (2,)]


def test_prunes_batches_ending_before_requested_dates(spark, lake):
    lake.append_new(LOG_TABLE, make_df(spark, [(1, YESTERDAY, "a")], DDL))
    lake.append_new(
        LOG_TABLE, make_df(spark, [(2, YESTERDAY, "late"), (3, NOW, "b")], DDL)
    )
    assert len(lake.locations(LOG_TABLE, NOW.date())) == 1
    assert to_sorted_tuples(lake.read(LOG_TABLE, [YESTERDAY.date()]), "id") == [
        (1,),
        (2,),
    ]


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(StorageError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(spark)
