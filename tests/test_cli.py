"""Tests for the CLI commands, in the order an operator would run them."""

import json

import pytest

from kerbside.cli import main
from kerbside.sources import tables
from tests.comparison import assert_tables_equal, get_expected_result


@pytest.fixture
def run(lake, capsys):
    def run_command(*args: str) -> dict:
        assert (
            main([*args, "--lake", lake.root, "--as-of", "2026-10-26T10:00:00+01:00"])
            == 0
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_next_bus_commands(spark, run, lake, odd_folder, tmp_path):
    assert set(run("create-tables").values()) == {0}
    assert (
        run("load-catalog", "--feed", odd_folder, "--radius", "20000")["stops_in_scope"]
        == 10
    )
    run("ingest-polls", "--landing", f"{odd_folder}/raw_arrivals.parquet")
    inserted_count = run("transform")["inserted"]
    assert (
        inserted_count
        == get_expected_result("silver_observations_load", odd_folder).num_rows
    )
    assert_tables_equal(
        lake.read(tables.NEXT_BUS), get_expected_result("gold_eta_rebuild", odd_folder)
    )

    run("compact", "--table", "bronze_raw")
    run("stream-next-bus")
    board_path = str(tmp_path / "board")
    run("sql", "SELECT * FROM gold_stop_line_eta_latest", "--output", board_path)
    assert_tables_equal(
        spark.read.parquet(board_path),
        get_expected_result("stream_gold_eta", odd_folder),
    )
    assert len(run("list-superseded")["gold_stop_line_eta_latest"]) == 1
    assert run("export-map", "--feed", odd_folder)["markers"] == 10


def test_stop_line_commands(spark, run, lake, odd_folder, tmp_path):
    landing_paths = [
        f"{odd_folder}/raw_{name}.parquet" for name in ("arrivals", "feeds")
    ]
    run("ingest-replies", "--landings", *landing_paths)
    run("daily", "--feed", odd_folder)
    run("merge-arrivals", "--history", f"{odd_folder}/arrival_history.parquet")
    assert run("merge-arrivals") == {"facts": 0}
    run("merge-alerts")
    assert run("refresh-clock") == {"refreshed": ["gold_stop_line"]}
    assert_tables_equal(
        lake.read(tables.STOP_LINE_SERVICE),
        get_expected_result("gold_stop_line_build", odd_folder),
    )

    requests_path = f"{odd_folder}/rider_requests.parquet"
    output_paths = run(
        "answer-requests",
        "--landing",
        requests_path,
        "--answers",
        str(tmp_path / "answers"),
    )
    assert_tables_equal(
        spark.read.parquet(output_paths["line_etas"]),
        get_expected_result("request_line_eta", odd_folder),
    )

    assert run(
        "measure-headways", "--history", f"{odd_folder}/arrival_history.parquet"
    )["headways"]
    inbox_path = f"{odd_folder}/rider_questions.parquet"
    replies_path = str(tmp_path / "replies")
    run(
        "answer-questions",
        "--inbox",
        "--landing",
        inbox_path,
        "--answers",
        replies_path,
    )
    answered_df = spark.read.parquet(replies_path).select("question_key").distinct()
    assert answered_df.count() == spark.read.parquet(inbox_path).count()


def test_query_writes_result_to_output_path(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "headway_observed",
                "--extract",
                odd_folder,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(output_path),
        get_expected_result("headway_observed", odd_folder),
    )


@pytest.mark.parametrize(
    ("words", "reason"),
    [
        (["load-catalog", "--feed", "missing.zip"], "no feed at"),
        (["ingest-polls", "--landing", "missing"], "does not exist"),
        (["merge-arrivals"], "not loaded yet: silver_served_stops"),
        (["transform"], "not loaded yet: silver_stops_dim"),
    ],
)
def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    lake, capsys, words, reason
):
    assert main([*words, "--lake", lake.root]) == 1
    assert reason in capsys.readouterr().err
