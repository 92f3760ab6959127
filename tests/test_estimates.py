"""Test that quantile sketches meet rank error bounds and models beat baselines on holdout data."""

from collections import defaultdict
from math import ceil, floor
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from kerbside.jobs import scoring
from kerbside.models import answer_failure, eta_correction
from kerbside.operators.history.passages import detect_passages
from kerbside.plans.chat import queries as chat
from kerbside.plans.extract import Extract
from kerbside.plans.history import queries as history
from kerbside.sources import tables
from kerbside.sources.scratch import staged
from tests.builders import ago, make_df
from tests.comparison import get_expected_result, records, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_sorted_values(rows: list[tuple]) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)] += [value] * (value is not None)
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_quantile(
    estimate: float, values: list, quantile: float, rank_tolerance: float
) -> None:
    min_rank = max(floor((quantile - rank_tolerance) * len(values)), 1)
    max_rank = min(ceil((quantile + rank_tolerance) * len(values)) + 1, len(values))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approximate_headways(spark, folder):
    samples = get_expected_result("headway_gaps", folder)
    gaps = group_sorted_values(
        to_sorted_tuples(samples, "line_id", "day_window", "gap_minutes")
    )
    actual = to_sorted_tuples(history.headway_approx(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, len(values) + 1) for key, values in gaps.items()
    ]
    for line_id, day_window, sample_count, headway in actual:
        if sample_count < 20:
            assert headway is None
        else:
            assert_near_quantile(headway, gaps[line_id, day_window], 0.5, 0.01)


def test_approximate_waits(spark, folder):
    query = """SELECT line_id, day_type, min(eta_seconds) AS wait FROM arrival_history
        WHERE map_ok AND COLUMNS(['line_id', 'bus_id', 'eta_seconds', 'day_type']) IS NOT NULL
        GROUP BY line_id, day_type, stop_id, datetime_polling"""
    waits = group_sorted_values(to_sorted_tuples(run_sql(folder, query)))
    actual = to_sorted_tuples(history.wait_percentiles_approx(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in waits.items()
    ]
    for line_id, day_type, _, median, p90 in actual:
        assert_near_quantile(median, waits[line_id, day_type], 0.5, 0.01)
        assert_near_quantile(p90, waits[line_id, day_type], 0.9, 0.01)


def test_approximate_latencies(spark, folder):
    answers = to_sorted_tuples(
        get_expected_result("distinct_answers", folder), "backend", "latency_ms"
    )
    latencies = group_sorted_values(
        [(backend or "unknown", ms) for backend, ms in answers]
    )
    actual = to_sorted_tuples(chat.answer_latency_percentiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (*key, len(ms)) for key, ms in latencies.items()
    )
    for backend, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, latencies[backend,], quantile, 0.005)


def test_corrected_etas_have_lower_mae_than_raw_etas(spark, lake, sample_folder):
    facts_df = Extract(spark, sample_folder).read("arrival_history")
    metrics = scoring.correct_etas(lake, facts_df, history.TRAIN_BEFORE)
    predictions_df = lake.read(tables.ETA_PREDICTIONS)

    key_columns = tables.ETA_PREDICTIONS.key
    holdout_rows = sorted(
        (
            *(row[name] for name in key_columns),
            (row["passed_at"] - row["first_seen_at"]).total_seconds(),
        )
        for row in records(get_expected_result("bus_passages", sample_folder))
        if 120 <= row["first_eta_seconds"] <= 1800
        and row["first_seen_at"] >= history.TRAIN_BEFORE
    )
    assert (
        to_sorted_tuples(predictions_df, *key_columns, "actual_seconds") == holdout_rows
    )
    mae = mean(
        abs(a - b)
        for a, b in to_sorted_tuples(
            predictions_df, "actual_seconds", "predicted_seconds"
        )
    )
    assert metrics["model_error_s"] == pytest.approx(mae)
    assert mae <= 0.5 * metrics["raw_error_s"]


def test_holdout_labels_do_not_leak_into_predictions(odd):
    examples_df = staged(
        eta_correction.examples(detect_passages(odd.read("arrival_history")))
    )
    cutoff = history.TRAIN_BEFORE
    relabelled_df = examples_df.withColumn(
        "actual_seconds",
        expr(f"if(first_seen_at < TIMESTAMP '{cutoff}', actual_seconds, 1)"),
    )
    expected_df, actual_df = (
        eta_correction.train_and_predict(df, cutoff)
        for df in (examples_df, relabelled_df)
    )
    assert (
        to_sorted_tuples(expected_df, "predicted_seconds")
        == to_sorted_tuples(actual_df, "predicted_seconds")
        != []
    )

    untrained_df = eta_correction.train_and_predict(examples_df, ago(10**9))
    assert (
        untrained_df.filter("predicted_seconds = first_eta_seconds").count()
        == examples_df.count()
    )


def test_failure_scores_rank_holdout_failures_higher(spark, lake, data_dir):
    extract_path = str(data_dir / "sf0.1")
    metrics = scoring.score_answers(
        lake, Extract(spark, extract_path).messages, chat.TRAIN_BEFORE
    )
    scores = to_sorted_tuples(lake.read(tables.FAILURE_SCORES))

    assert [row[:2] for row in scores] == sorted(
        (row["message_id"], row["review"] and not row["review"].startswith("correct_"))
        for row in records(get_expected_result("distinct_answers", extract_path))
        if row["review"] is None or row["sent_at"] >= chat.TRAIN_BEFORE
    )
    assert all(0 <= score <= 1 for _, _, score in scores)
    positives, negatives = (
        [s for _, failed, s in scores if failed is label] for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-9)
    assert metrics["iterations"] > 10
    assert auc >= 0.75


def test_failure_score_is_constant_without_training_data(odd, lake):
    scoring.score_answers(lake, odd.messages, ago(10**9))
    assert set(to_sorted_tuples(lake.read(tables.FAILURE_SCORES), "failure_score")) == {
        (0.5,)
    }


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (None, 0.5)]
    scored_df = make_df(spark, rows, "failed BOOLEAN, failure_score DOUBLE")
    assert answer_failure.area_under_roc(scored_df) == 0.875
