"""Tests for held-out domain classifier accuracy and the token totals of fitted sampling rates."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import domains, mixing, queries
from tests.builders import make_df
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import generate_random_text, documents, preserves_clashing_columns

LABELS_DDL = "doc_id BIGINT, domain STRING"
# Synthetic marker words that distinguish the two domains.
DOMAIN_MARKERS = {"code": "def { return }", "talk": "hello dear"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.6, 0.2, 0.2], 3_000).tolist()
    columns = {"doc_id": range(3_000), "n_tokens": rng.integers(900, size=3_000)}
    return spark.createDataFrame(pa.table(columns | {"posterior": posteriors}))


def count_tokens_per_domain(rows: list[dict], weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row["n_tokens"] * np.array(row["posterior"]) for row in rows
    )


def test_posterior_weighted_token_counts_match_targets(profiles):
    config = mixing.Recipe(
        {"a": 1, "b": 2, "c": 1, "absent": 5}, budget=0.5, max_rate=1.7
    )
    mixture = mixing.fit_rates(profiles, "abc", config)
    rows = records(mixture.rates)
    target_tokens = sum(row["n_tokens"] for row in rows) * np.array([1, 2, 1]) / 8

    assert mixture.steps < 15
    assert 0 <= min(row["rate"] for row in rows) < 1e-3
    assert 1.7 - 1e-3 < max(row["rate"] for row in rows) <= 1.7
    assert count_tokens_per_domain(rows, "rate") == pytest.approx(
        target_tokens, rel=1e-3
    )
    assert list(mixture.expected_tokens.values()) == pytest.approx(
        target_tokens, rel=1e-3
    )
    assert count_tokens_per_domain(rows, "copies") == pytest.approx(
        target_tokens, rel=0.08
    )


def test_infeasible_target_is_capped_at_max_rate(spark):
    one_hot_profiles = {
        "doc_id": [1, 2],
        "n_tokens": [90, 10],
        "posterior": [[1.0, 0.0], [0.0, 1.0]],
    }
    config = mixing.Recipe({"a": 45, "b": 55}, max_rate=3, min_gain=1e-6)
    mixture = mixing.fit_rates(
        spark.createDataFrame(pa.table(one_hot_profiles)), "ab", config
    )
    assert mixture.expected_tokens == pytest.approx({"a": 45, "b": 30}, rel=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    doc_domains = list(DOMAIN_MARKERS) * 20
    docs_df = documents(
        spark,
        [
            f"{generate_random_text(rng, 20)} {DOMAIN_MARKERS[domain]}"
            for domain in doc_domains
        ]
        + [None],
    )
    labels_df = make_df(
        spark,
        [*enumerate(doc_domains), (0, "code"), (40, None), (None, "talk")],
        LABELS_DDL,
    )
    return domains.fit_domain_model(docs_df, labels_df)


def test_edge_case_documents_are_classified_and_resampled(spark, model):
    text_ending_in_code = generate_random_text(Random(3), 100_000) + " def return {}"
    docs_df = documents(
        spark,
        [
            None,
            "",
            "hello dear",
            text_ending_in_code,
            (2, "hello dear"),
            (None, "dear"),
        ],
    )
    mixture = mixing.fit_mixture(
        docs_df, model, mixing.Recipe({"code": 1}, budget=2, max_rate=2)
    )
    rates = {row["doc_id"]: row for row in records(mixture.rates)}

    assert [rates[doc_id]["n_tokens"] for doc_id in range(4)] == [0, 0, 2, 100_003]
    assert rates[2]["posterior"][1] > 0.99 and rates[3]["posterior"][0] > 0.9
    assert all(sum(row["posterior"]) == pytest.approx(1) for row in rates.values())
    sampled = records(mixing.resample(docs_df, mixture))
    ids = [row["doc_id"] for row in sampled]
    assert (ids.count(3), ids.count(2), ids.count(None)) == (
        2,
        2 * rates[2]["copies"],
        1,
    )
    assert preserves_clashing_columns(sampled)


def test_rates_are_uniform_without_labels_and_empty_without_documents(spark, model):
    docs_df = documents(spark, ["some text", None])
    config = mixing.Recipe({"code": 1})
    empty_model = domains.fit_domain_model(docs_df, make_df(spark, [], LABELS_DDL))
    assert (
        to_sorted_tuples(
            mixing.fit_mixture(docs_df, empty_model, config).rates, "rate", "copies"
        )
        == [(1, 1)] * 2
    )
    assert records(mixing.fit_mixture(documents(spark, []), model, config).rates) == []


def test_corpus_mixture_matches_domain_weights(spark, sample_folder):
    rows = records(queries.domain_mixture(spark, sample_folder))
    domain_names = [entry["domain"] for entry in rows[0]["posterior"]]
    flattened_rows = [
        row | {"posterior": [entry["probability"] for entry in row["posterior"]]}
        for row in rows
    ]
    token_shares = count_tokens_per_domain(flattened_rows, "rate") / sum(
        row["n_tokens"] for row in rows
    )
    assert dict(zip(domain_names, token_shares, strict=True)) == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=1e-3
    )


def test_held_out_recall_and_accuracy_meet_thresholds(spark, data_dir):
    extract_dir = str(data_dir / "sf0.1")
    docs_df = queries.read_texts(spark, extract_dir)
    labels_df = queries.read_domain_labels(spark, extract_dir)
    model = domains.fit_domain_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0")
    posteriors_df = domains.predict_domain_posteriors(
        docs_df.join(held_out_df, "doc_id"), model
    )
    scored_rows = to_sorted_tuples(
        posteriors_df.join(held_out_df, "doc_id"), "domain", "posterior"
    )
    label_pairs = [
        (domain, model.domains[np.argmax(posterior)])
        for domain, posterior in scored_rows
    ]
    for domain in model.domains:
        assert (
            np.mean(
                [
                    prediction == domain
                    for label, prediction in label_pairs
                    if label == domain
                ]
            )
            > 0.6
        )
    assert np.mean([prediction == label for label, prediction in label_pairs]) > 0.9
