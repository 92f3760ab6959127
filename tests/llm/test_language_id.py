"""Tests for context trees against a reference PPM coder, and for held-out language ID accuracy."""

from collections import Counter, defaultdict
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import language_id, queries
from kerbside.llm.context_trees import ContextTree, iter_ngram_windows
from tests.builders import make_df
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import generate_random_text, documents, preserves_clashing_columns

LABELLED_DDL = "text STRING, lang STRING"
SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "stra schw pf ö zg"}


def build_context_tree(texts: list[bytes], order: int) -> ContextTree:
    windows = [
        ngrams
        for ngrams, _ in iter_ngram_windows(pa.array(texts), order, window_bytes=5)
    ]
    return ContextTree(*np.unique(np.concatenate(windows), return_counts=True), order)


def compute_reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for sample in (b"\xff" * order + sample for sample in training_texts):
        for end in range(order, len(sample)):
            for length in range(order + 1):
                counts_by_context[sample[end - length : end]][sample[end]] += 1
    bits, padded = 0.0, b"\xff" * order + text
    for end in range(order, len(padded)):
        excluded = set()
        for length in range(order, -1, -1):
            next_byte_counts = counts_by_context[padded[end - length : end]]
            counts = {
                byte: n for byte, n in next_byte_counts.items() if byte not in excluded
            }
            if counts:
                weight = counts.get(padded[end], len(counts))
                bits -= log2(weight / (sum(counts.values()) + len(counts)))
            if padded[end] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_coder(order):
    rng = Random(order)
    training_texts = [
        generate_random_text(rng, n_words).encode() for n_words in (0, 1, 30, 5)
    ]
    texts = [
        b"",
        b"k",
        generate_random_text(rng, 40).encode(),
        "año 🚌".encode(),
        b"",
        training_texts[2],
        b"",
    ]
    model = language_id.LanguageModel(
        order, {"aa": build_context_tree(training_texts, order)}
    )
    expected = [
        compute_reference_code_length(training_texts, text, order) for text in texts
    ]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"zab", b"zzz"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = np.array([int.from_bytes(context + bytes([byte])) for byte in range(256)])
    bits = build_context_tree([b"abracadabra", b"cabs"], 3).code_lengths(ngrams)
    assert np.exp2(-bits).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_random_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in "123"
    ]
    rows += [(text, "cc") for text, lang in rows if lang == "bb"]
    edge_cases = [(None, "dd"), ("123", "dd"), ("text", None), rows[0]]
    return language_id.fit_language_model(
        make_df(spark, rows + edge_cases, LABELLED_DDL)
    )


def test_language_id_handles_edge_case_texts(spark, model):
    rng = Random(2)
    mixed_language_text = generate_random_text(
        rng, 2_000, SYLLABLES["aa"]
    ) + generate_random_text(rng, 300_000, SYLLABLES["bb"])
    texts = [
        None,
        "",
        "12 + 7!",
        "kalo mitu",
        "kalo mitu",
        "schwöpf",
        "버스 정류장",
        mixed_language_text,
    ]
    docs_df = documents(spark, texts)
    rows = records(language_id.identify_languages(docs_df, model).drop("text"))

    assert list(model.trees) == ["aa", "bb", "cc"]
    assert [row["lang_pred"] for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [round(row["score"], 1) for row in rows] == [0, 0, 0, 1, 1, 0.5, 0, 0.5]
    assert rows[7]["lang_pred"] == "bb"
    assert preserves_clashing_columns(rows)
    filtered_df = language_id.filter_by_language_score(docs_df, model, min_score=0.4)
    assert to_sorted_tuples(filtered_df, "doc_id") == [(3,), (4,), (5,), (7,)]


def test_empty_training_set_or_input_identifies_no_language(spark, model):
    empty_model = language_id.fit_language_model(make_df(spark, [], LABELLED_DDL))
    predictions_df = language_id.identify_languages(
        documents(spark, ["kalo"]), empty_model
    )
    assert to_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert records(language_id.identify_languages(documents(spark, []), model)) == []


def test_held_out_accuracy_meets_threshold(spark, sample_folder):
    true_labels = dict(
        to_sorted_tuples(run_sql(sample_folder, "SELECT doc_id, lang FROM documents"))
    )
    rows = records(queries.document_languages(spark, sample_folder))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) > 4 * len(is_correct) > 0
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in rows)
