"""Tests for benchmark decontamination, checked against brute-force window matching."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.decontamination import Limits, decontaminate, find_overlaps
from kerbside.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.builders import make_df
from tests.comparison import assert_tables_equal, records, run_sql, to_sorted_tuples
from tests.llm.corpus import documents, preserves_clashing_columns

ITEMS_DDL = "item_id BIGINT, text STRING"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
NINE_WORDS = TWELVE_WORDS.removesuffix(" ten eleven twelve")
FILLER = "more " * 30

words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(words, st.integers(1, 5)), max_size=5), words)
def test_automaton_matches_brute_force(item_specs, doc_words):
    items = [
        BenchmarkItem(str(i), item_words, max(1, min(len(item_words), size)))
        for i, (item_words, size) in enumerate(item_specs)
    ]
    matches = [
        (item, start, length)
        for item in items
        for start in range(len(doc_words))
        for length in range(1, len(doc_words) - start + 1)
        if b"".join(doc_words[start : start + length]) in b"".join(item.words)
    ]
    window_matches = [match for match in matches if match[2] == match[0].window]

    overlap = SuffixAutomaton(items).overlap(doc_words)
    expected_positions = sorted(
        {
            start + offset
            for _, start, length in window_matches
            for offset in range(length)
        }
    )
    assert [
        position for span in overlap.spans for position in range(*span)
    ] == expected_positions
    assert overlap.n_words == len(doc_words)
    assert overlap.item_ids == sorted({item.item_id for item, _, _ in window_matches})
    assert overlap.longest_match == max((length for _, _, length in matches), default=0)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, queries.get_reference_sql("benchmark_overlap"))
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_overlap(spark, sample_folder), expected)


@pytest.fixture
def benchmark(spark):
    items = [
        (9, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (2, "Twelve, Año!"),
        (3, None),
        (4, "?"),
    ]
    return make_df(spark, [*items, (None, "nameless")], ITEMS_DDL)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 80])
def test_edge_case_overlaps_are_independent_of_pass_count(
    spark, benchmark, automaton_bytes
):
    long_text = "x " * 200_000 + f"{TWELVE_WORDS} año"
    texts = [
        None,
        "",
        NINE_WORDS,
        f"{NINE_WORDS.upper()}\n-ten",
        "twelve AÑO",
        long_text,
    ]
    docs_df = documents(spark, [*texts, (3, texts[3]), (None, "Nameless")])
    overlaps_df = find_overlaps(
        docs_df, benchmark, Limits(automaton_bytes=automaton_bytes)
    )
    assert to_sorted_tuples(
        overlaps_df, "doc_id", "n_words", "n_hit", "longest_match", "item_ids"
    ) == [
        (None, 1, 1, 1, [""]),
        (0, 0, 0, 0, []),
        (1, 0, 0, 0, []),
        (2, 9, 0, 9, []),
        (3, 10, 10, 10, ["10", "9"]),
        (4, 2, 0, 1, []),
        (5, 200_013, 13, 12, ["10", "2", "9"]),
    ]


def test_removes_contaminated_spans_and_drops_documents_over_thresholds(
    spark, benchmark
):
    matches_after_removal = f"{FILLER}{NINE_WORDS} nameless ten"
    texts = [
        None,
        f"{FILLER}{NINE_WORDS}",
        f"Él: {TWELVE_WORDS}. {FILLER}nameless",
        f"So {TWELVE_WORDS}",
        matches_after_removal,
    ]
    docs_df = documents(spark, texts).selectExpr("*", "-1L AS n_chars")
    result = decontaminate(docs_df, benchmark).toArrow()
    cleaned_text = f"Él: \n. {FILLER}\n"
    assert to_sorted_tuples(result, "doc_id", "text", "n_chars") == [
        (0, None, -1),
        (1, texts[1], -1),
        (2, cleaned_text, len(cleaned_text)),
    ]
    assert result.column_names == docs_df.columns
    assert preserves_clashing_columns(records(result))


def test_lower_item_coverage_shortens_windows_for_short_items():
    assert [Limits(item_coverage=0.5).window(size) for size in (1, 7, 19, 300)] == [
        1,
        4,
        10,
        10,
    ]


def test_empty_inputs_have_no_overlaps(spark, benchmark):
    assert records(find_overlaps(documents(spark, []), benchmark)) == []
    overlaps_df = find_overlaps(
        documents(spark, [TWELVE_WORDS]), make_df(spark, [], ITEMS_DDL)
    )
    assert to_sorted_tuples(overlaps_df, "n_words", "n_hit") == [(12, 0)]


def test_single_pass_matches_multi_pass_and_avoids_shuffle(spark):
    rng = Random(5)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "c", "é", "e\n", "f"], k=n_words))

    items = [(str(i), make_text(rng.randint(2, 8))) for i in range(8)]
    benchmark_df = make_df(spark, items, "item_id STRING, text STRING")
    texts = [None, "", *(make_text(rng.randrange(30)) for _ in range(300))]
    docs_df = documents(spark, texts)
    single_pass_df, multi_pass_df = (
        decontaminate(docs_df, benchmark_df, Limits(span_words=3, automaton_bytes=size))
        for size in (1 << 20, 80)
    )
    rows = to_sorted_tuples(single_pass_df, "doc_id", "text")
    assert rows == to_sorted_tuples(multi_pass_df, "doc_id", "text")
    assert 2 < len(set(rows) & set(enumerate(texts))) < len(rows) < len(texts)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (single_pass_df, multi_pass_df)
    ]
    assert plans[0].count("ArrowEvalPython") == 1
    assert ["Exchange" in plan for plan in plans] == [False, True]
