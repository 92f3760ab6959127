"""Tests for line-level deduplication, checked against a brute-force reference."""

from random import Random

import pytest

from kerbside.llm import line_dedup, queries
from tests.comparison import assert_tables_equal, records, run_sql, to_sorted_tuples
from tests.llm.corpus import documents, preserves_clashing_columns

DUPLICATE_LINE = "a line that repeats"


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, queries.get_reference_sql("deduplicated_lines"))
    assert_tables_equal(queries.deduplicated_lines(spark, sample_folder), expected)


def test_deduplicates_lines_in_edge_case_documents(spark):
    rows = [
        (1, f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}\nten chars!\nnine char\nÁrbol caído"),
        (2, f"\t{DUPLICATE_LINE.upper()} \r\nten chars!\nnine char\nárbol caído\n"),
        *[(3, DUPLICATE_LINE)] * 2,
        (4, None),
        (5, ""),
        (None, DUPLICATE_LINE),
    ]
    result = line_dedup.drop_repeated_lines(documents(spark, rows)).toArrow()
    assert to_sorted_tuples(result, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, DUPLICATE_LINE, 1, 0),
        (*rows[0], 5, 0),
        (2, "nine char\nárbol caído\n", 5, 2),
        *[(3, "", 1, 1)] * 2,
        (4, None, 1, 0),
        (5, "", 1, 0),
    ]
    assert preserves_clashing_columns(records(result))


@pytest.mark.parametrize("probe_share", [0.0, 0.5])
def test_long_texts_and_skewed_lines_match_brute_force(spark, probe_share):
    rng = Random(1)
    doc_lines = [
        [
            rng.choice([DUPLICATE_LINE, f"line number {rng.randrange(9_000)}"])
            for _ in range(n_lines)
        ]
        for n_lines in [3, 63, 64, 65, 128, 20_000, *[2] * 30]
    ]
    first_doc_by_line = {
        line: doc_id
        for doc_id, lines in reversed(list(enumerate(doc_lines)))
        for line in lines
    }
    docs_df = documents(spark, ["\n".join(lines) for lines in doc_lines])
    deduplicated_df = line_dedup.apply_bitmaps(
        docs_df, line_dedup.build_keep_bitmaps(docs_df, probe_share=probe_share)
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (doc_id, "\n".join(line for line in lines if first_doc_by_line[line] == doc_id))
        for doc_id, lines in enumerate(doc_lines)
    ]


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    bitmaps_df = line_dedup.build_keep_bitmaps(
        documents(spark, [DUPLICATE_LINE, "\n" * 130 + DUPLICATE_LINE + "\n" * 500])
    )
    assert to_sorted_tuples(bitmaps_df) == [(1, [(2, ~0b100)])]
    assert "Python" not in bitmaps_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert records(line_dedup.drop_repeated_lines(documents(spark, []))) == []
