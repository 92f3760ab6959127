"""Detect and remove benchmark contamination in training documents.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A benchmark has ``item_id`` and ``text`` columns; an item with no words never matches.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, length, when

from kerbside.llm.batches import limit_arrow_batch_size, values, iter_word_chunks
from kerbside.llm.columns import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    stage_with_join_hint,
    pack_row_struct,
)
from kerbside.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from kerbside.sources.scratch import staged

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class Limits:
    """Contamination thresholds and the benchmark size limit per automaton.

    A matching span is contaminated if it has at least ``span_words`` words or covers
    ``item_coverage`` of its benchmark item. A document is dropped if such spans cover more than
    ``document_coverage`` of its words. A benchmark larger than ``automaton_bytes`` is split into
    partitions of about that size and the corpus is scanned once per partition, which does not
    affect the result.
    """

    span_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5
    automaton_bytes: int = 2 << 20

    def window(self, item_words: int) -> int:
        """Return the minimum contaminated span length for an item of ``item_words`` words."""
        return max(1, min(self.span_words, ceil(self.item_coverage * item_words)))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: Limits = Limits()
) -> DataFrame:
    """Return one row of benchmark overlap statistics per document, including clean documents.

    ``spans`` holds the contaminated spans as word position ranges, which cover ``n_hit`` of the
    document's ``n_words`` words. ``item_ids`` lists the matched items as sorted strings (a null ID
    becomes ''). ``longest_match`` is the longest matching run of words, even if below the
    threshold. Null text has no words. Duplicate rows are collapsed, and rows without an ID are
    deduplicated by text.
    """
    return _compute_overlaps(docs, benchmark, config).drop("key")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: Limits = Limits()
) -> DataFrame:
    """Replace each contaminated span with a newline, leaving clean rows unchanged.

    A document is dropped if it exceeds the coverage limit or if removing its spans creates a new
    contaminated span. ``n_chars``, if present, is updated to match the new text. Duplicate rows
    are handled identically.

    If the benchmark fits in one automaton, the corpus is read once, without a shuffle.
    """
    if _count_benchmark_partitions(benchmark, config) > 1:
        return _decontaminate_multi_pass(docs, benchmark, config)
    return _decontaminate_single_pass(
        docs, _build_automaton(_select_benchmark_items(benchmark), config), config
    )


def _decontaminate_single_pass(
    docs: DataFrame, automaton: SuffixAutomaton, config: Limits
) -> DataFrame:
    def decontaminate_text(text: bytes) -> tuple[bool, str | None]:
        """Return whether to keep the document, and its cleaned text if it was modified."""
        n_words, spans, *_ = automaton.overlap(_iter_normalized_words(text))
        if not spans:
            return True, None
        if (
            sum(end - start for start, end in spans)
            > config.document_coverage * n_words
        ):
            return False, None
        cleaned = _remove_spans(text, spans)
        return (
            not automaton.overlap(_iter_normalized_words(cleaned.encode())).spans,
            cleaned,
        )

    @arrow_udf("stays BOOLEAN, text STRING")
    def decontaminate_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"stays": pa.bool_(), "text": pa.string()})
        return pa.array(
            [decontaminate_text(text) for text in values(texts)], result_type
        )

    # Nondeterministic, so Spark does not evaluate the UDF for both the filter and the projection.
    decontaminate_udf = decontaminate_batch.asNondeterministic()
    new_text = col("verdict.text")
    row = when(new_text.isNull(), col("row")).otherwise(_row_with_text(docs, new_text))
    return (
        pack_row_struct(limit_arrow_batch_size(docs))
        .withColumn(
            "verdict", decontaminate_udf(expr("CAST(coalesce(row.text, '') AS BINARY)"))
        )
        .filter("verdict.stays")
        .select(row.alias("row"))
        .select("row.*")
    )


def _decontaminate_multi_pass(
    docs: DataFrame, benchmark: DataFrame, config: Limits
) -> DataFrame:
    rows = pack_row_struct(docs, f"{DOCUMENT_KEY} AS key")
    overlaps = _compute_overlaps(docs, benchmark, config).select(
        "key", "n_words", "n_hit", "spans"
    )
    contaminated = stage_with_join_hint(overlaps.filter("n_hit > 0"), "1 + size(spans)")
    repairable = contaminated.filter(
        f"n_hit <= {config.document_coverage}D * n_words"
    ).select("key", "spans")
    cleaned = staged(
        rows.join(repairable, "key")
        .withColumn(
            "text", _remove_spans_column(expr("CAST(row.text AS BINARY)"), col("spans"))
        )
        .select(_row_with_text(docs, col("text")).alias("row"), "key")
    )
    rescanned = _compute_overlaps(
        cleaned.selectExpr("key AS doc_id", "row.text"), benchmark, config
    )
    return (
        rows.join(contaminated, "key", "left_anti")
        .union(cleaned.join(rescanned.filter("n_hit > 0"), "key", "left_anti"))
        .select("row.*")
    )


def _row_with_text(docs: DataFrame, text: Column) -> Column:
    row = col("row").withField("text", text)
    if "n_chars" not in docs.columns:
        return row
    return row.withField("n_chars", length(text).cast(docs.schema["n_chars"].dataType))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: Limits
) -> DataFrame:
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "doc_id", f"{TEXT_BYTES} AS text")
    scan_results = [
        staged(_scan_for_overlaps(texts, automaton))
        for automaton in _iter_automata(benchmark, config)
    ]
    covered_words_sql = """aggregate(spans, named_struct('words', 0L, 'end', 0), (seen, span) -> named_struct(
        'words', seen.words + greatest(0, span.end - greatest(span.start, seen.end)),
        'end', greatest(span.end, seen.end))).words"""
    return (
        reduce(DataFrame.union, scan_results)
        .groupBy("key", "doc_id")
        .agg(
            expr("max(n_words) AS n_words"),
            expr("max(longest_match) AS longest_match"),
            expr("sort_array(flatten(collect_set(spans))) AS spans"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .withColumn("n_hit", expr(covered_words_sql))
    )


def _iter_automata(benchmark: DataFrame, config: Limits) -> Iterator[SuffixAutomaton]:
    """Yield one automaton per benchmark partition, collecting one partition at a time."""
    num_partitions = _count_benchmark_partitions(benchmark, config)
    for partition_id in range(num_partitions):
        items = _select_benchmark_items(benchmark).filter(
            f"pmod(xxhash64(item_id, text), {num_partitions}) = {partition_id}"
        )
        yield _build_automaton(items, config)


def _select_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id", f"{TEXT_BYTES} AS text"
    )


def _count_benchmark_partitions(benchmark: DataFrame, config: Limits) -> int:
    (total_bytes,) = (
        _select_benchmark_items(benchmark)
        .selectExpr("sum(length(text) + length(item_id))")
        .first()
    )
    return max(1, ceil((total_bytes or 0) / config.automaton_bytes))


def _build_automaton(items: DataFrame, config: Limits) -> SuffixAutomaton:
    tokenized = (
        (item_id, list(_iter_normalized_words(bytes(text))))
        for item_id, text in items.distinct().collect()
    )
    return SuffixAutomaton(
        BenchmarkItem(item_id, words, config.window(len(words)))
        for item_id, words in tokenized
    )


def _scan_for_overlaps(texts: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    @arrow_udf(
        """n_words BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, item_ids ARRAY<STRING>,
        longest_match BIGINT"""
    )
    def scan_batch(batch: pa.Array) -> pa.Array:
        overlaps = [
            automaton.overlap(_iter_normalized_words(text)) for text in values(batch)
        ]
        fields = {
            "n_words": pa.int64(),
            "spans": _SPANS_TYPE,
            "item_ids": pa.list_(pa.string()),
            "longest_match": pa.int64(),
        }
        return pa.array(overlaps, pa.struct(fields))

    scanned = limit_arrow_batch_size(texts).withColumn("found", scan_batch("text"))
    return scanned.select("key", "doc_id", "found.*")


def _iter_normalized_words(text: bytes) -> Iterator[bytes]:
    return chain.from_iterable(iter_word_chunks(text.translate(_NORMALIZATION_TABLE)))


def _remove_spans_column(text: Column, spans: Column) -> Column:
    @arrow_udf("STRING")
    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        ranges = (
            [(span["start"], span["end"]) for span in doc_spans]
            for doc_spans in values(span_lists)
        )
        return pa.array(map(_remove_spans, values(texts), ranges), pa.string())

    return remove_spans_batch(text, spans)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    hit_positions = {position for span in spans for position in range(*span)}
    segments, offset = [], 0
    for position, word in enumerate(_WORD.finditer(text)):
        if position in hit_positions:
            if position - 1 not in hit_positions:
                segments.append(text[offset : word.start()])
            offset = word.end()
    return b"\n".join([*segments, text[offset:]]).decode(errors="replace")
