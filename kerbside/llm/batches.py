"""Helpers for processing Arrow batches within a task using bounded memory."""

import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
WORD_SLICE_BYTES = 1 << 18

_WHITESPACE = re.compile(rb"\s")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured, and return ``df`` unchanged.

    Several copies of each text batch are held outside the JVM heap. At Spark's default batch size,
    they exceed an executor's typical memory overhead.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine batches into zero-copy tables of at least ``size`` bytes; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            table, buffer = pa.Table.from_batches(buffer), []
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the concatenated text bytes and the offsets into it. Nulls are not allowed."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def values(column: pa.Array) -> Iterator[Any]:
    """Yield the column's values as Python objects, converting small chunks to bound memory use."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split the text on ASCII whitespace and yield the words in chunks.

    As Python objects, words take roughly ten times as much memory as the raw text.
    """
    start = 0
    while start < len(text):
        separator = _WHITESPACE.search(text, start + WORD_SLICE_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].split()
        start = stop


def rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
