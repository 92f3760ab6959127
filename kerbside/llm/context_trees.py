"""Byte-level prediction by partial matching (PPM) with static counts.

Each byte is encoded in the longest context in which it was observed. Every longer context costs an
escape, weighted by its number of distinct successors (method C; Moffat, 1990), and excludes those
successors from shorter contexts. An n-gram packs a byte and its context into one integer, with the
predicted byte in the least significant position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.llm.batches import get_text_buffers

MAX_ORDER = 6

# This byte never occurs in valid UTF-8, so it can pad the context at the start of a text.
START_PADDING_BYTE = 0xFF


def iter_ngram_windows(
    texts: pa.Array, order: int, window_bytes: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one n-gram per input byte, in windows of bounded size regardless of text length.

    Each window is paired with the offsets of every text within it. Contexts never cross text
    boundaries.
    """
    data, offsets = get_text_buffers(texts)
    for start in range(0, len(data), window_bytes):
        context_start = max(0, start - order)
        stop = min(start + window_bytes, len(data))
        text_starts = (
            offsets[(offsets >= context_start) & (offsets < stop)] - context_start
        )
        ngrams = data[context_start:stop].astype(np.int64)
        prev_bytes = data[context_start:stop]
        for lag in range(1, order + 1):
            prev_bytes = np.roll(prev_bytes, 1)
            prev_bytes[text_starts] = START_PADDING_BYTE
            ngrams |= prev_bytes.astype(np.int64) << (8 * lag)
        yield ngrams[start - context_start :], offsets.clip(start, stop) - start


class _Level(NamedTuple):
    """N-gram counts and successor statistics for one context length."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    successors: np.ndarray
    excluded_from_parent: np.ndarray


class ContextTree:
    """PPM context tree for one language, with context lengths from 0 to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _truncate_ngrams(ngrams, length), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, starts, successors = np.unique(
                level_ngrams >> 8, return_index=True, return_counts=True
            )
            parent_counts = level_counts
            if self._levels:
                parent = self._levels[-1]
                (parent_counts,) = _look_up(
                    parent.grams,
                    _truncate_ngrams(level_ngrams, length - 1),
                    parent.counts,
                )
            totals = np.add.reduceat(level_counts, starts)
            excluded = np.add.reduceat(parent_counts, starts)
            self._levels.append(
                _Level(
                    level_ngrams, level_counts, contexts, totals, successors, excluded
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_count = excluded_bytes = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            level_ngrams = _truncate_ngrams(ngrams, length)
            (count,) = _look_up(level.grams, level_ngrams, level.counts)
            total, successors, next_excluded_count = _look_up(
                level.contexts,
                level_ngrams >> 8,
                level.totals,
                level.successors,
                level.excluded_from_parent,
            )
            escape_count = successors - excluded_bytes
            coded = pending & (escape_count > 0)
            weight = np.where(count > 0, count, escape_count)
            bits[coded] -= np.log2(
                weight[coded] / (total - excluded_count + escape_count)[coded]
            )
            pending &= count == 0
            excluded_count = next_excluded_count
            excluded_bytes = successors
        bits[pending] += np.log2(256 - excluded_bytes[pending])
        return bits


def _truncate_ngrams(ngrams: np.ndarray, context_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (context_bytes + 1)) - 1)


def _look_up(
    sorted_keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each column's values for the query keys, with zero for missing keys."""
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    found = sorted_keys[indices] == query_keys
    return [column[indices] * found for column in columns]
