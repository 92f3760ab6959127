"""Generalised suffix automaton (Blumer et al., 1987) over a set of word sequences."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from math import inf
from typing import NamedTuple

_ROOT = 0


class BenchmarkItem(NamedTuple):
    """A benchmark item. A match of any ``window`` consecutive words counts as contamination."""

    item_id: str
    words: Sequence[bytes]
    window: int


class Overlap(NamedTuple):
    """Overlap between a text and the benchmark items. Spans are end-exclusive word offsets."""

    n_words: int
    spans: list[tuple[int, int]]
    item_ids: list[str]
    longest_match: int


class SuffixAutomaton:
    """Accepts every word n-gram of every item, using at most two states per item word."""

    def __init__(self, items: Iterable[BenchmarkItem]) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._links = [_ROOT]
        self._lengths = [0]
        self._owners: dict[tuple[int, int], list[str]] = defaultdict(list)
        items = [item for item in items if item.words]
        for item in items:
            state = _ROOT
            for word in item.words:
                state = self._extend(state, word)
        for item in items:
            self._mark_windows(item)

        # Propagate windows via suffix links. Each state stores (length, state), shortest first.
        self._windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._edges)
        for window in self._owners:
            self._windows[window[1]] += (window,)
        for state in sorted(range(1, len(self._edges)), key=self._lengths.__getitem__):
            inherited = self._windows[self._links[state]]
            self._windows[state] = tuple(sorted(inherited + self._windows[state]))
        self._shortest = [
            windows[0][0] if windows else inf for windows in self._windows
        ]

    def overlap(self, words: Iterable[bytes]) -> Overlap:
        """Compute a text's overlap in one pass, tracking the longest match ending at each word."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        min_window_lengths = self._shortest
        spans: list[tuple[int, int]] = []
        matched_windows: set[tuple[int, int]] = set()
        state = match_length = longest_match = end = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            if not (state := edges[state].get(word, _ROOT)):
                continue
            match_length += 1
            if match_length > longest_match:
                longest_match = match_length
            if match_length >= min_window_lengths[state]:
                current_windows = [
                    window
                    for window in self._windows[state]
                    if window[0] <= match_length
                ]
                matched_windows.update(current_windows)
                start = end - current_windows[-1][0]
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        item_ids = {
            item_id for window in matched_windows for item_id in self._owners[window]
        }
        return Overlap(end, spans, sorted(item_ids), longest_match)

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._edges[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, _ROOT, self._lengths[last_state] + 1)
        state = last_state
        while word not in self._edges[state]:
            self._edges[state][word] = new_state
            if state == _ROOT:
                return new_state
            state = self._links[state]
        self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is this state's plus ``word``, cloning if needed."""
        target = self._edges[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._links[target], length)
        self._links[target] = clone
        while self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], suffix_link: int, length: int) -> int:
        self._edges.append(edges)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._edges) - 1

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = _ROOT
        for end, word in enumerate(item.words, 1):
            state = self._edges[state][word]
            while self._lengths[self._links[state]] >= item.window:
                state = self._links[state]
            if end >= item.window:
                self._owners[item.window, state].append(item.item_id)
