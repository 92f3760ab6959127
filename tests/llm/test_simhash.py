"""Test SimHash fingerprints, vantage-point trees and near-duplicate groups against brute force."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from kerbside.llm import queries, simhash
from kerbside.llm.batches import WORD_SLICE_BYTES
from kerbside.llm.vantage_trees import ShardTree, iter_pairs_within_distance
from kerbside.operators.common.graphs import label_connected_components
from tests.builders import make_df, table
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    DOCS_DDL,
    generate_random_text,
    documents,
    preserves_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints: np.ndarray, max_distance: int) -> set[frozenset]:
    index_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return {
        frozenset(fingerprints[pair].tolist())
        for pair in index_pairs
        if pair[0] < pair[1]
    }


def find_connected_components(pairs) -> dict[int, frozenset]:
    components = {}
    for pair in pairs:
        merged = frozenset().union(*(components.get(node, {node}) for node in pair))
        if any(components.get(node) != merged for node in pair):
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def prints() -> np.ndarray:
    """Return random fingerprints with one near-duplicate each, a long chain and a dense cluster."""
    rng = Random(1)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(900)]
    fingerprints += [
        flip_random_bits(value, rng.randint(1, 5)) for value in fingerprints
    ]
    for _ in range(120):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    fingerprints += [flip_random_bits(0, rng.randint(0, 4), 14) for _ in range(300)]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("reach", [0, 1, 3, 5])
@pytest.mark.parametrize("sampled", [0, 1, 500])
def test_sharded_tree_search_matches_brute_force(prints, reach, sampled):
    routes = list(ShardTree(prints[::-4][:sampled], depth=3).route(prints, reach))
    actual_pairs = {
        frozenset(pair)
        for _, members, probes in routes
        for left, right in iter_pairs_within_distance(
            prints[members], prints[probes], reach
        )
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }
    assert sum(len(members) for _, members, _ in routes) == len(prints)
    assert actual_pairs == find_close_pairs(prints, reach)


def test_partitioning_preserves_connected_components(spark, prints):
    fingerprints_df = make_df(
        spark, [(value,) for value in prints.view(np.int64)], "fingerprint BIGINT"
    )
    config = simhash.PartitionConfig(depth=2, tree_size=300, block_rows=150)
    nodes_by_label = defaultdict(set)
    for node, label in to_sorted_tuples(
        label_connected_components(
            simhash.find_spanning_edges(fingerprints_df, 3, config)
        )
    ):
        nodes_by_label[label].add(node % 2**64)
    expected = set(find_connected_components(find_close_pairs(prints, 3)).values())
    assert set(map(frozenset, nodes_by_label.values())) == expected


def test_document_groups_match_brute_force(spark, sample_folder, tmp_path):
    docs = to_sorted_tuples(
        run_sql(sample_folder, "SELECT doc_id, text FROM documents")
    )
    docs += [(10_000 + doc_id, f"{text} and more") for doc_id, text in docs[:100]]
    pq.write_table(table(docs, DOCS_DDL), tmp_path / "documents.parquet")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    groups = find_connected_components(
        find_close_pairs(np.array(list(set(fingerprints.values())), np.uint64), 3)
    )
    min_id_by_group = {
        groups.get(value, value): doc_id
        for doc_id, value in reversed(fingerprints.items())
    }
    assert groups
    assert to_sorted_tuples(queries.simhash_components(spark, str(tmp_path))) == [
        (doc_id, f"{value:016x}", min_id_by_group[groups.get(value, value)])
        for doc_id, value in fingerprints.items()
    ]


def test_deduplicates_edge_case_documents(spark):
    long_text = generate_random_text(Random(2), 100_000)
    texts = [None, "", " \n", "Two words", "two\tWORDS", "Él", "él", "a\xa0b c d"]
    texts += [long_text, f"{long_text} end"]
    docs = documents(spark, [*texts, (3, texts[3]), (None, "Él")])
    expected = sorted((plain_fingerprint(text),) for text in [*texts, texts[3], "Él"])
    fingerprint_rows = to_sorted_tuples(
        simhash.compute_fingerprints(docs), "fingerprint"
    )
    assert sorted((value % 2**64,) for (value,) in fingerprint_rows) == expected
    deduplicated = simhash.drop_near_duplicates(docs).toArrow()
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
    ]
    assert preserves_clashing_columns(records(deduplicated))


def test_shingles_span_slice_boundaries_in_long_texts(spark):
    gap = " " * (2 * WORD_SLICE_BYTES)
    long_word = "x" * (2 * WORD_SLICE_BYTES)
    texts = [gap, *(gap.join("abcde"[:num_words]) + gap for num_words in range(1, 6))]
    texts += [
        f"a {long_word} b {long_word} c",
        generate_random_text(Random(3), 120_000),
    ]
    fingerprint_rows = to_sorted_tuples(
        simhash.compute_fingerprints(documents(spark, texts))
    )
    assert [value % 2**64 for _, value in fingerprint_rows] == list(
        map(plain_fingerprint, texts)
    )


def test_empty_input_produces_no_groups(spark):
    assert records(simhash.find_near_duplicate_groups(documents(spark, []))) == []
