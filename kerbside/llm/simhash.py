"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from xxhash import xxh64_intdigest

from kerbside.llm.batches import limit_arrow_batch_size, values, iter_word_chunks
from kerbside.llm.columns import TEXT_BYTES, stage_with_join_hint, deterministic_uniform
from kerbside.llm.tiles import group_into_tiles
from kerbside.llm.vantage_trees import ShardTree, iter_pairs_within_distance
from kerbside.operators.common.graphs import label_connected_components
from kerbside.operators.common.keyed import skew_aware_join
from kerbside.sources.scratch import staged

HASH_SEED = 42


@dataclass(frozen=True)
class PartitionConfig:
    """Settings for partitioning the search across tasks. They do not affect the result.

    The top ``depth`` levels of the tree are fitted to ``sample_size`` fingerprints and define the
    shards. Pruning becomes less effective as a tree grows, so inputs with more than ``tree_size``
    fingerprints are first split into overlapping groups, each with its own shards. A task searches
    about ``block_rows`` points against the same number of probes, regardless of shard skew.
    """

    depth: int = 4
    sample_size: int = 4096
    tree_size: int = 1 << 20
    block_rows: int = 1 << 17


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` is a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("BIGINT")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words) for text in values(texts)
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return limit_arrow_batch_size(docs).select(
        "doc_id", simhash(expr(TEXT_BYTES)).alias("fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(bit_counts > num_shingles // 2).tobytes()


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles in chunks, carrying trailing words across chunk boundaries."""
    words, num_words = [], 0
    for chunk in iter_word_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        num_words += len(chunk)
        shifted = (islice(words, start, None) for start in range(shingle_words))
        yield map(b" ".join, zip(*shifted, strict=False))
    if 0 < num_words < shingle_words:
        yield [b" ".join(words)]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicates.

    Every pair of fingerprints within Hamming distance ``max_distance`` is connected; the search is
    exact. ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only
    if all its ids are null. Fingerprints are deduplicated first, so copies add no search cost.
    """
    fingerprints = staged(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = staged(
        fingerprints.groupBy("fingerprint").agg(expr("min(doc_id) AS first_id"))
    )
    labels = label_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, config)
    )
    labelled = staged(
        distinct_fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_ids = labelled.groupBy("label").agg(expr("min(first_id) AS linked_id"))
    components = distinct_fingerprints.join(
        skew_aware_join(labelled, min_ids, ["label"]).select(
            "fingerprint", "linked_id"
        ),
        "fingerprint",
        "left",
    ).selectExpr("fingerprint", "coalesce(linked_id, first_id) AS component_id")
    return skew_aware_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Keep all rows with the smallest id in their near-duplicate group, and rows with a null id."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance, config)
    duplicate_ids = stage_with_join_hint(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that preserve the near-duplicate graph's components.

    Each task finds all pairs within ``max_distance`` among its distinct ``fingerprint`` values, but
    emits at most one edge per value, so a dense cluster never produces its full list of pairs.
    """
    num_fingerprints = distinct_fingerprints.count()
    uniform_expr = deterministic_uniform("fingerprint", 0)
    sample = distinct_fingerprints.filter(
        f"{uniform_expr} * {num_fingerprints} < {config.sample_size}"
    ).select("fingerprint")
    tree = ShardTree(np.sort(_to_uint64(sample.toArrow()["fingerprint"])), config.depth)

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_offsets = batch["group"].to_numpy() * tree.shards
            for shard, point_indices, probe_indices in tree.route(
                _to_uint64(batch["id"]), max_distance
            ):
                indices = np.concatenate([point_indices, probe_indices])
                yield pa.record_batch(
                    {
                        "cell": cell_offsets[indices] + shard,
                        "id": batch["id"].take(indices),
                        "is_probe": np.arange(len(indices)) >= len(point_indices),
                    }
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        fingerprints = _to_uint64(tile["id"])
        is_probe = tile["is_probe"].to_numpy()
        pairs = iter_pairs_within_distance(
            fingerprints[~is_probe], fingerprints[is_probe], max_distance
        )
        nodes, roots = _find_component_roots(np.unique(fingerprints), pairs)
        return pa.table(
            {"node": nodes.view(np.int64), "neighbour": roots.view(np.int64)}
        )

    blocking_keys = _blocking_keys_expr(
        ceil(num_fingerprints / config.tree_size), max_distance
    )
    cell_members = distinct_fingerprints.selectExpr(
        "fingerprint AS id", f"explode({blocking_keys}) AS group"
    ).mapInArrow(route_to_cells, "cell BIGINT, id BIGINT, is_probe BOOLEAN")
    return group_into_tiles(staged(cell_members), config.block_rows).applyInArrow(
        search_tile, "node BIGINT, neighbour BIGINT"
    )


def _blocking_keys_expr(reduction_factor: int, max_distance: int) -> str:
    """Build a SQL array of blocking keys such that fingerprints within ``max_distance`` share one.

    By the pigeonhole principle, they match in at least one of ``max_distance + 1`` disjoint bands.
    """
    num_bands = max_distance + 1
    if reduction_factor <= num_bands or num_bands > 64:
        return "array(0L)"
    band_bits = 64 // num_bands
    num_buckets = 1 << min(band_bits, ceil(log2(reduction_factor)))
    keys = (
        f"{band * num_buckets} + (shiftrightunsigned(fingerprint, {band * band_bits}) & {num_buckets - 1})"
        for band in range(num_bands)
    )
    return f"array({', '.join(keys)})"


def _find_component_roots(
    nodes: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on sorted nodes; return non-root nodes and their roots (component minima)."""
    parents = np.arange(len(nodes))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parents[indices]
        while ((ancestors := parents[roots]) != roots).any():
            parents[roots] = parents[ancestors]
            roots = parents[ancestors]
        parents[indices] = roots
        return roots

    for pair in pairs:
        left, right = (np.searchsorted(nodes, side) for side in pair)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            needs_union = left != right
            left = left[needs_union]
            right = right[needs_union]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    roots = nodes[find_roots(np.arange(len(nodes)))]
    return nodes[roots != nodes], roots[roots != nodes]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
