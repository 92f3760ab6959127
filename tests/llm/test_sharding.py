"""Test min-cost flow against brute force, and resharding with exact round trips."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.sharding import (
    Target,
    plan_resharding,
    read_shards,
    reshard_files,
    write_shards,
)
from kerbside.llm.transport import solve_min_cost_flow
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import documents, preserves_clashing_columns


def get_shard_sizes(rows: list[dict]) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(3, size=5)
    sinks = rng.integers(4, size=6)
    supplies = np.bincount(sources, minlength=3)
    capacities = np.bincount(sinks, minlength=4)
    costs = rng.integers(9, size=(3, 4))
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert flow.min() >= 0
    assert (flow.sum(axis=1) == supplies).all() and (
        flow.sum(axis=0) <= capacities
    ).all()
    assert (flow * costs).sum() == min(
        costs[sources, targets].sum() for targets in permutations(sinks, 5)
    )


def test_large_flow_moves_only_surplus_across_zones():
    rng = np.random.default_rng(0)
    supplies = rng.integers(1, 1 << 36, size=3_000)
    capacities = np.full(600, supplies.sum() // 600 + 1)
    old_zones = rng.integers(3, size=3_000)
    new_zones = rng.integers(3, size=600)
    is_cross_zone = old_zones[:, None] != new_zones
    flow = solve_min_cost_flow(supplies, capacities, 1 + 9 * is_cross_zone)
    surpluses = [
        supplies[old_zones == z].sum() - capacities[new_zones == z].sum()
        for z in range(3)
    ]
    assert flow.min() >= 0
    assert (flow.sum(axis=1) == supplies).all() and (
        flow.sum(axis=0) <= capacities
    ).all()
    assert flow[is_cross_zone].sum() == sum(
        surplus for surplus in surpluses if surplus > 0
    )


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        solve_min_cost_flow(np.array([3]), np.array([2]), np.ones((1, 1)))


def test_balances_documents_across_eight_shards_and_colocates_duplicates(
    spark, sample_folder
):
    texts = dict(
        to_sorted_tuples(run_sql(sample_folder, "SELECT doc_id, text FROM documents"))
    )
    rows = records(queries.balanced_shards(spark, sample_folder))
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    sizes = get_shard_sizes([row | {"text": texts[row["doc_id"]]} for row in rows])
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_hot_key_and_preserves_edge_case_rows(spark, tmp_path):
    rng = Random(1)
    texts = [None, "", "é" * 4_000, *["hot " * 20] * 1_500]
    texts += [str(rng.random()) for _ in range(900)]
    docs = documents(spark, [*texts, (1, ""), (None, "no id")]).selectExpr(
        "*", "7 AS slot"
    )
    plan = plan_resharding(docs, "nullif(doc_id % 2, 0) * 20", Target(8))
    sharded = write_shards(docs, plan, str(tmp_path / "shards")).toArrow()

    assert to_sorted_tuples(sharded, "doc_id", "text") == to_sorted_tuples(
        docs, "doc_id", "text"
    )
    sizes = get_shard_sizes(records(sharded))
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert preserves_clashing_columns(records(sharded))


def test_block_size_is_bounded_for_large_shards(spark):
    docs = documents(spark, [f"text {i:04}" for i in range(4_000)])
    plan = plan_resharding(docs, "0", Target(2, buckets=4, block_bytes=1_000))
    assert sum(block.size for block in plan.blocks) == 40_000
    assert max(block.size for block in plan.blocks) < 1_500
    assert abs(plan.moved_bytes() - 20_000) < 1_000


@pytest.mark.parametrize("old_shards", [1, 30, 200])
def test_plan_respects_max_blocks_across_shard_counts(spark, tmp_path, old_shards):
    docs = documents(spark, [f"text {i:04}" for i in range(4_000)])
    plan = plan_resharding(docs, f"doc_id % {old_shards}", Target(4, max_blocks=400))
    sharded = write_shards(docs, plan, str(tmp_path / "shards")).toArrow()

    assert len(plan.blocks) <= 400
    assert to_sorted_tuples(sharded, "doc_id", "text") == to_sorted_tuples(
        docs, "doc_id", "text"
    )
    assert all(
        abs(size - 10_000) <= 200 for size in get_shard_sizes(records(sharded)).values()
    )


def test_plan_rejects_too_many_source_shards(spark):
    with pytest.raises(ValueError, match="too small for 9 old shards"):
        plan_resharding(
            documents(spark, ["text"] * 9), "doc_id", Target(2, max_blocks=16)
        )


def test_resharding_moves_only_surplus_and_rewrites_only_oversized_shards(
    spark, tmp_path
):
    docs = documents(spark, [f"text {i:04}" for i in range(300)])
    initial_plan = plan_resharding(docs, "doc_id % 3", Target(3))
    write_shards(docs, initial_plan, str(tmp_path / "old"))
    old_paths = {shard: [f"{tmp_path}/old/shard={shard}"] for shard in range(3)}
    target = Target([400, 1_000, 1_200, 900], cost=lambda old, new: abs(old - new))
    new_paths = reshard_files(spark, old_paths, target, str(tmp_path / "new"))

    rows = records(read_shards(spark, new_paths))
    assert (initial_plan.transfers, initial_plan.moved_bytes()) == ({}, 0)
    assert get_shard_sizes(rows) == {0: 400, 1: 1_000, 2: 1_200, 3: 400}
    assert sorted(row["doc_id"] for row in rows) == list(range(300))
    assert sum(row["shard"] != row["doc_id"] % 3 for row in rows) == 60
    assert (
        new_paths[1] == old_paths[1]
        and new_paths[2][0] == old_paths[2][0]
        and old_paths[0][0] not in new_paths[0]
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    docs = documents(spark, [])
    plan = plan_resharding(docs, "0", Target(8))
    assert records(write_shards(docs, plan, str(tmp_path / "shards"))) == []
