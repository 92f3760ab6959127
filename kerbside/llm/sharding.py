"""Reshard a corpus to new shard capacities while minimising the bytes moved.

A document's size is the UTF-8 byte length of its text plus one; a null text has size 1. Each old
shard is split into blocks by text hash. A minimum-cost flow determines how many bytes to transfer
between each pair of shards, whole blocks are assigned to those transfers, and only shards with
outgoing blocks are rewritten.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from kerbside.llm.columns import MAX_BROADCAST_ENTRIES, pack_row_struct
from kerbside.llm.transport import solve_min_cost_flow
from kerbside.sources.scratch import staged

ROW_SIZE_EXPR = "coalesce(CAST(octet_length(text) AS BIGINT), 0) + 1"
NO_SHARD = -1

# Maps each shard to its data directories. Stored rows have a ``slot`` column but no ``shard``.
Manifest = Mapping[int, Sequence[str]]


@dataclass(frozen=True)
class Target:
    """Target shard layout: a number of equal-sized shards, or each shard's capacity in bytes.

    ``cost`` returns the integer cost of moving one byte from an old shard to a new one. It breaks
    ties between plans that move the fewest bytes. Capacities are met to within ``tolerance`` times
    the largest capacity, as far as block granularity allows. Each shard has about ``buckets``
    blocks, or more if needed to keep them near ``block_bytes``, since a block is sorted by a single
    task. The block list is collected and broadcast, so the block size increases if the total count
    would exceed ``max_blocks``.
    """

    shards: int | Sequence[int]
    cost: Callable[[int, int], int] = lambda source, destination: 1
    buckets: int = 1024
    block_bytes: int = 1 << 30
    tolerance: float = 0.005
    max_blocks: int = MAX_BROADCAST_ENTRIES

    def capacities(self, total_bytes: int) -> list[int]:
        """Return the capacity of each target shard for a corpus of ``total_bytes``."""
        if not self.shards:
            raise ValueError("there must be a shard at least")
        if isinstance(self.shards, int):
            return [-(-total_bytes // self.shards)] * self.shards
        return list(self.shards)

    def grain(self, total_bytes: int, num_old_shards: int) -> tuple[int, int]:
        """Return the hash bucket count per old shard and the byte threshold for splitting a bucket.

        Each bucket is one block and each split adds another, so each gets half of ``max_blocks``.
        """
        block_budget = self.max_blocks // 2
        if max(num_old_shards, 1) > block_budget:
            raise ValueError(f"max_blocks is too small for {num_old_shards} old shards")
        max_shard_bytes = min(total_bytes, max(self.capacities(total_bytes)))
        target_bytes = min(self.block_bytes, ceil(4 * max_shard_bytes / self.buckets))
        return min(self.buckets, block_budget // max(num_old_shards, 1)), max(
            1, target_bytes, ceil(total_bytes / block_budget)
        )


@dataclass
class Block:
    """One of the ``parts`` of an old shard's hash bucket, with its destination shard."""

    old_shard: int
    bucket: int
    part: int
    parts: int
    rows: int
    size: int
    shard: int
    first_slot: int = 0


@dataclass(frozen=True)
class ReshardPlan:
    """Optimal ``transfers`` in bytes, keyed by (old shard, new shard), and the block assignments."""

    old_shard: str
    buckets: int
    transfers: dict[tuple[int, int], int]
    blocks: list[Block]

    def moved_bytes(self) -> int:
        """Return the number of bytes that move to a different shard."""
        return sum(
            block.size for block in self.blocks if block.shard != block.old_shard
        )


def hash_shard(column: str, num_shards: int) -> str:
    """Return the SQL expression for a row's shard in a corpus hash-partitioned by ``column``."""
    return f"pmod(hash({column}), {num_shards})"


def plan_resharding(
    docs: DataFrame, old_shard_expr: str, target: Target
) -> ReshardPlan:
    """Measure the shards defined by the SQL expression ``old_shard_expr`` and plan the transfers.

    Rows always move if their old shard is null or absent from the target layout. Identical texts in
    an old shard stay co-located, unless their group is too large to move or remain as a unit. Only
    block sizes are collected: at most ``max_blocks`` rows, regardless of corpus size or shard count.
    """
    row_sizes = staged(
        docs.selectExpr(*_row_keys(old_shard_expr), f"{ROW_SIZE_EXPR} AS size")
    )
    total_bytes, num_old_shards = row_sizes.selectExpr(
        "coalesce(sum(size), 0)", "count(DISTINCT old_shard)"
    ).first()
    capacities = target.capacities(total_bytes)
    num_buckets, block_size = target.grain(total_bytes, num_old_shards)
    bucketed = _with_bucket(row_sizes, num_buckets)
    part_counts = bucketed.groupBy("old_shard", "bucket").agg(
        expr(f"ceil(sum(size) / {block_size}) AS parts")
    )
    block_stats = (
        _with_part(bucketed, part_counts)
        .groupBy("old_shard", "bucket", "part", "parts")
        .agg(expr("count(*)"), expr("sum(size)"))
    )
    blocks = [Block(*row, shard=row.old_shard) for row in sorted(block_stats.collect())]

    transfers = _solve_transfers(_sum_shard_bytes(blocks), capacities, target.cost)
    tolerance_bytes = target.tolerance * min(total_bytes, max(capacities))
    _assign_blocks_to_transfers(blocks, transfers, tolerance_bytes)
    _assign_remaining_blocks(blocks, capacities, tolerance_bytes)
    next_slot: Counter[int] = Counter()
    for block in sorted(blocks, key=lambda block: block.shard != block.old_shard):
        block.first_slot = next_slot[block.shard]
        next_slot[block.shard] += block.rows
    return ReshardPlan(old_shard_expr, num_buckets, transfers, blocks)


def write_shards(docs: DataFrame, plan: ReshardPlan, output_dir: str) -> DataFrame:
    """Write the rows to a new directory, partitioned by shard, and read them back.

    Adds ``shard`` and ``slot``, a contiguous zero-based index within the shard. All rows are kept,
    including duplicates. Slots are assigned per block, so no task has to process a whole shard.
    """
    spark = docs.sparkSession
    schema = pa.schema({field.name: pa.int64() for field in fields(Block)})
    blocks = spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, plan.blocks)), schema)
    )
    part_counts = blocks.select("old_shard", "bucket", "parts").distinct()
    row_number_expr = (
        "row_number() OVER (PARTITION BY shard, first_slot ORDER BY text_hash, id_hash)"
    )
    row = (
        col("row")
        .withField("slot", expr(f"first_slot + {row_number_expr} - 1"))
        .withField("shard", expr("CAST(shard AS INT)"))
    )
    bucketed = _with_bucket(
        pack_row_struct(docs, *_row_keys(plan.old_shard)), plan.buckets
    )
    resharded = (
        _with_part(bucketed, part_counts)
        .join(broadcast(blocks), ["old_shard", "bucket", "part"])
        .select(row.alias("row"))
        .select("row.*")
    )
    resharded.write.partitionBy("shard").parquet(output_dir)
    return spark.read.schema(resharded.schema).parquet(output_dir)


def reshard_files(
    spark: SparkSession, manifest: Manifest, target: Target, output_dir: str
) -> Manifest:
    """Reshard stored shards into a new directory and return the updated manifest.

    Only shards with outgoing blocks are rewritten. The others keep their files and slots, and
    incoming rows are written to additional files. Nothing is deleted, so the old manifest stays valid.
    """
    if not any(manifest.values()):
        return {}
    plan = plan_resharding(read_shards(spark, manifest), "shard", target)
    source_shards = {
        block.old_shard for block in plan.blocks if block.shard != block.old_shard
    }
    new_manifest = {
        shard: list(paths)
        for shard, paths in manifest.items()
        if shard not in source_shards
    }
    if source_shards:
        write_shards(
            read_shards(spark, {shard: manifest[shard] for shard in source_shards}),
            plan,
            output_dir,
        )
    for shard in {
        block.shard for block in plan.blocks if block.old_shard in source_shards
    }:
        new_manifest.setdefault(shard, []).append(f"{output_dir}/shard={shard}")
    return dict(sorted(new_manifest.items()))


def read_shards(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read the manifest's directories and add a ``shard`` column. Requires at least one path."""
    shard_dfs = [
        spark.read.parquet(*paths).withColumn("shard", expr(str(shard)))
        for shard, paths in manifest.items()
        if paths
    ]
    while len(shard_dfs) > 1:
        shard_dfs.append(shard_dfs.pop(0).unionByName(shard_dfs.pop(0)))
    return shard_dfs[0]


def _row_keys(old_shard_expr: str) -> list[str]:
    return [
        f"coalesce(CAST({old_shard_expr} AS BIGINT), {NO_SHARD}) AS old_shard",
        "xxhash64(text) AS text_hash",
        "xxhash64(doc_id) AS id_hash",
    ]


def _with_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    return df.withColumn("bucket", expr(f"pmod(text_hash, {num_buckets})"))


def _with_part(df: DataFrame, part_counts: DataFrame) -> DataFrame:
    joined = df.join(broadcast(part_counts), ["old_shard", "bucket"])
    return joined.withColumn("part", expr("pmod(id_hash, parts)"))


def _sum_shard_bytes(blocks: Iterable[Block]) -> Counter[int]:
    shard_bytes: Counter[int] = Counter()
    for block in blocks:
        shard_bytes[block.shard] += block.size
    return shard_bytes


def _solve_transfers(
    shard_bytes: Counter[int],
    capacities: Sequence[int],
    cost: Callable[[int, int], int],
) -> dict[tuple[int, int], int]:
    free_bytes = Counter(dict(enumerate(capacities)))
    excess_bytes = shard_bytes - free_bytes
    free_bytes = free_bytes - shard_bytes
    sources = list(excess_bytes)
    destinations = list(free_bytes)
    costs = np.array(
        [
            [cost(source, destination) for destination in destinations]
            for source in sources
        ]
    )
    flow = solve_min_cost_flow(
        np.array(list(excess_bytes.values())),
        np.array(list(free_bytes.values())),
        costs.reshape(len(sources), len(destinations)),
    )
    return {
        (sources[i], destinations[j]): int(flow[i, j]) for i, j in np.argwhere(flow)
    }


def _assign_blocks_to_transfers(
    blocks: list[Block],
    transfers: Mapping[tuple[int, int], int],
    tolerance_bytes: float,
) -> None:
    """Assign whole buckets to each transfer, largest first, then individual blocks if needed."""
    buckets: dict[int, dict[int, list[Block]]] = defaultdict(lambda: defaultdict(list))
    for block in blocks:
        buckets[block.old_shard][block.bucket].append(block)

    def assign_groups(
        groups: Iterable[list[Block]], remaining_bytes: int, shard: int
    ) -> int:
        sized_groups = [(sum(block.size for block in group), group) for group in groups]
        for size, group in sorted(sized_groups, key=lambda pair: -pair[0]):
            if size <= remaining_bytes and all(
                block.shard == block.old_shard for block in group
            ):
                remaining_bytes -= size
                for block in group:
                    block.shard = shard
        return remaining_bytes

    for (source, destination), num_bytes in sorted(
        transfers.items(), key=lambda item: -item[1]
    ):
        if (
            unassigned_bytes := assign_groups(
                buckets[source].values(), num_bytes, destination
            )
        ) > tolerance_bytes:
            assign_groups(
                ([block] for bucket in buckets[source].values() for block in bucket),
                unassigned_bytes,
                destination,
            )


def _assign_remaining_blocks(
    blocks: list[Block], capacities: Sequence[int], tolerance_bytes: float
) -> None:
    """Move leftover blocks from removed or over-capacity shards to the one with most free space."""
    shard_bytes = _sum_shard_bytes(blocks)
    free_bytes = {
        shard: capacity - shard_bytes[shard]
        for shard, capacity in enumerate(capacities)
    }
    for block in sorted(
        blocks, key=lambda block: (block.shard in free_bytes, -block.size)
    ):
        source_free_bytes = free_bytes.get(block.shard, -np.inf)
        if source_free_bytes < -tolerance_bytes:
            destination = max(free_bytes, key=free_bytes.__getitem__)
            if free_bytes[destination] - block.size > source_free_bytes:
                if block.shard in free_bytes:
                    free_bytes[block.shard] += block.size
                free_bytes[destination] -= block.size
                block.shard = destination
