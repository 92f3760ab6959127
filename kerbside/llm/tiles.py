"""Partition the pairwise comparisons within each cell into tiles of bounded size."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from kerbside.operators.common.keyed import skew_aware_join
from kerbside.sources.scratch import staged


def group_into_tiles(cell_members: DataFrame, block_rows: int) -> GroupedData:
    """Group rows so that each (probe, non-probe) pair in a ``cell`` occurs in exactly one tile.

    The input has ``cell``, ``id`` and ``is_probe`` columns. Probe and non-probe rows are each
    hash-partitioned by id into blocks of about ``block_rows``, and a tile pairs one block from each
    side. This spreads a skewed cell across many tasks without losing pairs. The input is read twice.
    """
    grid_sizes = cell_members.groupBy("cell").agg(
        expr(f"ceil(count_if(NOT is_probe) / {block_rows}) AS height"),
        expr(f"ceil(count_if(is_probe) / {block_rows}) AS width"),
    )
    row_start_expr = "pmod(xxhash64(id), height) * width"
    return (
        skew_aware_join(
            cell_members,
            staged(grid_sizes.filter("height > 0 AND width > 0")),
            ["cell"],
        )
        .selectExpr(
            *cell_members.columns,
            f"""explode(if(is_probe,
                sequence(pmod(xxhash64(id), width), height * width - 1, width),
                sequence({row_start_expr}, {row_start_expr} + width - 1))) AS tile""",
        )
        .groupBy("cell", "tile")
    )
