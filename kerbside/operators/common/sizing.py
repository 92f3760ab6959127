"""Partition sizing for shuffles whose output is held in task memory."""

from math import ceil

from pyspark.sql import DataFrame

# Grouping and sorting this many poll facts takes a few hundred megabytes.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses all cores and bounds the rows per task.

    Spark sizes partitions by compressed bytes, but a poll fact is about 30 times larger in memory.
    The row count is used instead, which requires no column reads for a Parquet table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, ceil(df.count() / ROWS_PER_TASK))
