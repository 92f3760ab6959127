"""Helpers for materializing intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kerbside.errors import StorageError
from kerbside.sources.files import Files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under the cluster's checkpoint directory, deleted on application exit."""
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/kerbside-{uuid4().hex}"
    Files(spark, scratch_dir).make_temporary(scratch_dir)
    return scratch_dir


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise StorageError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def staged(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, optionally in another session.

    This truncates the lineage and gives Spark accurate size statistics for broadcast decisions.
    """
    spark = reader or rows.sparkSession
    staging_path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def staged_with(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, int | None]:
    """Materialize a DataFrame and return it with an aggregate observed during the write."""
    observation = Observation()
    return (
        staged(rows.observe(observation, expr(f"{agg_expr} AS value"))),
        observation.get["value"],
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, unless it is already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
