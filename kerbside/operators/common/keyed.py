"""Key-based deduplication, joins and merges."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given SQL sort order.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``limit``
    rows for a hot key.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{rank} AS _rank").filter(f"_rank <= {limit}").drop("_rank")
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets AQE split skewed partitions. Null keys never match.

    Skew join optimization applies only when both sides come directly from a shuffle, which is not
    true of a side just grouped by the same keys. The null-safe comparison hashes the keys
    differently, forcing a shuffle on that side unless it is small enough to broadcast.
    """
    joined, right_keys, _ = _null_safe_join(left, right, keys, how)
    return joined.drop(*right_keys)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi"] = "left",
) -> DataFrame:
    """Run a ``skew_aware_join`` in which only the lookup can be broadcast, if small enough.

    In an inner join, Spark could broadcast ``df`` instead when its files are highly compressed.
    Inner lookups therefore use a left join plus a filter that the optimizer cannot rewrite as an
    inner join.
    """
    if how != "inner":
        return skew_aware_join(df, lookup, keys, how)
    joined, lookup_keys, is_matched = _null_safe_join(df, lookup, keys, "left")
    return joined.filter(is_matched).drop(*lookup_keys)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> tuple[DataFrame, list[str], str]:
    """Return the joined DataFrame, the renamed right-side keys and a predicate for matched rows."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(
        right.filter(keys_not_null).withColumnsRenamed(key_aliases),
        expr(join_condition),
        how,
    )
    return joined, list(key_aliases.values()), f"{keys_not_null} AND {join_condition}"


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Collection[str],
    *,
    insert: bool = False,
    delete: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target``, updating only ``update_columns`` on matched rows.

    With ``insert``, unmatched source rows are inserted; the source must then have all columns.
    With ``delete``, unmatched target rows are deleted.
    """

    def build_merge_expr(column: str) -> str:
        if column in update_columns:
            return f"if(_change IS NULL, {column}, _change.{column}) AS {column}"
        if insert and column not in keys:
            return f"if(_stored, {column}, _change.{column}) AS {column}"
        return column

    how = ("right" if delete else "full") if insert else ("inner" if delete else "left")
    return (
        target.selectExpr("*", "true AS _stored")
        .join(source.selectExpr(*keys, "struct(*) AS _change"), list(keys), how)
        .selectExpr(*map(build_merge_expr, target.columns))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return df.groupBy(*keys).count().filter("count > 1")
