"""Integrity checks on stored tables, run before and after a job."""

from pyspark.sql.functions import xxhash64

from kerbside.errors import DuplicateKeyError, MissingTableError
from kerbside.operators.common.keyed import join_lookup, find_duplicate_keys
from kerbside.sources.lakehouse import Lakehouse, Table
from kerbside.sources.scratch import cached


def require_tables_exist(lake: Lakehouse, *required_tables: Table) -> None:
    """Raise ``MissingTableError`` if any table is missing, so that jobs do not treat it as empty."""
    missing = [table.name for table in required_tables if not lake.is_written(table)]
    if missing:
        raise MissingTableError(f"not loaded yet: {', '.join(missing)}")


def require_unique_keys(lake: Lakehouse, table: Table) -> None:
    """Raise ``DuplicateKeyError`` with an example key if the table contains duplicate keys.

    Keys are long, so their hashes are shuffled instead. Full keys are compared only when their
    hashes match.
    """
    keys = lake.read(table).select(*table.key, xxhash64(*table.key).alias("_hash"))
    with cached(find_duplicate_keys(keys, ["_hash"])) as duplicate_hashes:
        if not duplicate_hashes.count():
            return
        example = find_duplicate_keys(
            join_lookup(keys, duplicate_hashes, ["_hash"], "left_semi"), table.key
        ).first()
    if example is not None:
        raise DuplicateKeyError(
            f"{table.name} holds a key more than once: {example.asDict()}"
        )
