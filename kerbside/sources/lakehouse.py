"""Table storage backed by plain directories of Spark output files.

Every write goes to a hidden staging directory and is renamed into place once complete, so readers
never see partial output from a failed job. Published directories are immutable, which lets a job
read a table while it writes the next version::

    append-only table   through=LAST_DATE/batch=N/PARTITION=DATE/   all batches are read ...
                        _compacted/version=N/PARTITION=DATE/        ... unless compacted into here
    any other table     [PARTITION=VALUE/]version=N/                the latest version is read

Batches are grouped by their maximum partition date, so reading recent dates lists few of them.
Streams read only the batches, so compaction does not cause rows to be reprocessed.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from itertools import accumulate, groupby
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from kerbside.errors import EmptyResultError, StorageError, WriteConflictError
from kerbside.functions.literals import literal, literals
from kerbside.sources.compacted import INDEX_FILE, CompactedDays
from kerbside.sources.files import Files
from kerbside.sources.scratch import cached


@dataclass(frozen=True)
class Partition:
    """A table's time-based partition specification.

    Attributes:
        column: Partition column name, used in directory names.
        expression: SQL expression for the partition value. Must sort chronologically as a string.
        instant: Source timestamp column, set only if rows with equal keys also share its value.
        kind: SQL type of the partition value. Append-only tables are partitioned by DATE.
    """

    column: str
    expression: str
    instant: str | None = None
    kind: str = "DATE"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: Table name, also used as its directory name.
        ddl: Schema as a DDL string.
        key: Primary key columns. Rows with equal keys must be in the same partition.
        partition: Partition specification. Required for append-only tables.
        append_only: Whether rows are appended rather than overwritten.
        sorted_by: Columns to sort by within each partition, to enable data skipping.
        format: Spark data source format.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition: Partition | None = None
    append_only: bool = False
    sorted_by: tuple[str, ...] = ()
    format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL string."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()


@dataclass(frozen=True)
class AppendResult:
    """The inserted row count, plus the partitions and ``times`` filter covering all input keys."""

    inserted: int
    partitions: list[date]
    times: str = "true"


@dataclass(frozen=True)
class _PendingWrite:
    folder: str
    rows: int


class Lakehouse:
    """Reads and writes the tables under one root directory.

    With ``keep_versions``, each write deletes expired versions, but only those this instance wrote.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, root)
        self._keep_versions = keep_versions
        self._named: set[Table] = set()
        self._published: set[str] = set()

    def create(self, table: Table) -> None:
        """Write the table's schema file if it does not already exist."""
        schema_file = f"{self._folder(table)}/_schema.json"
        if not self._files.exists(schema_file):
            staging_path = self._hidden_path(table)
            self._files.write_text(staging_path, table.schema.json())
            self._files.publish(staging_path, schema_file)

    def stored_schema(self, table: Table) -> StructType:
        """Return the schema that the table was created with."""
        schema_json = self._files.read_text(f"{self._folder(table)}/_schema.json")
        return StructType.fromJson(json.loads(schema_json))

    def is_written(self, table: Table) -> bool:
        """Return whether any job has written to the table yet."""
        return (
            self._files.last_matching(f"{self._folder(table)}/{{*=*,_compacted}}")
            is not None
        )

    def name_in_sql(self, tables: Iterable[Table]) -> None:
        """Register each table's current snapshot as a temporary view named after the table.

        Writes through this instance refresh the views. Call again to see other processes' writes.
        """
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)
            self._named.add(table)

    def locations(self, table: Table, since: date | str = "") -> list[str]:
        """List the latest version or batch paths covering at least all partitions >= ``since``."""
        folder = self._folder(table)
        if not table.partition:
            return list(filter(None, [self._newest_version(folder)]))
        all_paths = self._files.matching(f"{folder}/*=*")
        paths = [
            path for path in all_paths if _parse_partition_value(path) >= str(since)
        ]
        return (
            paths
            if table.append_only
            else list(filter(None, map(self._newest_version, paths)))
        )

    def read(
        self,
        table: Table,
        partitions: Sequence[date | str] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` or those >= ``since``."""
        start = (since or "") if partitions is None else min(partitions, default=None)
        scans = (
            []
            if start is None
            else self._scans(table, start, self._compacted_days(table))
        )
        if not scans:
            columns = ", ".join(_cast_to_field("NULL", field) for field in table.schema)
            return self.spark.sql(f"SELECT {columns} WHERE false")
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
        if partitions:
            df = df.filter(f"{table.partition.column} IN ({literals(partitions)})")
        if since:
            df = df.filter(f"{table.partition.column} >= {literal(since)}")
        return df.selectExpr(*table.columns)

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored rows within the time range that ``df`` spans in each partition."""
        partitions, time_filter = _build_partition_filter(table, df)
        return self.read(table, partitions).filter(time_filter)

    def unstored(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        Intended for wide rows that are cheap to scan twice. A key-only anti join finds the time
        ranges that contain new rows, and full rows are shuffled only for those ranges.
        """
        if not self.is_written(table):
            return df
        key = list(table.key)
        new_df = df.join(self.read_around(table, df), key, "left_anti")
        partitions, time_filter = _build_partition_filter(table, new_df)
        return df.filter(time_filter).join(
            self.read(table, partitions).filter(time_filter), key, "left_anti"
        )

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        self.create(table)
        return self.spark.readStream.load(
            self._folder(table), table.format, table.ddl, recursiveFileLookup=True
        )

    def append(self, table: Table, df: DataFrame) -> AppendResult:
        """Append all rows without deduplicating, rebalancing by date to avoid small files."""
        dated_df = df.withColumn(
            table.partition.column, expr(table.partition.expression)
        )
        pending = self._write(table, dated_df.hint("rebalance", table.partition.column))
        dates = self._dates(pending)
        return AppendResult(self._publish_batch(table, pending, dates), dates)

    def append_new(self, table: Table, df: DataFrame) -> AppendResult:
        """Append the rows whose key is not yet in the table. Keys must be unique within ``df``.

        Usually all keys are new, so rows are staged first and rewritten only if some already exist.
        """
        pending = self._write(table, df)
        time_filter = "true"
        dates = self._dates(pending)
        if dates and self.is_written(table):
            incoming_df = self.spark.read.load(pending.folder, table.format, table.ddl)
            time_filter = _build_partition_filter(table, incoming_df)[1]
            existing_keys = (
                self.read(table, dates).filter(time_filter).selectExpr(*table.key)
            )
            # Semi join first to avoid shuffling the existing keys when the input is small.
            with cached(
                existing_keys.join(incoming_df, list(table.key), "left_semi")
            ) as matched_keys:
                if matched_keys.count():
                    deduplicated = self._write(
                        table,
                        incoming_df.join(matched_keys, list(table.key), "left_anti"),
                    )
                    self._files.remove_own(pending.folder)
                    pending = deduplicated
        return AppendResult(
            self._publish_batch(table, pending, dates), dates, time_filter
        )

    def replace(self, table: Table, df: DataFrame, allow_empty: bool = True) -> int:
        """Overwrite the table, or only the partitions present in ``df``, and return the row count.

        Raises:
            EmptyResultError: If ``df`` is empty and ``allow_empty`` is false. The table is
                left unchanged.
        """
        pending = self._write(table, df)
        if not pending.rows and not allow_empty:
            self._files.remove_own(pending.folder)
            raise EmptyResultError(
                f"no rows for {table.name}; the stored table was kept"
            )
        if table.partition:
            for path in self._parts(pending):
                self._publish(
                    path, self._next_version(f"{self._folder(table)}/{basename(path)}")
                )
            self._files.remove_own(pending.folder)
        else:
            self._publish(pending.folder, self._next_version(self._folder(table)))
        self._after_write(table)
        return pending.rows

    def update(self, table: Table, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite an unpartitioned table with the result of applying ``transform`` to it.

        If another job commits a version concurrently, the update is retried against that version.
        """
        target = self._next_version(self._folder(table))
        pending = self._write(table, transform(self.read(table)))
        try:
            self._publish(pending.folder, target)
        except WriteConflictError:
            self._files.remove_own(pending.folder)
            self.update(table, transform)
        self._after_write(table)

    def upsert(
        self, table: Table, df: DataFrame, by: Sequence[str] | None = None
    ) -> None:
        """Insert rows, replacing existing rows that match on ``by`` (default: the table key)."""
        if not self.is_written(table):
            self.replace(table, df)
            return
        with cached(df):
            existing_df = self.read(table, self.partitions_of(table, df))
            unchanged_df = existing_df.join(df, list(by or table.key), "left_anti")
            self.replace(table, unchanged_df.unionByName(df.selectExpr(*table.columns)))

    def files_per_day(self, table: Table) -> DataFrame:
        """Count the ``rows`` and active ``files`` per ``day`` of an append-only table."""
        return _count_files_per_day(self._located(table, self._compacted_days(table)))

    def compact(self, table: Table, rows_per_file: int = 5_000_000) -> list[date]:
        """Compact an append-only table's partitions that have too many files; return their dates.

        All rewritten partitions are committed atomically. Concurrent appends are safe.

        Raises:
            StorageError: If a partition's row count would change. The table is left unchanged.
        """
        target = self._next_version(self._compacted_folder(table))
        current_index = self._compacted_days(table)
        existing_df = self._located(table, current_index)
        target_files = f"ceil(rows / {rows_per_file})"
        fragmented_df = _count_files_per_day(existing_df).filter(
            f"files > {target_files}"
        )
        if not (
            day_stats := sorted(
                fragmented_df.selectExpr("day", "rows", target_files).collect()
            )
        ):
            return []

        source_df = existing_df.filter(
            f"day IN ({literals(day for day, *_ in day_stats)})"
        )
        repartitioned_df = _repartition_by_file_count(
            source_df, {day: files for day, _, files in day_stats}
        )
        pending = self._write(table, repartitioned_df.selectExpr("row.*"))
        written = self.spark.read.load(pending.folder, table.format).groupBy(
            table.partition.column
        )
        if dict(written.count().collect()) != {
            day: row_count for day, row_count, _ in day_stats
        }:
            self._files.remove_own(pending.folder)
            raise StorageError(f"compacting {table.name} would change its row counts")

        max_batches = (
            source_df.groupBy("day", "through").agg(expr("max(batch)")).collect()
        )
        new_index = current_index.after(basename(target), max_batches)
        self._files.write_text(f"{pending.folder}/{INDEX_FILE}", new_index.to_json())
        self._publish(pending.folder, target)
        self._after_write(table)
        return [day for day, *_ in day_stats]

    def superseded(self, table: Table, keep_versions: int = 1) -> list[str]:
        """List the directories that are no longer needed to read the table.

        A compacted batch is still needed by any stream that has not yet processed it.
        """
        folder = self._folder(table)
        if not table.append_only:
            parent_glob = f"{folder}/*=*" if table.partition else folder
            versions = self._files.matching(f"{parent_glob}/version=*")
            version_groups = (list(paths) for _, paths in groupby(versions, dirname))
            return [
                path
                for paths in version_groups
                for path in paths[: -max(1, keep_versions)]
            ]
        compacted = self._compacted_days(table)
        obsolete_paths = []
        for path in self._files.matching(f"{folder}/through=*/batch=*/*=*"):
            through, batch, day = map(_parse_partition_value, path.split("/")[-3:])
            obsolete_paths += [path] * compacted.covers(day, through, int(batch))
        for path in self._files.matching(
            f"{self._compacted_folder(table)}/version=*/*=*"
        ):
            obsolete_paths += [path] * (
                basename(dirname(path))
                < compacted.versions.get(_parse_partition_value(path), "")
            )
        return obsolete_paths

    def remove_superseded(self, table: Table, keep_versions: int = 1) -> list[str]:
        """Delete the superseded directories written by this instance and return the rest."""
        skipped_paths = []
        for path in self.superseded(table, keep_versions):
            if self._published.isdisjoint((path, dirname(path))):
                skipped_paths.append(path)
            else:
                self._files.remove_own(path)
                self._published.discard(path)
        return skipped_paths

    @staticmethod
    def partitions_of(table: Table, df: DataFrame) -> list[date | str] | None:
        """Return the distinct partition values in ``df``, or None for an unpartitioned table."""
        if table.partition is None:
            return None
        return [
            day
            for (day,) in df.selectExpr(table.partition.expression).distinct().collect()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to these tables."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _scans(
        self, table: Table, since: date | str, compacted: CompactedDays
    ) -> list[DataFrame]:
        def read_paths(paths: list[str], base: str) -> DataFrame:
            schema = [table.ddl]
            if table.partition:
                schema.append(f"{table.partition.column} {table.partition.kind}")
            if table.append_only:
                schema.append("through DATE, batch BIGINT")
            return self.spark.read.load(
                paths, table.format, ", ".join(schema), basePath=base
            )

        locations = self.locations(table, since)
        scans = [read_paths(locations, self._folder(table))] if locations else []
        if days := [day for day in compacted.versions if day >= str(since)]:
            column = table.partition.column
            base = self._compacted_folder(table)
            scans = [
                batches_df.filter(compacted.uncovered(column, days))
                for batches_df in scans
            ]
            scans.append(
                read_paths(
                    [f"{base}/{compacted.versions[d]}/{column}={d}" for d in days], base
                )
            )
        return scans

    def _located(self, table: Table, compacted: CompactedDays) -> DataFrame:
        """Read each current ``row`` of an append-only table with its batch and file metadata."""
        columns = [
            f"struct({', '.join(table.columns)}) AS row",
            f"{table.partition.column} AS day",
            "through",
            "batch",
            "_metadata.file_path AS file",
            "_metadata.row_index AS place",
        ]
        if scans := self._scans(table, "", compacted):
            return reduce(
                DataFrame.union, (scan.selectExpr(*columns) for scan in scans)
            )
        return self.spark.sql(
            "SELECT date(NULL) AS day, string(NULL) AS file WHERE false"
        )

    def _compacted_days(self, table: Table) -> CompactedDays:
        if table.append_only and (
            latest := self._newest_version(self._compacted_folder(table))
        ):
            return CompactedDays.from_json(
                self._files.read_text(f"{latest}/{INDEX_FILE}")
            )
        return CompactedDays()

    def _write(self, table: Table, df: DataFrame) -> _PendingWrite:
        self.create(table)
        folder = self._hidden_path(table)
        observation = Observation()
        partition_cols = []
        df = df.selectExpr(
            *(_cast_to_field(field.name, field) for field in table.schema)
        )
        df = df.observe(observation, expr("count(*) AS rows"))
        if table.partition:
            partition_cols = [table.partition.column]
            df = df.withColumn(table.partition.column, expr(table.partition.expression))
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        df.write.save(folder, table.format, partitionBy=partition_cols)
        return _PendingWrite(folder, observation.get["rows"])

    def _publish_batch(
        self, table: Table, pending: _PendingWrite, dates: list[date]
    ) -> int:
        if not pending.rows:
            self._files.remove_own(pending.folder)
            return 0
        folder = f"{self._folder(table)}/through={max(dates)}"
        latest = self._files.last_matching(f"{folder}/batch=*")
        # Never reuse a batch number, even if its directory was deleted after compaction.
        last_compacted = self._compacted_days(table).last_batch(str(max(dates)))
        try:
            self._publish(
                pending.folder,
                f"{folder}/batch={max(_parse_partition_number(latest), last_compacted) + 1:010d}",
            )
        except WriteConflictError:
            return self._publish_batch(table, pending, dates)
        self._after_write(table)
        return pending.rows

    def _publish(self, staging_path: str, target: str) -> None:
        self._files.publish(staging_path, target)
        self._published.add(self._qualified_root + target.removeprefix(self.root))

    def _after_write(self, table: Table) -> None:
        if table in self._named:
            self.name_in_sql([table])
        if self._keep_versions and not table.append_only:
            self.remove_superseded(table, self._keep_versions)

    @cached_property
    def _qualified_root(self) -> str:
        return self._files.qualified(self.root)

    def _parts(self, pending: _PendingWrite) -> list[str]:
        return self._files.matching(f"{pending.folder}/*=*")

    def _dates(self, pending: _PendingWrite) -> list[date]:
        return [
            date.fromisoformat(_parse_partition_value(path))
            for path in self._parts(pending)
        ]

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _compacted_folder(self, table: Table) -> str:
        return f"{self._folder(table)}/_compacted"

    def _hidden_path(self, table: Table) -> str:
        return f"{self._folder(table)}/_drafts/{uuid4().hex}"

    def _newest_version(self, folder: str) -> str | None:
        return self._files.last_matching(f"{folder}/version=*")

    def _next_version(self, folder: str) -> str:
        return f"{folder}/version={_parse_partition_number(self._newest_version(folder)) + 1:010d}"


def _build_partition_filter(
    table: Table, df: DataFrame
) -> tuple[list[date | str], str]:
    """Return the partitions in ``df`` and a predicate on their time ranges for data skipping."""
    ts_col = table.partition.instant
    if ts_col is None:
        return Lakehouse.partitions_of(table, df), "true"
    bounds = (expr(f"unix_micros({agg_func}({ts_col}))") for agg_func in ("min", "max"))
    ranges = df.groupBy(expr(table.partition.expression)).agg(*bounds).collect()
    predicates = [
        f"{ts_col} >= timestamp_micros({min_ts}) AND {ts_col} <= timestamp_micros({max_ts})"
        for _, min_ts, max_ts in ranges
        if min_ts is not None
    ]
    return [partition for partition, *_ in ranges], " OR ".join(
        [*predicates, f"{ts_col} IS NULL"]
    )


def _count_files_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy("day").agg(
        expr("count(*) AS rows"), expr("count(DISTINCT file) AS files")
    )


def _repartition_by_file_count(
    df: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Hash-partition each day to its target file count, so no task sorts more than one file."""

    def lookup_by_day(values: Iterable[int]) -> str:
        return f"map_from_arrays(array({literals(file_counts)}), array({literals(values)}))[day]"

    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    partition_id = f"{lookup_by_day(offsets)} + pmod(xxhash64(file, place), {lookup_by_day(file_counts.values())})"
    return df.repartitionById(num_partitions, expr(f"int({partition_id})"))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_partition_number(folder: str | None) -> int:
    return int(_parse_partition_value(folder)) if folder else 0


def _cast_to_field(value: str, field: StructField) -> str:
    return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"
