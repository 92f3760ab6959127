"""Pipeline from landed polls to the next-bus serving table for each stop and line."""

import logging
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kerbside.functions.literals import literal
from kerbside.jobs.catalog import load_catalog, stored_catalog
from kerbside.jobs.ingest import ingest_polls
from kerbside.jobs.integrity import require_unique_keys
from kerbside.operators.common.keyed import find_duplicate_keys
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.polls.arrivals import poll_times
from kerbside.operators.polls.observations import (
    REJECT_REASONS,
    build_observations,
    build_rejects,
    resolve_poll_rows,
)
from kerbside.operators.polls.replies import newest_per_stop
from kerbside.operators.serving import next_bus
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.gtfs import GtfsFeed
from kerbside.sources.lakehouse import Lakehouse, Table
from kerbside.sources.scratch import cached, staged
from kerbside.streaming.runner import run_incremental

log = logging.getLogger(__name__)

PIPELINE_TABLES = (
    tables.BRONZE_POLLS,
    tables.OBSERVATIONS,
    tables.STOPS,
    tables.LINES,
    tables.STOP_LINES,
    tables.NEXT_BUS,
)
_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class SilverLoadStats:
    """Counts of polls read, rows inserted and rows quarantined by a silver load."""

    polls_read: int
    inserted: int
    quarantined: int


def create_tables(lake: Lakehouse) -> None:
    """Create any pipeline tables that do not exist yet."""
    for table in PIPELINE_TABLES:
        lake.create(table)


def get_table_sizes(lake: Lakehouse) -> DataFrame:
    """Return the column count and row count of each stored pipeline table."""
    sizes = (
        lake.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{len(lake.stored_schema(table))} AS column_count",
            "count(*) AS row_count",
        )
        for table in PIPELINE_TABLES
    )
    return reduce(DataFrame.union, sizes)


def append_observations(lake: Lakehouse, resolved: DataFrame) -> int:
    """Append observations with new keys and return the number inserted."""
    inserted = lake.append_new(
        tables.OBSERVATIONS, build_observations(resolved)
    ).inserted
    log.info("inserted %d observations", inserted)
    return inserted


def quarantine_rejects(lake: Lakehouse, resolved: DataFrame) -> dict[str, int]:
    """Quarantine rejected polls and arrivals, and return their counts by reason."""
    reject_metrics = Observation()
    count_exprs = (
        expr(f"count_if(reason = '{reason}') AS {reason}") for reason in REJECT_REASONS
    )
    lake.append_new(
        tables.QUARANTINE, build_rejects(resolved).observe(reject_metrics, *count_exprs)
    )
    log.info("quarantined %s", reject_metrics.get)
    return reject_metrics.get


def get_row_count_and_watermark(
    lake: Lakehouse, table: Table
) -> tuple[int, datetime | None]:
    """Return a table's row count and high watermark (the maximum ``ingested_at``)."""
    if not lake.is_written(table):
        return 0, None
    count, micros = (
        lake.read(table).selectExpr("count(*)", "unix_micros(max(ingested_at))").first()
    )
    return count, _EPOCH + timedelta(microseconds=micros) if count else None


def upsert_latest_polls(lake: Lakehouse, polls: DataFrame) -> DataFrame:
    """Upsert and return the latest poll per stop, so that runs need not scan bronze for it."""
    candidates = lake.read(tables.LATEST_POLLS).unionByName(polls)
    lake.replace(tables.LATEST_POLLS, newest_per_stop(candidates))
    return lake.read(tables.LATEST_POLLS)


def load_silver(
    lake: Lakehouse,
    catalog: Catalog,
    incremental: bool = True,
    keep_rejects: bool = True,
) -> SilverLoadStats:
    """Load observations from bronze polls, incrementally from the high watermark or in full.

    The watermark needs no state outside the table, but late-arriving polls behind it are picked up
    only by a full load, which is idempotent. ``transform`` and the streaming jobs do not have this
    limitation.
    """
    watermark = (
        get_row_count_and_watermark(lake, tables.OBSERVATIONS)[1]
        if incremental
        else None
    )
    polls = lake.read(tables.BRONZE_POLLS, since=watermark and watermark.date())
    new_polls = (
        polls.filter(f"ingested_at > {literal(watermark)}") if watermark else polls
    )
    return _store_observations(lake, new_polls, catalog, keep_rejects)


def _store_observations(
    lake: Lakehouse, polls: DataFrame, catalog: Catalog, keep_rejects: bool = True
) -> SilverLoadStats:
    polls_read = polls.count()
    if not polls_read:
        return SilverLoadStats(0, 0, 0)
    resolved = resolve_poll_rows(polls, catalog)
    if not keep_rejects:
        return SilverLoadStats(polls_read, append_observations(lake, resolved), 0)
    # Write rejects first: appending observations advances the watermark, so a retry would skip
    # these polls.
    with cached(resolved):
        quarantined = sum(quarantine_rejects(lake, resolved).values())
        return SilverLoadStats(
            polls_read, append_observations(lake, resolved), quarantined
        )


def rebuild_gold(lake: Lakehouse, board: DataFrame) -> int:
    """Overwrite the serving table and return its row count.

    Raises:
        EmptyResultError: If ``board`` is empty. The existing table continues to serve riders.
    """
    return lake.replace(tables.NEXT_BUS, board, allow_empty=False)


def replace_stops(
    lake: Lakehouse, board: DataFrame, table: Table = tables.NEXT_BUS
) -> None:
    """Replace the serving rows for the stops in ``board``, leaving other stops unchanged."""
    lake.upsert(table, board, by=["stop_id"])


def transform(
    lake: Lakehouse, settings: Settings, incremental: bool = True, by_stop: bool = False
) -> SilverLoadStats:
    """Load bronze polls into silver and gold, incrementally or in full. Runs every minute."""
    catalog = stored_catalog(lake)

    def process_batch(polls: DataFrame) -> SilverLoadStats:
        stats, _ = run_concurrently(
            lake.spark,
            lambda: _store_observations(lake, polls, catalog),
            lambda: upsert_latest_polls(lake, polls),
        )
        return stats

    if incremental:
        batch_stats = run_incremental(
            "transform", lake, lake.stream(tables.BRONZE_POLLS), process_batch
        )
    else:
        batch_stats = [process_batch(lake.read(tables.BRONZE_POLLS))]
    latest_polls = staged(poll_times(lake.read(tables.LATEST_POLLS)))
    observations = lake.read_around(tables.OBSERVATIONS, latest_polls)
    write_gold = replace_stops if by_stop else rebuild_gold
    write_gold(
        lake,
        next_bus.build_from_observations(latest_polls, observations, catalog, settings),
    )
    return SilverLoadStats(
        *map(sum, zip((0, 0, 0), *map(astuple, batch_stats), strict=True))
    )


def run_pipeline(
    lake: Lakehouse, feed: GtfsFeed, replies: DataFrame, settings: Settings
) -> SilverLoadStats:
    """Run every stage in order. Safe to rerun after a failure at any stage."""
    create_tables(lake)
    run_concurrently(
        lake.spark,
        lambda: load_catalog(lake, feed, settings),
        lambda: ingest_polls(lake, replies),
    )
    stats = transform(lake, settings)
    require_unique_keys(lake, tables.OBSERVATIONS)
    return stats


def summarize_pipeline(lake: Lakehouse) -> DataFrame:
    """Return summary counts for the pipeline tables as (``metric``, ``value``) rows."""
    metric_specs = [
        (lake.read(tables.STOPS), {"stops": "true", "stops_in_scope": "in_scope"}),
        (lake.read(tables.LINES), {"lines": "true", "lines_in_scope": "in_scope"}),
        (lake.read(tables.STOP_LINES), {"stop_lines": "true"}),
        (lake.read(tables.BRONZE_POLLS), {"bronze_rows": "true"}),
        (lake.read(tables.QUARANTINE), {"quarantined": "true"}),
        (lake.read(tables.OBSERVATIONS), {"silver_rows": "true"}),
        (lake.read(tables.NEXT_BUS), {"gold_rows": "true", "gold_stale": "is_stale"}),
        (
            find_duplicate_keys(lake.read(tables.OBSERVATIONS), ["_rk"]),
            {"duplicate_keys": "true"},
        ),
    ]
    return reduce(
        DataFrame.union,
        (_compute_count_metrics(df, conditions) for df, conditions in metric_specs),
    )


def _compute_count_metrics(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    map_args = ", ".join(
        f"{literal(name)}, count_if({condition})"
        for name, condition in conditions.items()
    )
    return df.selectExpr(f"map({map_args}) AS counts").selectExpr(
        "explode(counts) AS (metric, value)"
    )


def summarize_lines(spark: SparkSession) -> DataFrame:
    """Summarize stops, observations and serving rows per line from the session's registered tables."""
    return spark.sql("""
        WITH calls AS (
            SELECT line_id, count(DISTINCT stop_id) AS stops,
                count(DISTINCT stop_id) FILTER (WHERE in_scope) AS stops_in_scope
            FROM silver_stop_lines LEFT JOIN silver_stops_dim USING (stop_id) GROUP BY line_id),
        seen AS (
            SELECT line_id, count(*) AS observations, max(datetime_polling) AS last_observed_at
            FROM silver_arrival_observations GROUP BY line_id),
        shown AS (
            SELECT line_id, count(*) AS board_rows, count_if(has_upcoming_bus) AS rows_with_bus,
                count_if(is_stale) AS stale_rows
            FROM gold_stop_line_eta_latest GROUP BY line_id)
        SELECT line_id, line_label, coalesce(stops, 0) AS stops,
            coalesce(stops_in_scope, 0) AS stops_in_scope,
            coalesce(observations, 0) AS observations, last_observed_at,
            coalesce(board_rows, 0) AS board_rows, coalesce(rows_with_bus, 0) AS rows_with_bus,
            coalesce(stale_rows, 0) AS stale_rows
        FROM silver_lines_dim
        LEFT JOIN calls USING (line_id)
        LEFT JOIN seen USING (line_id)
        LEFT JOIN shown USING (line_id)""")
