"""Streaming jobs that process polls from the landing zone into the serving tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.jobs.frequencies import refresh_frequencies
from kerbside.jobs.ingest import append_polls
from kerbside.jobs.next_bus import upsert_latest_polls
from kerbside.jobs.stop_line import run_alerts, run_arrivals
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.polls.facts import build_bus_facts
from kerbside.operators.serving import next_bus
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.landing import repartition_small_scan
from kerbside.streaming.runner import start, with_heartbeat


def ingest_polls(
    lake: Lakehouse, replies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append successful polls and failed calls to their respective bronze tables exactly once."""
    return start(
        "ingest_polls", lake, replies, lambda df: append_polls(lake, df), interval
    )


def store_bus_facts(
    lake: Lakehouse,
    polls: DataFrame,
    load_catalog: Callable[[], Catalog],
    interval: str | None = None,
) -> StreamingQuery:
    """Append bus facts, deduplicating by key regardless of how late a poll is replayed."""

    def process_batch(batch_df: DataFrame) -> None:
        lake.append_new(
            tables.BUS_FACTS,
            build_bus_facts(repartition_small_scan(batch_df), load_catalog()),
        )

    return start("store_bus_facts", lake, polls, process_batch, interval)


def serve_next_bus(
    lake: Lakehouse,
    polls: DataFrame,
    load_catalog: Callable[[], Catalog],
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the next-bus table in sync with the latest poll for each stop."""

    def process_batch(batch_df: DataFrame) -> None:
        affected_stops = batch_df.selectExpr(
            "request_stop_id", "request_stop_id AS stop_id"
        ).distinct()
        latest_polls = upsert_latest_polls(lake, batch_df).join(
            affected_stops, "request_stop_id", "left_semi"
        )
        unchanged_df = lake.read(tables.NEXT_BUS).join(
            affected_stops, "stop_id", "left_anti"
        )
        updated_df = next_bus.build_from_latest_polls(
            latest_polls, load_catalog(), settings
        )
        lake.replace(
            tables.NEXT_BUS,
            updated_df.unionByName(next_bus.refresh_staleness(unchanged_df, settings)),
        )

    return start("serve_next_bus", lake, with_heartbeat(polls), process_batch, interval)


def serve_stop_lines(
    lake: Lakehouse, replies: DataFrame, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Run the arrivals and alert jobs on each micro-batch, using the latest stored catalogue."""

    def process_batch(batch_df: DataFrame) -> None:
        run_arrivals(lake, repartition_small_scan(batch_df), settings)
        run_alerts(lake, batch_df, lake.read(tables.LINES), settings)

    return start(
        "serve_stop_lines", lake, with_heartbeat(replies), process_batch, interval
    )


def track_frequencies(
    lake: Lakehouse, facts: DataFrame, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Refresh the frequencies of the lines affected by each micro-batch of poll facts."""

    def process_batch(batch_df: DataFrame) -> None:
        refresh_frequencies(lake, batch_df, settings)

    return start("track_frequencies", lake, facts, process_batch, interval)
