"""Incrementally update the observed frequency of each line from poll facts."""

from pyspark.sql import DataFrame

from kerbside.functions.times import utc_date
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.history import headways, passages
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.scratch import cached

_LINE_DAY_KEYS = ["line_id", "day"]


def refresh_frequencies(lake: Lakehouse, facts: DataFrame, settings: Settings) -> None:
    """Update the frequencies of the lines affected by new or late-arriving poll facts.

    Medians cannot be merged incrementally, but daily gap counts can. Only the affected
    (line, day) pairs are recomputed from their samples, and the medians are derived from the daily
    counts. The refresh is idempotent.
    """
    with cached(
        headways.reduce_to_samples(headways.sightings(facts)).drop("source_rows")
    ) as new_samples:
        run_concurrently(
            lake.spark,
            lambda: lake.append_new(tables.BUS_SAMPLES, new_samples),
            lambda: _recompute_daily_gap_counts(lake, new_samples),
        )
        affected_lines = new_samples.selectExpr("line_id").distinct()
        daily_gaps = join_lookup(
            lake.read(tables.DAILY_GAPS), affected_lines, ["line_id"], "left_semi"
        )
        lake.upsert(tables.LINE_FREQUENCIES, headways.frequencies(daily_gaps, settings))


def measure_headways(
    lake: Lakehouse, settings: Settings, history: DataFrame | None = None
) -> int:
    """Recompute and overwrite the rider-facing headways table, and return its row count."""
    facts = lake.read(tables.POLL_FACTS)
    all_facts = (
        facts
        if history is None
        else history.unionByName(facts.selectExpr(*history.columns))
    )
    return lake.replace(
        tables.PASSAGE_HEADWAYS, passages.compute_window_headways(all_facts, settings)
    )


def _recompute_daily_gap_counts(lake: Lakehouse, new_samples: DataFrame) -> None:
    """Recompute and upsert the gap counts of the affected (line, day) pairs.

    The new samples may already be stored, since duplicates are counted only once.
    """
    samples = new_samples
    if lake.is_written(tables.BUS_SAMPLES):
        day_expr = f"{utc_date('observed_at')} AS day"
        stored = lake.read(
            tables.BUS_SAMPLES, lake.partitions_of(tables.BUS_SAMPLES, new_samples)
        )
        affected_keys = new_samples.selectExpr("line_id", day_expr).distinct()
        matched = join_lookup(
            stored.selectExpr("*", day_expr), affected_keys, _LINE_DAY_KEYS, "left_semi"
        )
        samples = new_samples.unionByName(matched.drop("day"))
    lake.upsert(
        tables.DAILY_GAPS, headways.compute_daily_gaps(samples), by=_LINE_DAY_KEYS
    )
