"""Build observations (one row per bus seen approaching a stop) and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.keys import OBSERVATION_ENTITY_KEY, row_key
from kerbside.operators.common.keyed import first_per_key
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.polls.arrivals import (
    FIRST_REPORTED_ORDER,
    HAS_KEYS,
    HAS_POLL_TIME,
    explode_polls,
    resolve_lines,
)

# Rejection reasons for polls and arrivals. The first matching condition takes precedence.
REJECT_REASONS = {
    "bad_json": "position = 0 AND NOT readable",
    "bad_datetime": f"position = 0 AND NOT {HAS_POLL_TIME}",
    "missing_keys": f"position > 0 AND {HAS_POLL_TIME} AND NOT {HAS_KEYS}",
    "unresolved_line": f"position > 0 AND {HAS_POLL_TIME} AND line_id IS NULL",
}

_IS_ACCEPTED = f"{HAS_POLL_TIME} AND {HAS_KEYS} AND line_id IS NOT NULL"
_ROW_KEY_EXPR = f"{row_key(OBSERVATION_ENTITY_KEY, 'datetime_polling')} AS _rk"


def resolve_poll_rows(polls: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode polls and resolve their lines, producing the input for the rest of this module."""
    return resolve_lines(explode_polls(polls), catalog)


def build_observations(resolved_rows: DataFrame) -> DataFrame:
    """Return accepted arrivals, deduplicated by row key."""
    deduplicated = first_per_key(
        resolved_rows.filter(_IS_ACCEPTED),
        ["datetime_polling", OBSERVATION_ENTITY_KEY],
        FIRST_REPORTED_ORDER,
    )
    return deduplicated.selectExpr(
        _ROW_KEY_EXPR,
        "stop_id",
        "line_id",
        "line_label",
        "bus_id",
        "coalesce(destination, '') AS destination",
        "eta_seconds",
        "datetime_polling",
        "ingested_at",
    )


def build_rejects(resolved_rows: DataFrame) -> DataFrame:
    """Return rejected polls (position 0) and arrivals with their rejection reasons."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_REASONS.items()
    )
    return (
        resolved_rows.selectExpr(
            "ingest_id",
            "position",
            "request_stop_id",
            f"CASE {when_clauses} END AS reason",
            "line_label",
            "bus_id",
            "ingested_at",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def find_key_collisions(resolved_rows: DataFrame) -> DataFrame:
    """Find distinct observations whose row keys collide because the key has no separators."""
    return (
        resolved_rows.filter(_IS_ACCEPTED)
        .groupBy("stop_id", "line_id", "bus_id", "datetime_polling")
        .agg(expr("count(DISTINCT ingest_id, position) AS arrivals"))
        .selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY datetime_polling, {OBSERVATION_ENTITY_KEY}) AS combinations",
        )
        .filter("combinations > 1")
        .selectExpr(_ROW_KEY_EXPR, "*")
    )
