"""Build the next-bus table for each line at each polled stop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.times import is_stale
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.polls.arrivals import (
    poll_times,
    resolve_lines,
    get_valid_arrivals,
)
from kerbside.operators.polls.latest import filter_polls_at_latest_times
from kerbside.operators.polls.observations import build_observations, resolve_poll_rows
from kerbside.settings import Settings

_STOP_LINE_KEY = ["stop_id", "line_id"]
_ETA_ORDER = "eta_seconds NULLS LAST, bus_id"


def build_from_polls(
    latest_times: DataFrame, polls: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Build the next-bus table from polls when observations are not persisted."""
    observations = build_observations(
        resolve_poll_rows(filter_polls_at_latest_times(polls, latest_times), catalog)
    )
    return build_from_observations(latest_times, observations, catalog, settings)


def build_from_observations(
    latest_times: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    settings: Settings,
) -> DataFrame:
    """Build the next-bus table from the observations at each stop's latest poll time."""
    latest_observations = join_lookup(
        observations, latest_times, ["stop_id", "datetime_polling"], "left_semi"
    )
    return _build_board(
        latest_times,
        first_per_key(latest_observations, _STOP_LINE_KEY, _ETA_ORDER),
        catalog,
        settings,
    )


def build_from_latest_polls(
    latest_polls: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Build the next-bus table from only each stop's latest poll, when no history is available."""
    stop_arrivals = resolve_lines(
        get_valid_arrivals(latest_polls).filter("stop_id = request_stop_id"), catalog
    )
    next_arrivals = first_per_key(
        stop_arrivals, _STOP_LINE_KEY, f"{_ETA_ORDER}, position"
    )
    return _build_board(poll_times(latest_polls), next_arrivals, catalog, settings)


def _build_board(
    latest_times: DataFrame,
    next_arrivals: DataFrame,
    catalog: Catalog,
    settings: Settings,
) -> DataFrame:
    """Return one row per polled stop and scheduled line, to distinguish 'no bus' from 'no line'."""
    lines_at_stop = catalog.stop_lines.groupBy(*_STOP_LINE_KEY, "line_label").agg(
        expr("bool_or(is_terminus) AS is_terminus")
    )
    headsigns = catalog.lines.selectExpr(
        "line_id", "coalesce(name_a, name_b) AS headsign"
    )
    polled_lines = join_lookup(
        join_lookup(lines_at_stop, headsigns, ["line_id"]),
        latest_times,
        ["stop_id"],
        "inner",
    )
    etas = next_arrivals.selectExpr(*_STOP_LINE_KEY, "destination", "eta_seconds")
    return polled_lines.join(etas, _STOP_LINE_KEY, "left").selectExpr(
        *_STOP_LINE_KEY,
        "line_label",
        "coalesce(nullif(destination, ''), headsign, '') AS destination",
        "eta_seconds",
        "eta_seconds IS NOT NULL AS has_upcoming_bus",
        "is_terminus AND eta_seconds IS NULL AS origin_stop_notice",
        f"{is_stale('datetime_polling', settings)} AS is_stale",
        "datetime_polling AS updated_at",
    )


def refresh_staleness(next_bus_df: DataFrame, settings: Settings) -> DataFrame:
    """Recompute ``is_stale`` for stored rows as of the current run."""
    return next_bus_df.withColumn("is_stale", expr(is_stale("updated_at", settings)))
