"""Build poll facts for every line and direction at each in-scope stop.

Unlike observations, facts include rows with no upcoming bus and arrivals with unresolved lines.
"""

from pyspark.sql import DataFrame

from kerbside.functions.keys import POLL_FACT_ENTITY_KEY, row_key
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.network.catalog import Catalog, get_in_scope_stop_ids
from kerbside.operators.network.served import STOP_LINE_KEY
from kerbside.operators.network.service_calendar import with_day_types
from kerbside.operators.polls.arrivals import (
    FIRST_REPORTED_ORDER,
    HAS_KEYS,
    HAS_POLL_TIME,
    explode_polls,
    resolve_directions,
    resolve_lines,
    get_valid_arrivals,
)

_ROW_KEY_EXPR = f"{row_key(POLL_FACT_ENTITY_KEY, 'datetime_polling')} AS _rk"
_MAP_OK_EXPR = "line_id IS NOT NULL AS map_ok"


def build_bus_facts(polls: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the facts that have a bus ID, deduplicated by row key."""
    arrivals = _resolve_zone_lines_and_directions(get_valid_arrivals(polls), catalog)
    return _deduplicate_for_storage(arrivals).selectExpr(_ROW_KEY_EXPR, "*")


def build_polled_services(
    polls: DataFrame,
    catalog: Catalog,
    served_lines: DataFrame,
    with_positions: bool = False,
) -> DataFrame:
    """Build the bus facts plus a null-bus placeholder per poll, served line and direction."""
    return _deduplicate_for_storage(
        _expand_service_rows(polls, catalog, served_lines, with_positions)
    )


def build_poll_facts(
    polls: DataFrame, catalog: Catalog, served_lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the denormalized fact table: a row per bus, or a placeholder if none was reported."""
    # Repartition by poll so deduplication and the bus count share a single shuffle.
    partitioned = _expand_service_rows(polls, catalog, served_lines).repartition(
        "datetime_polling", "stop_id"
    )
    window_spec = f"PARTITION BY datetime_polling, {', '.join(STOP_LINE_KEY)}"
    facts = _to_storage_schema(
        _keep_first_reported(partitioned)
        .selectExpr("*", f"count(bus_id) OVER ({window_spec}) AS buses")
        .filter("bus_id IS NOT NULL OR buses = 0")
    )
    facts_with_day_types = with_day_types(facts, calendar)
    return join_lookup(
        facts_with_day_types, served_lines.drop("line_label"), STOP_LINE_KEY
    ).selectExpr(_ROW_KEY_EXPR, "*")


def _expand_service_rows(
    polls: DataFrame,
    catalog: Catalog,
    served_lines: DataFrame,
    with_positions: bool = False,
) -> DataFrame:
    """Return arrival rows and null-bus placeholder rows, including duplicates.

    Both come from a single pass over the payloads: the poll-level row (position 0) is expanded
    to one row per line and direction served at the stop.
    """
    exploded = explode_polls(polls, with_positions).filter(
        f"{HAS_POLL_TIME} AND (position = 0 OR {HAS_KEYS})"
    )
    expected_services = served_lines.selectExpr(
        "CAST(stop_id AS BIGINT) AS stop_id",
        "0 AS position",
        "struct(line_id, line_label, direction_id) AS service",
    )
    return (
        join_lookup(
            _resolve_zone_lines_and_directions(exploded, catalog),
            expected_services,
            ["stop_id", "position"],
        )
        .filter("position > 0 OR service IS NOT NULL")
        .selectExpr(
            "* EXCEPT (service, line_id, line_label, direction_id)",
            "coalesce(service.line_id, line_id) AS line_id",
            "coalesce(service.line_label, line_label) AS line_label",
            "coalesce(service.direction_id, direction_id) AS direction_id",
        )
    )


def get_zone_arrivals(polls: DataFrame, catalog: Catalog) -> DataFrame:
    """Return valid arrivals at in-scope stops without deduplicating or resolving directions."""
    return _resolve_zone_lines(get_valid_arrivals(polls), catalog).selectExpr(
        "*", _MAP_OK_EXPR
    )


def _resolve_zone_lines(df: DataFrame, catalog: Catalog) -> DataFrame:
    return resolve_lines(
        join_lookup(df, get_in_scope_stop_ids(catalog.stops), ["stop_id"], "inner"),
        catalog,
    )


def _resolve_zone_lines_and_directions(df: DataFrame, catalog: Catalog) -> DataFrame:
    return resolve_directions(_resolve_zone_lines(df, catalog), catalog.lines)


def _deduplicate_for_storage(df: DataFrame) -> DataFrame:
    return _to_storage_schema(_keep_first_reported(df))


def _keep_first_reported(df: DataFrame) -> DataFrame:
    return first_per_key(
        df, ["datetime_polling", "stop_id", POLL_FACT_ENTITY_KEY], FIRST_REPORTED_ORDER
    )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "CAST(stop_id AS STRING) AS stop_id", "* EXCEPT (stop_id)", _MAP_OK_EXPR
    )
