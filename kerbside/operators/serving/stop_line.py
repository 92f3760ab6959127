"""Build the serving table, keyed by stop, line and direction, one column group at a time.

Each ``with_...`` function takes a DataFrame containing the served-stop columns and adds the
column group owned by one job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literal
from kerbside.functions.times import DAY_S, is_stale
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.network.served import STOP_LINE_KEY
from kerbside.settings import Settings

CATALOG_COLUMNS = (
    "line_label",
    "stop_name",
    "direction_text",
    "name_a",
    "name_b",
    "is_terminus",
    "catalog_loaded_at",
    "day_type",
)
ARRIVAL_COLUMNS = (
    "destination",
    "eta_seconds_1",
    "bus_id_1",
    "eta_seconds_2",
    "bus_id_2",
    "has_upcoming_bus",
    "is_stale",
    "origin_stop_notice",
    "updated_at",
)
FREQUENCY_COLUMNS = (
    "freq_observed_weekday_min",
    "freq_observed_weekend_min",
    "freq_sample_size_weekday",
    "freq_sample_size_weekend",
)


def select_top_facts(facts: DataFrame) -> DataFrame:
    """Return the top two facts per key, ranked by latest poll time and then lowest ETA.

    The top facts of a union are a subset of the top facts of its inputs, so only these rows need
    to be retained between merges, regardless of batching, duplicates or late-arriving data.
    """
    rank_expr = f"""dense_rank() OVER (
        PARTITION BY {", ".join(STOP_LINE_KEY)}
        ORDER BY datetime_polling DESC, eta_seconds NULLS LAST, bus_id)"""
    return (
        facts.filter("line_id IS NOT NULL AND direction_id IS NOT NULL")
        .selectExpr("*", f"{rank_expr} AS place")
        .filter("place <= 2")
        .dropDuplicates([*STOP_LINE_KEY, "place"])
        .drop("place")
    )


def _with_next_buses(
    df: DataFrame, top_facts: DataFrame, extra_column: str
) -> DataFrame:
    """Add the latest poll time and a ``buses`` array of up to two of its arrivals, sorted by ETA."""
    sorted_buses_expr = f"sort_array(collect_list(struct(eta_seconds, bus_id, datetime_polling, {extra_column})))"
    next_buses = (
        top_facts.groupBy(*STOP_LINE_KEY)
        .agg(
            expr("max(datetime_polling) AS polled_at"),
            expr(f"{sorted_buses_expr} AS ranked"),
        )
        .selectExpr(
            "* EXCEPT (ranked)",
            """filter(ranked, bus -> bus.datetime_polling = polled_at
                AND bus.eta_seconds IS NOT NULL) AS buses""",
        )
    )
    return df.join(next_buses, STOP_LINE_KEY, "left")


def with_arrivals(df: DataFrame, top_facts: DataFrame, settings: Settings) -> DataFrame:
    """Add the next two buses and status flags. Unpolled rows use the catalog load date as ``updated_at``."""
    catalog_loaded_expr = f"timestamp_seconds(unix_date(catalog_loaded_at) * {DAY_S}L)"
    updated_at_expr = f"coalesce(polled_at, {catalog_loaded_expr})"
    return _with_next_buses(df, top_facts, "destination").selectExpr(
        "* EXCEPT (polled_at, buses)",
        "get(buses, 0).destination AS destination",
        "get(buses, 0).eta_seconds AS eta_seconds_1",
        "get(buses, 0).bus_id AS bus_id_1",
        "get(buses, 1).eta_seconds AS eta_seconds_2",
        "get(buses, 1).bus_id AS bus_id_2",
        "get(buses, 0) IS NOT NULL AS has_upcoming_bus",
        f"{is_stale(updated_at_expr, settings)} AS is_stale",
        "is_terminus AND get(buses, 0) IS NULL AS origin_stop_notice",
        f"{updated_at_expr} AS updated_at",
    )


def get_bus_positions(served_stops: DataFrame, top_facts: DataFrame) -> DataFrame:
    """Return the coordinates of each stop and its next two buses. Facts must include ``bus_position``."""
    return _with_next_buses(served_stops, top_facts, "bus_position").selectExpr(
        *STOP_LINE_KEY,
        "stop_lat",
        "stop_lon",
        "get(buses, 0).bus_id AS bus_id_1",
        "get(buses, 0).bus_position.lat AS bus_lat_1",
        "get(buses, 0).bus_position.lon AS bus_lon_1",
        "get(buses, 1).bus_id AS bus_id_2",
        "get(buses, 1).bus_position.lat AS bus_lat_2",
        "get(buses, 1).bus_position.lon AS bus_lon_2",
    )


def with_frequencies(df: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Join observed frequencies by line, defaulting sample sizes to 0 for unobserved lines."""
    return join_lookup(df, frequencies, ["line_id"]).fillna(
        0, ["freq_sample_size_weekday", "freq_sample_size_weekend"]
    )


def with_day_type(df: DataFrame, calendar: DataFrame, settings: Settings) -> DataFrame:
    """Add ``day_type`` for the run's service date, or null if the date is not in the calendar."""
    today = calendar.filter(f"service_date = {literal(settings.service_date())}")
    return df.withColumn("day_type", today.selectExpr("day_type").scalar())


def diff_served_stops(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two serving table snapshots and label each key as 'added', 'removed' or 'kept'."""
    before_keys = before.selectExpr(
        *STOP_LINE_KEY, "is_terminus AS was_terminus", "true AS was_served"
    )
    after_keys = after.selectExpr(*STOP_LINE_KEY, "is_terminus", "true AS is_served")
    return before_keys.join(after_keys, STOP_LINE_KEY, "full").selectExpr(
        *STOP_LINE_KEY,
        """CASE WHEN was_served IS NULL THEN 'added'
                WHEN is_served IS NULL THEN 'removed'
                ELSE 'kept' END AS change""",
        "was_terminus",
        "is_terminus",
    )
