"""Data quality checks run on a GTFS feed before it is loaded."""

from pyspark.sql import DataFrame

from kerbside.errors import InvalidFeedError
from kerbside.functions.literals import literal
from kerbside.functions.numbers import integer, number, stop_number
from kerbside.functions.text import is_not_blank
from kerbside.operators.common.keyed import join_lookup
from kerbside.sources.gtfs import GtfsFeed


def require_directions(trips: DataFrame) -> None:
    """Raise ``InvalidFeedError`` if no trip has a direction, as the serving key needs one."""
    if trips.filter(is_not_blank("direction_id")).isEmpty():
        raise InvalidFeedError("direction_id is blank on every trip")


def build_feed_report(feed: GtfsFeed) -> DataFrame:
    """Return one row per check with the number of rows the catalog load would skip or drop."""
    stop_checks = _count_violations(
        feed.stops.selectExpr("*", f"{stop_number('stop_id')} AS number"),
        stop_without_number="count_if(number IS NULL)",
        stop_number_repeated="count(number) - count(DISTINCT number)",
        stop_without_position=f"count_if({number('stop_lat')} + {number('stop_lon')} IS NULL)",
    )
    trip_checks = _count_violations(
        _flag_known_keys(feed.trips, feed.routes, "route_id"),
        fatal={"trip_bad_direction": f"count_if({is_not_blank('direction_id')}) = 0"},
        trip_unknown_route="count_if(known_route_id IS NULL)",
        trip_bad_direction=f"count(*) - count_if({integer('direction_id')} IN (0, 1))",
    )
    stop_time_checks = _count_violations(
        _flag_known_keys(
            _flag_known_keys(feed.stop_times, feed.trips, "trip_id"),
            feed.stops,
            "stop_id",
        ),
        call_unknown_trip="count_if(known_trip_id IS NULL)",
        call_unknown_stop="count_if(known_stop_id IS NULL)",
    )
    return stop_checks.union(trip_checks).union(stop_time_checks)


def _flag_known_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    parent_keys = (
        parent_df.filter(is_not_blank(key))
        .selectExpr(key, f"true AS known_{key}")
        .distinct()
    )
    return join_lookup(df, parent_keys, [key])


def _count_violations(
    df: DataFrame, fatal: dict[str, str] | None = None, **checks: str
) -> DataFrame:
    """Evaluate all checks for one GTFS file in a single aggregation."""
    check_structs = (
        f"""struct({literal(name)} AS check_name, count(*) AS checked_rows, {count_expr} AS bad_rows,
            {(fatal or {}).get(name, "false")} AS is_fatal)"""
        for name, count_expr in checks.items()
    )
    return df.selectExpr(f"array({', '.join(check_structs)}) AS checks").selectExpr(
        "inline(checks)"
    )
