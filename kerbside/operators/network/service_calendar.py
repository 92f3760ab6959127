"""Map service dates to day types: LA (working day), SA (Saturday), FE (Sunday or holiday)."""

from pyspark.sql import DataFrame

from kerbside.functions.literals import literals
from kerbside.functions.times import (
    parse_compact_date,
    parse_day_first_date,
    local_date,
)
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.polls.replies import LATEST_FIRST_ORDER, parse_valid_replies
from kerbside.sources.gtfs import WEEKDAYS

# Ordered from lowest to highest precedence, to break ties when GTFS gives a date several types.
DAY_TYPES = ("LA", "SA", "FE")


def day_window(day_type: str) -> str:
    """Return a SQL expression that maps a day type to its frequency window."""
    return f"""CASE WHEN {day_type} = 'LA' THEN 'weekday'
                    WHEN {day_type} IN ('SA', 'FE') THEN 'weekend' END"""


def build_service_calendar(replies: DataFrame, feed_calendar: DataFrame) -> DataFrame:
    """Return one day type per date, using the latest operator record and falling back to GTFS.

    Holiday dates vary, so the day type is never inferred from the day of the week alone.
    """
    candidates = (
        _parse_operator_calendar(replies)
        .unionByName(_expand_gtfs_calendar(feed_calendar), allowMissingColumns=True)
        .filter(f"service_date IS NOT NULL AND day_type IN ({literals(DAY_TYPES)})")
    )
    precedence = f"array_position(array({literals(DAY_TYPES)}), day_type)"
    dedup_order = f"source = 'operator' DESC, {LATEST_FIRST_ORDER}, position DESC, {precedence} DESC"
    return first_per_key(candidates, ["service_date"], dedup_order).selectExpr(
        "service_date", "day_type", "source"
    )


def with_day_types(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the ``day_type`` of each poll's local date, or null if it is not in the calendar."""
    facts_with_date = facts.selectExpr(
        "*", f"{local_date('datetime_polling')} AS service_date"
    )
    return join_lookup(
        facts_with_date,
        calendar.selectExpr("service_date", "day_type"),
        ["service_date"],
    )


def _parse_operator_calendar(replies: DataFrame) -> DataFrame:
    return (
        parse_valid_replies(
            replies, "calendar", "data ARRAY<STRUCT<date STRING, dayType STRING>>"
        )
        .selectExpr(
            "ingested_at", "ingest_id", "posexplode(body.data) AS (position, entry)"
        )
        .selectExpr(
            f"{parse_day_first_date('entry.date')} AS service_date",
            "entry.dayType AS day_type",
            "'operator' AS source",
            "ingested_at",
            "ingest_id",
            "position",
        )
    )


def _expand_gtfs_calendar(feed_calendar: DataFrame) -> DataFrame:
    return (
        feed_calendar.selectExpr(
            "service_id AS day_type",
            f"{parse_compact_date('start_date')} AS first_day",
            f"{parse_compact_date('end_date')} AS last_day",
            f"array({', '.join(WEEKDAYS)}) AS runs",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS service_date")
        .filter("get(runs, weekday(service_date)) = '1'")
        .selectExpr("service_date", "day_type", "'gtfs' AS source")
    )
