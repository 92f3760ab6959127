"""Build service alerts. Feeds publish full snapshots, so only the latest per feed is used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.keys import ALERT_ENTITY_KEY, row_key
from kerbside.functions.literals import literal
from kerbside.functions.numbers import integer
from kerbside.functions.text import is_not_blank, non_blank
from kerbside.functions.times import from_epoch_seconds, time_bucket_start
from kerbside.operators.common.json_objects import with_json_body
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.polls.replies import LATEST_FIRST_ORDER, parse_valid_replies
from kerbside.settings import Settings

ALERT_TEXT_COLUMNS = ("alert_header", "alert_cause", "alert_effect", "alert_url")
ALERT_COLUMNS = ("alert_active", *ALERT_TEXT_COLUMNS)

_TRANSLATED_STRING_TYPE = "STRUCT<translation ARRAY<STRUCT<text STRING>>>"
_ENTITY_FIELDS = f"""entity ARRAY<STRUCT<id STRING, alert STRUCT<
    active_period ARRAY<STRUCT<start STRING, end STRING>>,
    informed_entity ARRAY<STRUCT<route_id STRING>>,
    cause STRING, effect STRING, url {_TRANSLATED_STRING_TYPE}, header_text {_TRANSLATED_STRING_TYPE}>>>"""


def _parse_epoch_timestamp(column: str) -> str:
    return from_epoch_seconds(integer(column, "BIGINT"))


def parse_snapshots(replies: DataFrame) -> DataFrame:
    """Return valid snapshots with their header timestamp, falling back to ingestion time."""
    snapshot_at_expr = f"coalesce({_parse_epoch_timestamp('body.header.timestamp')}, {time_bucket_start('ingested_at', 1)})"
    return parse_valid_replies(
        replies, "servicealerts", "header STRUCT<timestamp STRING>"
    ).selectExpr(
        "resource_key AS feed_key",
        f"{snapshot_at_expr} AS snapshot_at",
        "ingested_at",
        "ingest_id",
        "payload",
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each feed, even if it is empty."""
    return first_per_key(
        snapshots, ["feed_key"], f"snapshot_at DESC, {LATEST_FIRST_ORDER}"
    )


def get_known_line_ids(routes: DataFrame) -> DataFrame:
    """Return the distinct ``line_id`` values of the scheduled routes."""
    return (
        routes.filter(is_not_blank("route_id"))
        .selectExpr("route_id AS line_id")
        .distinct()
    )


def explode_alerts(latest_snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per alert and affected line.

    An alert's unknown lines collapse into a single row with a null ``line_id``.
    """
    entities = (
        with_json_body(latest_snapshots, "payload", _ENTITY_FIELDS)
        .selectExpr(
            "feed_key",
            "snapshot_at",
            "ingested_at",
            "posexplode(body.entity) AS (position, e)",
        )
        .selectExpr("* EXCEPT (e)", f"{non_blank('e.id')} AS alert_id", "e.alert.*")
        .filter("alert_id IS NOT NULL")
    )
    alert_routes = (
        first_per_key(entities, ["feed_key", "alert_id"], "position DESC")
        .selectExpr("*", "explode_outer(informed_entity.route_id) AS route")
        .selectExpr(
            "feed_key",
            "alert_id",
            f"{non_blank('route')} AS route_id",
            "get(header_text.translation, 0).text AS alert_header",
            "cause AS alert_cause",
            "effect AS alert_effect",
            "get(url.translation, 0).text AS alert_url",
            f"{_active_period_bound('start', 'array_min')} AS active_period_start",
            f"{_active_period_bound('end', 'array_max')} AS active_period_end",
            "snapshot_at",
            "ingested_at",
        )
    )
    return (
        join_lookup(
            alert_routes,
            lines.selectExpr("line_id AS route_id", "line_id"),
            ["route_id"],
        )
        .drop("route_id")
        .distinct()
        .selectExpr(
            f"{row_key(ALERT_ENTITY_KEY, 'snapshot_at')} AS _rk",
            "*",
            "line_id IS NOT NULL AS map_ok",
        )
    )


def _active_period_bound(bound_field: str, agg_function: str) -> str:
    """Return a SQL expression for the earliest start or latest end of an alert's active periods.

    It evaluates to null (unbounded) if any period is unbounded on that side.
    """
    bounds_expr = f"transform(active_period.{bound_field}, leaf -> {_parse_epoch_timestamp('leaf')})"
    return f"if(exists({bounds_expr}, bound -> bound IS NULL), NULL, {agg_function}({bounds_expr}))"


def with_alerts(df: DataFrame, alerts: DataFrame, settings: Settings) -> DataFrame:
    """Add each line's alert counts and the text of its most recently started active alert."""
    now = literal(settings.now())
    is_active = f"""coalesce(active_period_start <= {now}, true)
        AND coalesce({now} < active_period_end, true)"""
    priority_struct = f"""struct(
        active_period_start IS NULL, -unix_seconds(active_period_start), alert_id, feed_key,
        {", ".join(ALERT_TEXT_COLUMNS)})"""
    alerts_by_line = (
        alerts.filter("map_ok")
        .groupBy("line_id")
        .agg(
            expr("count(*) AS listed"),
            expr(f"count_if({is_active}) AS active"),
            expr(f"min({priority_struct}) FILTER (WHERE {is_active}) AS shown"),
        )
    )
    return join_lookup(df, alerts_by_line, ["line_id"]).selectExpr(
        "* EXCEPT (listed, active, shown)",
        "coalesce(listed, 0) AS listed_alerts",
        "coalesce(active, 0) AS active_alerts",
        "shown IS NOT NULL AS alert_active",
        *(f"shown.{column}" for column in ALERT_TEXT_COLUMNS),
    )
