"""Monitoring metrics for polling health, cadence and API quota usage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from kerbside.functions.literals import literal
from kerbside.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    is_stale,
    add_seconds,
    seconds_between,
    time_bucket_start,
    utc_date,
)
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.common.timeline import (
    fill_cross_day_gaps,
    count_daily_gaps,
    with_next_time,
)
from kerbside.operators.network.catalog import get_in_scope_stop_ids
from kerbside.operators.polls.arrivals import (
    COUNTING_FIELDS,
    HAS_POLL_TIME,
    parse_polls,
    explode_polls,
    poll_times,
)
from kerbside.operators.polls.replies import (
    IS_ALERTS_CALL,
    IS_ARRIVALS_CALL,
    LATEST_FIRST_ORDER,
    IS_SUCCESSFUL_CALL,
    newest_per_stop,
)
from kerbside.settings import Settings

# The operator's daily API call limit, and the projected call count above which to warn.
DAILY_QUOTA = 250_000
QUOTA_WARNING_THRESHOLD = 200_000


def get_latest_arrivals(polls: DataFrame) -> DataFrame:
    """Return the arrivals in each stop's latest poll, or a position 0 row if it is empty."""
    return (
        explode_polls(newest_per_stop(polls))
        .filter("position > 0 OR arrival_count = 0")
        .selectExpr(
            "request_stop_id",
            "position",
            "ingest_id",
            "ingested_at",
            "line_label",
            "bus_id",
            "destination",
            "CAST(floor(eta_seconds / 60) AS INT) AS eta_minutes",
        )
    )


def get_recent_polls(polls: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent polls across all stops, with their arrival counts.

    Poll IDs are selected without reading payloads. Payloads are then read only for the matching
    ingestion time range.
    """
    recent_ids = (
        polls.selectExpr("ingested_at", "ingest_id")
        .distinct()
        .orderBy(desc("ingested_at"), desc("ingest_id"))
        .limit(limit)
    )
    recent_polls = (
        polls.filter(
            col("ingested_at") >= recent_ids.selectExpr("min(ingested_at)").scalar()
        )
        .join(broadcast(recent_ids), "ingest_id", "left_semi")
        .dropDuplicates(["ingest_id"])
    )
    return parse_polls(recent_polls, COUNTING_FIELDS).selectExpr(
        f"row_number() OVER (ORDER BY {LATEST_FIRST_ORDER}) AS recency",
        "ingest_id",
        "ingested_at",
        "request_stop_id",
        "size(arrivals) AS arrivals",
    )


def count_calls_per_minute(replies: DataFrame) -> DataFrame:
    """Count arrival API calls by outcome, and the arrivals they returned, for each minute."""
    calls = replies.filter(IS_ARRIVALS_CALL).selectExpr(
        "ingest_id",
        f"{time_bucket_start('ingested_at', MINUTE_S)} AS round_start",
        "resource_key",
        "api_code",
        f"if({IS_SUCCESSFUL_CALL}, payload, NULL) AS payload_json",
    )
    return (
        parse_polls(calls, COUNTING_FIELDS)
        .selectExpr(
            "ingest_id",
            "round_start",
            "resource_key",
            "api_code",
            "if(readable, size(arrivals), NULL) AS listed",
        )
        .distinct()
        .groupBy("round_start")
        .agg(
            expr("count(*) AS calls"),
            expr("count(DISTINCT resource_key) AS stops"),
            expr(f"count_if({IS_SUCCESSFUL_CALL}) AS ok_calls"),
            expr(f"count(api_code) - count_if({IS_SUCCESSFUL_CALL}) AS refused_calls"),
            expr("count_if(api_code IS NULL) AS transport_failures"),
            expr("coalesce(sum(listed), 0) AS arrivals"),
            expr("count_if(listed = 0) AS empty_polls"),
        )
    )


def compute_quota_usage(
    arrival_replies: DataFrame, feed_replies: DataFrame, settings: Settings
) -> DataFrame:
    """Count daily API calls and project the quota usage of polling the same stops all day."""
    columns = [
        "ingest_id",
        f"{utc_date('ingested_at')} AS call_date",
        f"if({IS_ARRIVALS_CALL}, resource_key, NULL) AS stop",
    ]
    return (
        arrival_replies.selectExpr("*", "'arrivals' AS source")
        .unionByName(feed_replies.selectExpr("*", "'feeds' AS source"))
        .filter(f"NOT {IS_ALERTS_CALL}")
        .selectExpr("source", *columns)
        .distinct()
        .groupBy("call_date")
        .agg(expr("count(*) AS calls"), expr("count(DISTINCT stop) AS polled_stops"))
        .selectExpr(
            "*",
            f"polled_stops * {DAY_S // settings.poll_interval_s} AS projected_calls",
            f"projected_calls / {DAILY_QUOTA} AS quota_share",
            f"projected_calls > {QUOTA_WARNING_THRESHOLD} AS quota_warning",
        )
    )


def compute_poll_cadence(polls: DataFrame, settings: Settings) -> DataFrame:
    """Compare each stop's poll intervals with the target interval and staleness threshold."""

    def share_within_expr(threshold_s: int) -> str:
        return f"""try_divide(sum(if(gap_micros <= {threshold_s * MICROS_PER_SECOND}, events, 0)),
                              sum(events) - 1)"""

    daily_gaps = count_daily_gaps(
        poll_times(polls).distinct(), ["stop_id"], "datetime_polling"
    )
    return (
        fill_cross_day_gaps(daily_gaps, ["stop_id"])
        .groupBy("stop_id")
        .agg(
            expr("sum(events) AS poll_times"),
            expr(
                f"percentile(gap_micros, 0.5, events) / {MICROS_PER_SECOND} AS median_interval_s"
            ),
            expr(f"max(gap_micros) DIV {MICROS_PER_SECOND} AS max_interval_s"),
            expr(f"{share_within_expr(settings.poll_interval_s)} AS on_target_share"),
            expr(f"{share_within_expr(settings.stale_after_s)} AS fresh_share"),
        )
    )


def detect_outages(polls: DataFrame, settings: Settings) -> DataFrame:
    """Find every period, up to the current time, in which a stop's latest poll was stale."""
    now = literal(settings.now())
    distinct_times = poll_times(polls).filter(f"datetime_polling <= {now}").distinct()
    return (
        with_next_time(distinct_times, ["stop_id"], "datetime_polling")
        .selectExpr(
            "stop_id",
            "datetime_polling AS last_poll_at",
            f"{add_seconds('datetime_polling', settings.stale_after_s)} AS stale_from",
            "next_at AS resumed_at",
            f"{seconds_between('stale_from', f'coalesce(next_at, {now})')} AS stale_seconds",
        )
        .filter("stale_seconds > 0")
    )


def compute_coverage(
    polls: DataFrame, stops: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the share of in-scope stops with fresh data at each minute boundary."""
    in_scope_stops = get_in_scope_stop_ids(stops)
    poll_epoch_expr = "unix_seconds(datetime_polling)"
    # Explode each poll into the few minutes for which it is fresh to avoid a range join.
    fresh_minutes_expr = f"sequence(floor({poll_epoch_expr} / 60), floor(({poll_epoch_expr} + {settings.stale_after_s}) / 60))"
    in_scope_polls = join_lookup(
        polls,
        in_scope_stops.selectExpr("stop_id AS request_stop_id"),
        ["request_stop_id"],
        "inner",
    )
    return (
        poll_times(in_scope_polls)
        .selectExpr("*", f"explode({fresh_minutes_expr}) AS minute")
        .filter(f"minute * 60 >= {poll_epoch_expr}")
        .groupBy(expr("timestamp_seconds(minute * 60) AS checked_at"))
        .agg(expr("count(DISTINCT stop_id) AS fresh_stops"))
        .withColumn("scope_stops", in_scope_stops.selectExpr("count(*)").scalar())
        .selectExpr("*", "fresh_stops / scope_stops AS coverage")
    )


def compute_freshness(
    last_polls: DataFrame, stops: DataFrame, settings: Settings
) -> DataFrame:
    """Compute data freshness for every stop that is in scope or has a ``last_poll_at``."""
    in_scope_stops = stops.filter("in_scope").selectExpr("stop_id", "in_scope")
    monitored_stops = in_scope_stops.join(last_polls, "stop_id", "full")
    return with_staleness(
        monitored_stops.withColumn("in_scope", expr("in_scope IS NOT NULL")), settings
    )


def with_staleness(stops: DataFrame, settings: Settings) -> DataFrame:
    """Return each stop with the current age of its ``last_poll_at`` and a staleness flag."""
    return stops.selectExpr(
        "stop_id",
        "in_scope",
        "last_poll_at",
        f"{seconds_between('last_poll_at', literal(settings.now()))} AS age_seconds",
        f"{is_stale('last_poll_at', settings)} AS is_stale",
    )


def count_arrivals_per_poll(polls: DataFrame) -> DataFrame:
    """Return the stop, minute bucket and arrival count of each distinct poll with a poll time."""
    return (
        parse_polls(polls, COUNTING_FIELDS)
        .filter(HAS_POLL_TIME)
        .selectExpr(
            "ingest_id",
            "request_stop_id AS stop_id",
            f"{time_bucket_start('datetime_polling', MINUTE_S)} AS window_start",
            "size(arrivals) AS arrivals",
        )
        .distinct()
    )


def count_polls_per_minute(arrival_counts: DataFrame) -> DataFrame:
    """Count polls, arrivals and empty polls per stop and minute.

    Expects the output of ``count_arrivals_per_poll``.
    """
    return arrival_counts.groupBy("stop_id", "window_start").agg(
        expr("count(*) AS polls"),
        expr("sum(arrivals) AS arrivals"),
        expr("count_if(arrivals = 0) AS empty_polls"),
    )
