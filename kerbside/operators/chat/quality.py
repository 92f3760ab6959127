"""Answer quality and latency metrics for the assistant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions import phrases
from kerbside.functions.literals import literals
from kerbside.functions.numbers import whole_minutes
from kerbside.functions.text import is_not_blank
from kerbside.functions.times import (
    micros_between,
    add_seconds,
    time_bucket_start,
    utc_date,
)
from kerbside.operators.chat.extraction import IS_ANSWER, extract_reported_buses
from kerbside.operators.common.keyed import join_lookup
from kerbside.settings import Settings

# Review labels that count as a success, including justified refusals and clarifying questions.
SUCCESS_LABELS = ("correct_answer", "correct_refusal", "correct_ask_back")
IS_SUCCESS = f"review IN ({literals(SUCCESS_LABELS)})"

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_LATENCY_ACCURACY = 2_000
_BACKEND_EXPR = "coalesce(backend, 'unknown') AS backend"
_SENT_DATE_EXPR = f"{utc_date('sent_at')} AS sent_date"


def compute_answer_latencies(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns for each answer, plus ``latency_ms`` since its question, if any."""
    answers = messages.filter(IS_ANSWER).selectExpr(
        "message_id", "reply_to", "sent_at", *columns
    )
    questions = messages.selectExpr(
        "message_id AS reply_to", "sent_at AS asked_at"
    ).distinct()
    latency = f"{micros_between('asked_at', 'sent_at')} / 1000"
    return join_lookup(answers.distinct(), questions, ["reply_to"]).selectExpr(
        "*", f"if(asked_at <= sent_at, {latency}, NULL) AS latency_ms"
    )


def compute_daily_kpis(messages: DataFrame) -> DataFrame:
    """Compute success rate and latency per backend and day."""
    return (
        compute_answer_latencies(messages, _BACKEND_EXPR, _SENT_DATE_EXPR, "review")
        .groupBy("backend", "sent_date")
        .agg(
            expr("count(*) AS answers"),
            expr("count(review) AS reviewed"),
            expr(f"count_if({IS_SUCCESS}) AS successes"),
            expr(f"try_divide(count_if({IS_SUCCESS}), count(review)) AS success_rate"),
            expr("count(latency_ms) AS timed"),
            expr("avg(latency_ms) AS mean_latency_ms"),
            expr("max(latency_ms) AS max_latency_ms"),
        )
    )


def compute_latency_percentiles(messages: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per backend."""
    percentiles = (
        f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {_LATENCY_ACCURACY})"
    )
    return (
        compute_answer_latencies(messages, _BACKEND_EXPR)
        .filter("latency_ms IS NOT NULL")
        .groupBy("backend")
        .agg(expr("count(*) AS timed"), expr(f"{percentiles} AS at"))
        .selectExpr(
            "backend", "timed", "at[0] AS p50_ms", "at[1] AS p95_ms", "at[2] AS p99_ms"
        )
    )


def compute_refusal_rates(messages: DataFrame) -> DataFrame:
    """Compute the share of answers that are neither refusals nor blank, per day and language."""
    return (
        messages.filter(IS_ANSWER)
        .selectExpr(
            "message_id",
            _SENT_DATE_EXPR,
            "coalesce(lang, 'unknown') AS lang",
            f"{phrases.is_refusal('message_text')} AS is_refusal",
            f"NOT {is_not_blank('message_text')} AS is_silent",
        )
        .distinct()
        .groupBy("sent_date", "lang")
        .agg(
            expr("count(*) AS answers"),
            expr("count_if(is_refusal) AS refusals"),
            expr("count_if(is_silent) AS silent"),
            expr(
                "count_if(NOT is_refusal AND NOT is_silent) / count(*) AS answered_share"
            ),
        )
    )


def summarize_answers_by_line(messages: DataFrame, votes: DataFrame) -> DataFrame:
    """Count answers, incidents, refusals and dislikes per line ('' if no line is mentioned)."""
    answers = messages.filter(IS_ANSWER)
    flagged = answers.selectExpr(
        "message_id",
        "conv_id",
        f"coalesce(upper({phrases.extract_line_label('message_text')}), '') AS line_label",
        f"{phrases.reports_incident('message_text')} AS has_incident",
        f"{phrases.is_refusal('message_text')} AS is_refusal",
    ).distinct()
    dislikes = (
        votes.filter("feedback_type = 'dislike'")
        .selectExpr("message_id", "true AS is_disliked")
        .distinct()
    )
    total_answers = answers.selectExpr("count(DISTINCT message_id)").scalar()
    return (
        flagged.join(dislikes, "message_id", "left")
        .groupBy("line_label")
        .agg(
            expr("count(*) AS answers"),
            expr("count(DISTINCT conv_id) AS conversations"),
            (expr("count(*)") / total_answers).alias("answer_share"),
            expr("count_if(has_incident) AS incidents"),
            expr("count_if(is_refusal) AS refusals"),
            expr("count_if(is_disliked) AS disliked"),
        )
    )


def compute_reported_eta_errors(
    messages: DataFrame, observations: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each answer's reported ETA with the latest non-stale estimate at send time.

    This is an as-of join. Timestamps are bucketed by the staleness threshold, and each estimate
    is assigned to its own bucket and the next. Each answer then joins to at most one row, which
    holds at most one estimate per second across two buckets.
    """
    join_keys = ["stop_id", "label", "slot"]
    max_age_s = settings.stale_after_s
    reported_etas = (
        extract_reported_buses(messages)
        .filter("told_stop IS NOT NULL")
        .selectExpr(
            "*",
            "lower(line_label) AS label",
            f"{time_bucket_start('sent_at', max_age_s)} AS slot",
        )
    )
    poll_bucket = time_bucket_start("datetime_polling", max_age_s)
    bucketed_estimates = (
        observations.filter("eta_seconds IS NOT NULL")
        .groupBy("stop_id", expr("lower(line_label) AS label"), "datetime_polling")
        .agg(expr("min(eta_seconds) AS eta"))
        .selectExpr(
            "*",
            f"explode(array({poll_bucket}, {add_seconds(poll_bucket, max_age_s)})) AS slot",
        )
        .groupBy(*join_keys)
        .agg(expr("collect_list(struct(datetime_polling AS at, eta)) AS estimates"))
    )
    is_fresh = f"e -> e.at BETWEEN {add_seconds('sent_at', -max_age_s)} AND sent_at"
    return (
        join_lookup(reported_etas, bucketed_estimates, join_keys)
        .selectExpr("*", f"array_max(filter(estimates, {is_fresh})) AS latest")
        .selectExpr(
            "message_id",
            "first_minutes AS told_minutes",
            "latest.at AS polled_at",
            f"{whole_minutes('latest.eta')} AS polled_minutes",
            "try_subtract(told_minutes, polled_minutes) AS error_minutes",
        )
    )
