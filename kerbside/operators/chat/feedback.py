"""Validate and aggregate riders' votes on answers, logged by the app and the demo front end."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer
from kerbside.functions.text import is_not_blank, trim_whitespace
from kerbside.functions.times import from_epoch_millis, offset_time, utc_date
from kerbside.operators.common.json_objects import with_json_body
from kerbside.operators.common.keyed import first_per_key, join_lookup

IS_VALID = "status = 'ok'"

_FEEDBACK_SCHEMA = """question STRING, message_id STRING, backend STRING,
    feedback_type STRING, answer_text STRING, timestamp STRING,
    feedback STRING, answer STRING, ts STRING"""
LIKE_COUNT_EXPR = "count_if(feedback_type = 'like') AS likes"
DISLIKE_COUNT_EXPR = "count_if(feedback_type = 'dislike') AS dislikes"


def validate_feedback(log_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each log entry, and normalised vote fields if it is 'ok'."""
    is_demo = "channel = 'demo'"
    vote_expr = f"""if({is_demo},
        decode(lower({trim_whitespace("body.feedback")}), 'up', 'like', 'down', 'dislike'),
        decode(lower({trim_whitespace("body.feedback_type")}), 'like', 'like', 'dislike', 'dislike'))"""
    app_timestamp = from_epoch_millis(integer("body.timestamp", "BIGINT"))
    normalised_fields = {
        "message_id": "body.message_id",
        "feedback_type": "vote",
        "question": "coalesce(body.question, '')",
        "answer_text": f"coalesce(if({is_demo}, body.answer, body.answer_text), '')",
        "backend": "body.backend",
        "voted_at": f"coalesce(if({is_demo}, {offset_time('body.ts')}, {app_timestamp}), received_at)",
    }
    return (
        with_json_body(log_df, "entry_json", _FEEDBACK_SCHEMA)
        .selectExpr("*", f"{vote_expr} AS vote")
        .selectExpr(
            "* EXCEPT (body, vote)",
            f"""CASE WHEN body IS NULL THEN 'bad_json'
                     WHEN NOT {is_demo} AND NOT {is_not_blank("body.message_id")} THEN 'missing_id'
                     WHEN vote IS NULL THEN 'bad_type'
                     ELSE 'ok' END AS status""",
            *(
                f"if({IS_VALID}, {value}, NULL) AS {name}"
                for name, value in normalised_fields.items()
            ),
        )
    )


def summarize_daily_feedback(
    feedback_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Count likes and dislikes per backend and day, keeping only the first vote on each answer."""
    # Votes without a message_id are keyed by entry_id so that deduplication keeps them all.
    dedup_keys = ["message_id", "if(message_id IS NULL, entry_id, NULL)"]
    votes_df = first_per_key(
        feedback_df.filter(IS_VALID), dedup_keys, "voted_at, entry_id"
    )
    backends_df = (
        messages_df.filter("backend IS NOT NULL")
        .selectExpr("message_id", "backend AS answered_by")
        .distinct()
    )
    return (
        join_lookup(votes_df, backends_df, ["message_id"])
        .groupBy(
            expr("coalesce(backend, answered_by, 'unknown') AS backend"),
            expr(f"{utc_date('voted_at')} AS vote_date"),
        )
        .agg(expr(LIKE_COUNT_EXPR), expr(DISLIKE_COUNT_EXPR))
        .selectExpr("*", "likes / (likes + dislikes) AS like_share")
    )


def count_hourly_feedback(feedback_df: DataFrame) -> DataFrame:
    """Count likes, dislikes and rejected entries per channel and hour received. Supports streaming."""
    return (
        feedback_df.groupBy("channel", expr("window(received_at, '1 hour')"))
        .agg(
            expr(LIKE_COUNT_EXPR),
            expr(DISLIKE_COUNT_EXPR),
            expr(f"count_if(NOT {IS_VALID}) AS rejected"),
        )
        .selectExpr(
            "channel", "window.start AS window_start", "likes", "dislikes", "rejected"
        )
    )
