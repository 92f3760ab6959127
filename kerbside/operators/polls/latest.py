"""Filter the poll history to the polls that can still affect a serving table.

Each payload is partially parsed first, so only the few relevant polls are flattened, resolved
and shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer
from kerbside.functions.times import poll_time
from kerbside.operators.common.json_objects import flatten_arrays, with_json_body
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.polls.arrivals import poll_times
from kerbside.operators.polls.replies import newest_per_stop
from kerbside.sources.scratch import staged

_POLLED_AT_EXPR = f"{poll_time('body.datetime')} AS polled_at"


def get_latest_poll_times(polls: DataFrame) -> DataFrame:
    """Return the time of each stop's latest poll, omitting stops whose latest poll has no time.

    Polls are filtered by ingestion time first, so tasks sort only the most recent payloads.
    """
    latest_ingest_times = staged(
        polls.groupBy(expr("request_stop_id AS _stop")).agg(
            expr("max(ingested_at) AS _landed_at")
        )
    )
    join_condition = expr("request_stop_id <=> _stop AND ingested_at <=> _landed_at")
    return poll_times(
        newest_per_stop(polls.join(latest_ingest_times, join_condition, "left_semi"))
    )


def filter_polls_at_latest_times(
    polls: DataFrame, latest_times: DataFrame
) -> DataFrame:
    """Keep polls whose poll time matches the latest poll time of any stop.

    Row keys end with the poll time, so for those times this subset produces the same
    observations as the full history.
    """
    parsed_polls = with_json_body(
        polls, "payload_json", "datetime STRING", _POLLED_AT_EXPR
    )
    target_times = latest_times.selectExpr("datetime_polling AS polled_at")
    return join_lookup(parsed_polls, target_times, ["polled_at"], "left_semi").drop(
        "polled_at"
    )


def drop_superseded_polls(polls: DataFrame, latest_times: DataFrame) -> DataFrame:
    """Drop polls older than their stop's latest poll, unless they reference another stop."""
    is_other_stop = f"stop -> {integer('stop', 'BIGINT')} != request_stop_id"
    parsed_polls = with_json_body(
        polls,
        "payload_json",
        "datetime STRING, data ARRAY<STRUCT<Arrive ARRAY<STRUCT<stop STRING>>>>",
        _POLLED_AT_EXPR,
        f"exists({flatten_arrays('body.data.Arrive')}.stop, {is_other_stop}) AS names_other_stop",
    )
    cutoffs = latest_times.selectExpr(
        "stop_id AS request_stop_id", "datetime_polling AS latest_at"
    )
    return (
        join_lookup(parsed_polls, cutoffs, ["request_stop_id"])
        .filter("latest_at IS NULL OR polled_at >= latest_at OR names_other_stop")
        .selectExpr(*polls.columns)
    )
