"""Filter and classify ingested API replies by their envelope metadata.

Rows with the same ``ingest_id`` are duplicates of one reply. The filters here keep duplicates so
that consumers can deduplicate after projecting the payload down to the fields they need.
"""

from functools import reduce

from pyspark.sql import DataFrame

from kerbside.functions.literals import literal
from kerbside.functions.numbers import integer
from kerbside.operators.common.json_objects import with_json_body
from kerbside.operators.common.keyed import first_per_key
from kerbside.settings import SERVICE_TIME_ZONE

LATEST_FIRST_ORDER = "ingested_at DESC, ingest_id DESC"
IS_ARRIVALS_CALL = "resource_kind = 'arrives'"
IS_ALERTS_CALL = "resource_kind = 'servicealerts'"
IS_SUCCESSFUL_CALL = "api_code <=> '00'"


def filter_accepted_polls(replies: DataFrame) -> DataFrame:
    """Keep successful arrival calls with a numeric stop ID, without validating the payload."""
    return (
        replies.filter(f"{IS_ARRIVALS_CALL} AND {IS_SUCCESSFUL_CALL}")
        .selectExpr(
            "ingest_id",
            "ingested_at",
            "resource_kind AS endpoint",
            f"{integer('resource_key', 'BIGINT')} AS request_stop_id",
            "api_code",
            "api_description",
            "payload AS payload_json",
        )
        .filter("request_stop_id IS NOT NULL")
    )


def newest_per_stop(polls: DataFrame) -> DataFrame:
    """Return the most recently ingested poll for each stop."""
    return first_per_key(polls, ["request_stop_id"], LATEST_FIRST_ORDER)


def failed_calls(replies: DataFrame) -> DataFrame:
    """Return distinct arrival calls that were rejected by the API or received no response."""
    return (
        replies.filter(f"{IS_ARRIVALS_CALL} AND NOT {IS_SUCCESSFUL_CALL}")
        .selectExpr(
            "ingest_id",
            "ingested_at",
            "resource_key AS requested_stop",
            "http_status",
            "api_code",
            "api_description",
        )
        .distinct()
    )


def build_envelopes(*sources: DataFrame) -> DataFrame:
    """Union and deduplicate replies, adding the source system and payload hash.

    If a reply appears in several sources, the first source takes precedence.
    """
    ranked_sources = (
        df.selectExpr("*", f"{rank} AS source_rank") for rank, df in enumerate(sources)
    )
    deduplicated = first_per_key(
        reduce(DataFrame.unionByName, ranked_sources),
        ["ingest_id", "resource_kind", "resource_key"],
        "source_rank",
    )
    return deduplicated.selectExpr(
        "ingest_id",
        "ingested_at",
        f"if({IS_ALERTS_CALL}, 'GTFS_RT', 'OPERATOR_API') AS source_system",
        "resource_kind",
        "resource_key",
        "http_status",
        "api_code",
        "api_description",
        "payload",
        "sha2(payload, 256) AS content_sha256",
        f"{literal(SERVICE_TIME_ZONE)} AS timezone_note",
    )


def parse_valid_replies(
    replies: DataFrame, resource_kind: str, schema: str
) -> DataFrame:
    """Parse successful replies of a resource kind into ``body``, dropping unparseable payloads.

    Alert feeds have no API result code, so that check is skipped for them.
    """
    successful_replies = replies.filter(
        f"resource_kind = {literal(resource_kind)} AND http_status = 200"
        f" AND ({IS_SUCCESSFUL_CALL} OR {IS_ALERTS_CALL})"
    )
    return with_json_body(successful_replies, "payload", schema).filter(
        "body IS NOT NULL"
    )
