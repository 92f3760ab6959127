"""Ingest landed files into the append-only tables."""

import logging

from pyspark.sql import DataFrame

from kerbside.errors import EmptyResultError
from kerbside.functions.literals import literal
from kerbside.operators.chat.feedback import (
    DISLIKE_COUNT_EXPR,
    IS_VALID,
    LIKE_COUNT_EXPR,
    validate_feedback,
)
from kerbside.operators.polls.replies import (
    filter_accepted_polls,
    build_envelopes,
    failed_calls,
)
from kerbside.session import run_concurrently
from kerbside.sources import tables
from kerbside.sources.lakehouse import Lakehouse
from kerbside.sources.landing import read_vote_lines
from kerbside.sources.scratch import cached

log = logging.getLogger(__name__)


def append_polls(lake: Lakehouse, replies: DataFrame) -> dict[str, int]:
    """Append new successful polls to bronze and new failed calls to the failed calls table."""
    new_polls = lake.unstored(tables.BRONZE_POLLS, filter_accepted_polls(replies))
    # Repartition first: duplicates are rare, so map-side deduplication would only sort and spill
    # payloads.
    deduplicated = new_polls.repartition("ingest_id").dropDuplicates(["ingest_id"])
    polls_result, failures_result = run_concurrently(
        lake.spark,
        lambda: lake.append_new(tables.BRONZE_POLLS, deduplicated),
        lambda: lake.append_new(tables.FAILED_CALLS, failed_calls(replies)),
    )
    report = {"polls": polls_result.inserted, "failed_calls": failures_result.inserted}
    log.info("ingested %s", report)
    return report


def ingest_polls(lake: Lakehouse, replies: DataFrame) -> dict[str, int]:
    """Ingest a complete polling run with ``append_polls``.

    Raises:
        EmptyResultError: If no call succeeded. The failed calls are still recorded.
    """
    report = append_polls(lake, replies)
    if not report["polls"] and filter_accepted_polls(replies).isEmpty():
        raise EmptyResultError(
            f"no poll succeeded; see the table {tables.FAILED_CALLS.name}"
        )
    return report


def ingest_replies(lake: Lakehouse, *sources: DataFrame) -> dict[str, int]:
    """Append new replies from all sources, including failures, to the bronze replies table."""
    return {
        "replies": lake.append_new(
            tables.BRONZE_REPLIES, build_envelopes(*sources)
        ).inserted
    }


def ingest_votes(lake: Lakehouse, vote_log: DataFrame) -> dict[str, int]:
    """Append new valid votes and quarantine invalid records with their rejection reason."""
    with cached(validate_feedback(vote_log)) as validated:
        votes_result, rejects_result = run_concurrently(
            lake.spark,
            lambda: lake.append_new(tables.VOTES, validated.filter(IS_VALID)),
            lambda: lake.append_new(
                tables.REJECTED_VOTES, validated.filter(f"NOT {IS_VALID}")
            ),
        )
    return {"votes": votes_result.inserted, "rejected": rejects_result.inserted}


def ingest_vote_lines(lake: Lakehouse, log_path: str, channel: str) -> dict[str, int]:
    """Ingest votes from a front end's JSON Lines files, which may have grown since the last run."""
    return ingest_votes(lake, read_vote_lines(lake.spark, log_path, channel))


def count_stored_votes(lake: Lakehouse, channel: str) -> DataFrame:
    """Return one row with a channel's stored ``likes``, ``dislikes`` and ``rejects`` counts."""
    votes = lake.read(tables.VOTES).selectExpr("channel", "feedback_type")
    rejects = lake.read(tables.REJECTED_VOTES).selectExpr("channel", "NULL")
    channel_votes = votes.union(rejects).filter(f"channel = {literal(channel)}")
    return channel_votes.selectExpr(
        LIKE_COUNT_EXPR,
        DISLIKE_COUNT_EXPR,
        "count_if(feedback_type IS NULL) AS rejects",
    )
