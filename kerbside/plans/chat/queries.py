"""Queries over assistant chat transcripts and user feedback."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import ingest, scoring
from kerbside.operators.chat import (
    extraction,
    feedback,
    intents,
    places,
    quality,
    stop_phrases,
)
from kerbside.operators.chat.answering import answer_questions
from kerbside.operators.history.passages import compute_window_headways
from kerbside.operators.polls.observations import build_observations
from kerbside.operators.serving.stop_line import with_day_type
from kerbside.plans.extract import REPLAY_SETTINGS, Extract
from kerbside.session import run_concurrently
from kerbside.settings import Settings
from kerbside.sources import tables
from kerbside.sources.scratch import staged

TRAIN_BEFORE = datetime(2026, 10, 26, tzinfo=UTC)


def _build_answers(data: Extract, questions: DataFrame) -> DataFrame:
    def stage_serving_table() -> DataFrame:
        serving_df = data.with_alerts(data.served_with_buses())
        return staged(with_day_type(serving_df, data.calendar, data.settings))

    headways = compute_window_headways(data.read("arrival_history"), data.settings)
    serving_df, headways = run_concurrently(
        data.spark, stage_serving_table, partial(staged, headways)
    )
    return answer_questions(questions, serving_df, data.stored_catalog.stops, headways)


def question_batch_answering(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Answer or decline each chat question in the rider's language, using the serving table."""
    data = Extract(spark, folder, settings)
    return _build_answers(
        data, intents.select_chat_questions(data.messages)
    ).selectExpr(
        "substring(question_key, length('chat:') + 1) AS message_id",
        "* EXCEPT (question_key)",
    )


def inbox_question_answering(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Answer or decline each pending free-text inbox question, using the serving table."""
    data = Extract(spark, folder, settings)
    return _build_answers(
        data, intents.select_inbox_questions(data.read_texts("rider_questions"))
    )


def question_intent_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each question's intent and language, and identify unsupported questions."""
    return (
        intents.classify_intents(Extract(spark, folder).questions)
        .drop("text")
        .distinct()
    )


def question_stop_resolution(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Resolve the stops referenced in each question and flag questions that need clarification."""
    data = Extract(spark, folder, settings)
    return stop_phrases.resolve_stops(
        intents.classify_intents(data.questions), data.served
    )


def question_enrich(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Add the missing stop name or stop number to each question."""
    data = Extract(spark, folder, settings)
    return places.enrich_questions(data.messages, data.stops)


def answer_metadata_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Split each answer into metadata tags and rider-facing text."""
    return extraction.extract_answer_tags(Extract(spark, folder).messages)


def answer_fields_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the stop, line and wait time from each answer's text."""
    return extraction.extract_answer_fields(Extract(spark, folder).messages)


def answer_bus_cards(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Convert answers into cards with the line, stop, destination and both ETAs in minutes."""
    data = Extract(spark, folder, settings)
    return extraction.build_bus_cards(data.messages, data.stops)


def answer_map_target(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Resolve the stop, position and line that the map should show for each answer."""
    data = Extract(spark, folder, settings)
    return places.resolve_map_targets(data.messages, data.stops)


def message_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each message is bus-related and whether it reports an incident."""
    return extraction.flag_messages(Extract(spark, folder).messages)


def message_stop_mentions(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Find all in-scope stop names mentioned in each message."""
    data = Extract(spark, folder, settings)
    return places.find_stop_mentions(data.messages, data.stops)


def answer_refusal_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of answers that are not refusals, per day and language."""
    return quality.compute_refusal_rates(Extract(spark, folder).messages)


def transcript_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize answer share, incidents, refusals and dislikes per line."""
    data = Extract(spark, folder)
    return quality.summarize_answers_by_line(
        data.messages, feedback.validate_feedback(data.vote_log)
    )


def answer_quality_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Report the assistant's success rate and latency per backend and day."""
    return quality.compute_daily_kpis(Extract(spark, folder).read("chat_messages"))


def answer_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the assistant's median and tail latency per backend."""
    return quality.compute_latency_percentiles(
        Extract(spark, folder).read("chat_messages")
    )


def answer_eta_accuracy(
    spark: SparkSession, folder: str, settings: Settings = REPLAY_SETTINGS
) -> DataFrame:
    """Compare the ETAs reported to riders with the ETAs polled at that time."""
    data = Extract(spark, folder, settings)
    return quality.compute_reported_eta_errors(
        data.messages, build_observations(data.resolved), settings
    )


def answer_failure_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a failure classifier on labeled answers and score the remaining answers."""
    data = Extract(spark, folder)
    scoring.score_answers(data.lake, data.messages, train_before)
    return data.lake.read(tables.FAILURE_SCORES)


def feedback_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and ingest the vote log, and return the union of accepted and rejected entries."""
    data = Extract(spark, folder)
    ingest.ingest_votes(data.lake, data.vote_log)
    votes = data.lake.read(tables.VOTES).drop("channel", "received_at")
    rejected_votes = data.lake.read(tables.REJECTED_VOTES).selectExpr(
        "entry_id", "status"
    )
    return votes.unionByName(rejected_votes, allowMissingColumns=True)


def feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count likes and dislikes per backend and day."""
    data = Extract(spark, folder)
    entries = feedback.validate_feedback(data.vote_log)
    return feedback.summarize_daily_feedback(entries, data.read("chat_messages"))
