"""Resolve place mentions in chat messages to stops in the zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions import phrases
from kerbside.functions.literals import literals
from kerbside.functions.numbers import integer
from kerbside.functions.text import extract_first_group, folded
from kerbside.operators.chat.extraction import (
    IS_ANSWER,
    IS_QUESTION,
    PROSE_FIELDS,
    with_tags,
)
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.common.substrings import find_substrings
from kerbside.operators.network.stop_names import build_name_index, get_named_zone_stops

MIN_NAME_LENGTH = 4
# Stop names that are also common words.
COMMON_WORDS = ("PARA", "DONA", "SANTA")


def _normalize_stop_names(stops_df: DataFrame) -> DataFrame:
    return (
        get_named_zone_stops(stops_df)
        .selectExpr("stop_id", f"{folded('stop_name')} AS needle")
        .groupBy("needle")
        .agg(expr("min(stop_id) AS stop_id"), expr("count(*) AS stop_count"))
    )


def _find_names_in_messages(messages_df: DataFrame, names_df: DataFrame) -> DataFrame:
    texts_df = messages_df.selectExpr(
        "message_id AS text_id", f"{folded('message_text')} AS text"
    )
    matches_df = find_substrings(
        texts_df, names_df.selectExpr("needle"), MIN_NAME_LENGTH
    )
    return matches_df.selectExpr("text_id AS message_id", "needle")


def find_stop_mentions(messages_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return one row per message and mentioned stop name, with the lowest stop ID for that name."""
    names_df = _normalize_stop_names(stops_df).filter(
        f"needle NOT IN ({literals(COMMON_WORDS)})"
    )
    mentions_df = _find_names_in_messages(messages_df, names_df).distinct()
    return join_lookup(mentions_df, names_df, ["needle"], "inner").withColumnRenamed(
        "needle", "name_key"
    )


def enrich_questions(messages_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Add the stop name to questions that give a stop number, and vice versa."""
    questions_df = messages_df.filter(IS_QUESTION).selectExpr(
        "message_id",
        "message_text",
        f"{phrases.extract_stop_number('message_text')} AS digits",
    )
    names_df = _normalize_stop_names(stops_df)
    first_matches_df = (
        _find_names_in_messages(questions_df.filter("digits IS NULL"), names_df)
        .groupBy("message_id")
        .agg(expr("min(needle) AS needle"))
    )
    matched_stops_df = join_lookup(first_matches_df, names_df, ["needle"]).selectExpr(
        "message_id", "stop_id AS named"
    )
    with_stop_ids_df = (
        questions_df.dropDuplicates(["message_id"])
        .join(matched_stops_df, "message_id", "left")
        .selectExpr("*", "try_cast(digits AS BIGINT) AS stop_id")
    )
    prefix = extract_first_group("message_text", f"(?s)^(.*?{phrases.STOP_NUMBER})")
    text_with_name = (
        f"overlay(message_text, concat(' (', stop_name, ')'), length({prefix}) + 1, 0)"
    )
    return join_lookup(
        with_stop_ids_df, get_named_zone_stops(stops_df), ["stop_id"]
    ).selectExpr(
        "message_id",
        """CASE WHEN NOT contains(lower(message_text), lower(concat('(', stop_name, ')')))
                THEN 'name_added'
                WHEN named IS NOT NULL THEN 'id_added'
                ELSE 'unchanged' END AS action""",
        "if(action = 'name_added', stop_id, named) AS stop_id",
        f"""CASE action WHEN 'name_added' THEN {text_with_name}
                        WHEN 'id_added' THEN concat(message_text, ' (parada ', named, ')')
                        ELSE message_text END AS enriched_text""",
    )


def resolve_map_targets(messages_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Resolve the stop, coordinates and line to show on the map for each answer.

    Values in the prose take precedence over tags. If neither gives a stop number, it is taken from
    the question.
    """

    def prose_or_tag_expr(field: str) -> str:
        return f"coalesce({PROSE_FIELDS[field]}, nullif({field}, ''))"

    answers_df = (
        with_tags(messages_df.filter(IS_ANSWER))
        .selectExpr(
            "message_id",
            "reply_to",
            f"{prose_or_tag_expr('stop_id')} AS told_stop",
            f"{prose_or_tag_expr('line_number')} AS line_label",
            f"upper({prose_or_tag_expr('stop_name')}) AS name_key",
        )
        .distinct()
    )
    question_stops_df = messages_df.selectExpr(
        "message_id AS reply_to",
        f"{phrases.extract_stop_number('message_text')} AS asked_stop",
    ).distinct()
    targets_df = join_lookup(answers_df, question_stops_df, ["reply_to"]).selectExpr(
        "*",
        "coalesce(told_stop, asked_stop) AS stop",
        f"{integer('stop', 'BIGINT')} AS stop_id",
    )
    coords_expr = "struct(stop_lat AS lat, stop_lon AS lon)"
    coords_by_id_df = stops_df.filter("in_scope").selectExpr(
        "stop_id", f"{coords_expr} AS by_id"
    )
    coords_by_name_df = build_name_index(stops_df).selectExpr(
        "name_key", f"{coords_expr} AS by_name"
    )
    return join_lookup(
        join_lookup(targets_df, coords_by_id_df, ["stop_id"]),
        coords_by_name_df,
        ["name_key"],
    ).selectExpr(
        "message_id",
        "stop AS stop_id",
        "line_label",
        """CASE WHEN by_id IS NOT NULL THEN 'id'
                WHEN by_name IS NOT NULL THEN 'name'
                ELSE 'none' END AS located_by""",
        "coalesce(by_id, by_name).lat AS lat",
        "coalesce(by_id, by_name).lon AS lon",
    )
