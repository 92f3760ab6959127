"""Extract structured fields from chat messages."""

from pyspark.sql import DataFrame

from kerbside.functions import phrases
from kerbside.functions.literals import literal
from kerbside.functions.text import (
    extract_first_group,
    non_blank,
    replace_matches,
    trim_whitespace,
)
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.network.stop_names import get_named_zone_stops

IS_ANSWER = "speaker = 'agent'"
IS_QUESTION = "speaker = 'user'"

# Keys and regex template for the tag lines that the assistant adds for the front end.
TAGS = ("stop_id", "stop_name", "line_number", "wait_time")
TAG_LINE_PATTERN = r"(?iumd)^\s*+[-*]?\s*+{}\s*[:=]\s*(.+)$"

PROSE_FIELDS = {
    "stop_id": phrases.extract_stop_number("message_text"),
    "line_number": extract_first_group("message_text", phrases.LINE_NUMBER),
    "stop_name": non_blank(
        extract_first_group("message_text", phrases.NAME_AFTER_NUMBER)
    ),
    "wait_time": f"concat({extract_first_group('message_text', phrases.WAIT_MINUTES)}, ' min')",
}


def with_tags(messages_df: DataFrame) -> DataFrame:
    """Add a column with each tag's last value, and an ``untagged`` column with tag lines removed."""
    text_expr = "coalesce(message_text, '')"
    columns = []
    for tag in TAGS:
        pattern = TAG_LINE_PATTERN.format(tag)
        last_value = (
            f"try_element_at(regexp_extract_all({text_expr}, {literal(pattern)}), -1)"
        )
        columns.append(f"{trim_whitespace(last_value)} AS {tag}")
        columns.append(f"{replace_matches(text_expr, pattern, '')} AS without_{tag}")
        text_expr = f"without_{tag}"
    return messages_df.selectExpr("*", *columns, f"{text_expr} AS untagged")


def extract_answer_tags(messages_df: DataFrame) -> DataFrame:
    """Return each answer's tags and the cleaned text shown to the rider."""
    clean_text_expr = trim_whitespace(replace_matches("untagged", r"\n{3,}", "\n\n"))
    return (
        with_tags(messages_df.filter(IS_ANSWER))
        .selectExpr("message_id", *TAGS, f"{clean_text_expr} AS clean_text")
        .distinct()
    )


def extract_answer_fields(messages_df: DataFrame) -> DataFrame:
    """Extract the stop, line and wait time as written in each answer's prose."""
    field_exprs = (f"{value} AS {name}" for name, value in PROSE_FIELDS.items())
    return (
        messages_df.filter(IS_ANSWER).selectExpr("message_id", *field_exprs).distinct()
    )


def flag_messages(messages_df: DataFrame) -> DataFrame:
    """Flag whether each message is bus-related and whether it reports an incident."""
    return messages_df.selectExpr(
        "message_id",
        f"{phrases.is_bus_related('message_text')} AS is_bus_related",
        f"{phrases.reports_incident('message_text')} AS has_incident",
    ).distinct()


def extract_reported_buses(messages_df: DataFrame) -> DataFrame:
    """Extract upcoming bus details from answers that mention a line, excluding refusals."""
    text_col = "message_text"
    without_second_bus = (
        f"array_join(split({text_col}, {literal(phrases.SECOND_BUS)}, 2), '')"
    )
    return (
        messages_df.filter(f"{IS_ANSWER} AND NOT {phrases.is_refusal(text_col)}")
        .selectExpr(
            "message_id",
            "sent_at",
            f"{phrases.extract_line_label(text_col)} AS line_label",
            f"{phrases.extract_stop_number(text_col)} AS told_stop",
            f"{extract_first_group(text_col, phrases.STOP_NAME)} AS told_name",
            f"coalesce({trim_whitespace(extract_first_group(text_col, phrases.DESTINATION))}, '') AS destination",
            f"coalesce(try_cast({extract_first_group(without_second_bus, phrases.FIRST_BUS)} AS INT), 0)"
            " AS first_minutes",
            f"try_cast({extract_first_group(text_col, phrases.SECOND_BUS)} AS INT) AS second_minutes",
        )
        .filter("line_label IS NOT NULL")
        .distinct()
        .selectExpr("*", "try_cast(told_stop AS BIGINT) AS stop_id")
    )


def build_bus_cards(messages_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Build cards from ``extract_reported_buses``, looking up catalogue names by stop number."""
    stop_names_df = get_named_zone_stops(stops_df).selectExpr("stop_id", "stop_name")
    return join_lookup(
        extract_reported_buses(messages_df), stop_names_df, ["stop_id"]
    ).selectExpr(
        "message_id",
        "line_label",
        "told_stop AS stop_id",
        "coalesce(stop_name, concat('Parada ', told_stop), told_name, '') AS stop_name",
        "destination",
        "first_minutes",
        "second_minutes",
    )
