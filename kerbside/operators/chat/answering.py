"""Answer free-text questions using only the serving tables.

Replies are rendered once per stop, line and language, then joined to the questions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literals
from kerbside.functions.numbers import whole_minutes
from kerbside.functions.text import folded
from kerbside.operators.chat.stop_phrases import (
    HAS_SAME_LINES,
    build_name_phrases,
    aggregate_stop_line_sets,
)
from kerbside.operators.chat.understanding import parse_questions, words
from kerbside.operators.chat.wording import (
    LANGUAGES,
    translate_alert_term,
    render_sentence,
)
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.network.service_calendar import day_window
from kerbside.operators.serving.alerts import ALERT_COLUMNS
from kerbside.operators.serving.lookups import LINE_REFS_EXPR, index_lines_by_ref
from kerbside.operators.serving.measures import ARRIVING_NOW_S
from kerbside.sources.scratch import staged

_PLACE_LINE_KEYS = ["place", "line_ref"]
_ALL_LINES = "'*'"
_EXPLODE_LINE_REFS = (
    f"explode(array_union({LINE_REFS_EXPR}, array({_ALL_LINES}))) AS line_ref"
)


def answer_questions(
    questions_df: DataFrame,
    service_df: DataFrame,
    stops_df: DataFrame,
    headways_df: DataFrame,
) -> DataFrame:
    """Answer each question in its language, returning one row, or one per matching stop.

    If several stops match a name and have the same lines, all of them are answered; otherwise the
    rider is asked to clarify. ``intent`` is eta, board, lines, alert, frequency, unsupported or
    off_topic. ``status`` is answered, no_bus, not_served, not_enough_data, unknown_line,
    unknown_stop, ask_back or refused.

    Args:
        questions_df: Rows of ``question_key``, ``question_text`` and ``lang``; duplicates are ignored.
        service_df: The serving table of stops, lines and directions.
        stops_df: All stops with their names, including those outside the zone.
        headways_df: The observed ``headway_min`` per ``line_id`` and ``day_window``.
    """
    aliases_df = staged(_build_stop_aliases(aggregate_stop_line_sets(service_df)))
    phrases_df = aliases_df.filter("is_phrase").selectExpr("place AS phrase")
    parsed_df = parse_questions(questions_df, stops_df, phrases_df).selectExpr(
        "* EXCEPT (place)",
        "if(intent IN ('eta', 'board', 'lines'), place, NULL) AS place",
        f"if(intent IN ('board', 'lines'), {_ALL_LINES}, lower(asked_line)) AS line_ref",
    )
    with_line_df = join_lookup(
        parsed_df,
        index_lines_by_ref(service_df, "day_type", *ALERT_COLUMNS),
        ["line_ref"],
    )
    with_headway_df = join_lookup(
        with_line_df.selectExpr(
            "*",
            "answer.line_id",
            f"coalesce(asked_window, {day_window('answer.day_type')}) AS day_window",
        ),
        headways_df.selectExpr("line_id", "day_window", "headway_min AS headway"),
        ["line_id", "day_window"],
    )
    with_stops_df = _with_candidate_stops(with_headway_df, aliases_df, service_df)
    # Materialise the boards, or Spark estimates their size from the source and broadcasts them.
    boards_df = staged(_format_boards(service_df))
    return (
        join_lookup(with_stops_df, boards_df, ["stop_id", "line_ref", "lang"])
        .selectExpr("*", f"{_build_reply_expr()} AS reply")
        .selectExpr(
            "question_key",
            "lang",
            "intent",
            "reply.status",
            "stop_id",
            "stop_name",
            "coalesce(answer.line_label, asked_line) AS line_label",
            "reply.answer_text",
        )
    )


def _build_reply_expr() -> str:
    """Build a CASE expression returning the status and answer text of the first matching rule."""
    is_line_intent = "intent IN ('alert', 'frequency')"
    line_label = "answer.line_label"
    alert_details = (
        f"if(answer.alert_{field} IS NULL, NULL, {render_sentence(field, translate_alert_term(f'answer.alert_{field}'))})"
        for field in ("cause", "effect")
    )
    alert_text = f"concat_ws(' ', answer.alert_header, {', '.join(alert_details)})"
    window_text = f"if(day_window = 'weekday', {render_sentence('weekday')}, {render_sentence('weekend')})"
    cases = [
        ("intent = 'off_topic'", "refused", render_sentence("off_topic")),
        ("intent = 'unsupported'", "refused", render_sentence("unsupported")),
        (
            f"{is_line_intent} AND (line_ref IS NULL OR matches > 1)",
            "ask_back",
            render_sentence("which_line"),
        ),
        (
            f"{is_line_intent} AND matches IS NULL",
            "unknown_line",
            render_sentence("unknown_line", "asked_line"),
        ),
        (
            "intent = 'alert' AND answer.alert_active",
            "answered",
            render_sentence("alert", line_label, alert_text),
        ),
        ("intent = 'alert'", "answered", render_sentence("no_alert", line_label)),
        (
            f"{is_line_intent} AND headway IS NULL",
            "not_enough_data",
            render_sentence("not_enough_data", line_label),
        ),
        (
            is_line_intent,
            "answered",
            render_sentence("frequency", line_label, "round(headway, 1)", window_text),
        ),
        ("place IS NULL", "ask_back", render_sentence("which_stop")),
        ("place_name IS NULL", "unknown_stop", render_sentence("unknown_stop")),
        (
            "stops IS NULL",
            "not_served",
            render_sentence("not_served", "asked_line", "place_name"),
        ),
        (
            "NOT same_lines",
            "ask_back",
            render_sentence("which_of_stops", "stops", "place_name"),
        ),
        (
            "intent = 'lines'",
            "answered",
            render_sentence("lines", "stop_id", "stop_name", "labels"),
        ),
        ("has_bus", "answered", "board"),
        ("NOT has_bus", "no_bus", "board"),
    ]
    branches = (
        f"WHEN {condition} THEN struct('{status}' AS status, {text} AS answer_text)"
        for condition, status, text in cases
    )
    return f"CASE {' '.join(branches)} END"


def _build_stop_aliases(stops_df: DataFrame) -> DataFrame:
    """Return a row for each ``place`` alias of a stop: its ID, full name and partial names."""
    normalised_df = stops_df.selectExpr("*", f"{words(folded('stop_name'))} AS name")
    exact_aliases_df = normalised_df.selectExpr(
        *stops_df.columns, "explode(array(stop_id, name)) AS place"
    )
    return exact_aliases_df.selectExpr("*", "false AS is_phrase").union(
        build_name_phrases(stops_df).selectExpr("*", "true")
    )


def _with_candidate_stops(
    questions_df: DataFrame, aliases_df: DataFrame, service_df: DataFrame
) -> DataFrame:
    """Add the count of ``stops`` matching the place and line, with a row for each if ``same_lines``."""
    display_name = "coalesce(nullif(stop_name, ''), stop_id)"
    place_names_df = aliases_df.groupBy("place").agg(
        expr(
            f"if(bool_or(is_phrase) AND min({display_name}) != max({display_name}), initcap(place), min({display_name}))"
            " AS place_name"
        )
    )
    stop_lines_df = aliases_df.join(
        service_df.selectExpr("stop_id", _EXPLODE_LINE_REFS).distinct(), "stop_id"
    )
    match_stats_df = stop_lines_df.groupBy(*_PLACE_LINE_KEYS).agg(
        expr("count(*) AS stops"), expr(f"{HAS_SAME_LINES} AS same_lines")
    )
    stop_details_df = stop_lines_df.selectExpr(
        *_PLACE_LINE_KEYS, "true AS same_lines", "stop_id", "stop_name"
    )
    candidates_df = match_stats_df.join(
        stop_details_df, [*_PLACE_LINE_KEYS, "same_lines"], "left"
    )
    return join_lookup(
        join_lookup(questions_df, place_names_df, ["place"]),
        candidates_df,
        _PLACE_LINE_KEYS,
    )


def _format_boards(service_df: DataFrame) -> DataFrame:
    """Render the arrival ``board`` and its line ``labels`` per stop, line and language."""
    heading = render_sentence("stop", "stop_id", "min(stop_name)")
    sorted_entries = "sort_array(collect_list(struct(line_label, line_id, direction_id, entry))).entry"
    return (
        service_df.selectExpr("*", f"explode(array({literals(LANGUAGES)})) AS lang")
        .selectExpr("*", f"{_format_board_entry()} AS entry")
        .selectExpr("*", _EXPLODE_LINE_REFS)
        .groupBy("stop_id", "line_ref", "lang")
        .agg(
            expr(f"concat_ws('\\n', {heading}, {sorted_entries}) AS board"),
            expr("array_join(sort_array(collect_set(line_label)), ', ') AS labels"),
            expr("bool_or(has_upcoming_bus) AS has_bus"),
        )
    )


def _format_board_entry() -> str:
    """Build a SQL expression that formats a serving row as an arrival board entry."""

    def format_eta(eta_col: str) -> str:
        return f"""CASE WHEN {eta_col} < {ARRIVING_NOW_S} THEN {render_sentence("now")}
                        WHEN {eta_col} < 60 THEN {render_sentence("under_a_minute")}
                        ELSE {render_sentence("minutes", whole_minutes(eta_col))} END"""

    destination = "coalesce(if(direction_id = 0, name_b, name_a), destination)"
    return f"""concat_ws(' ',
        concat(concat_ws(' → ', {render_sentence("line", "line_label")}, {destination}), ':'),
        if(has_upcoming_bus, {format_eta("eta_seconds_1")}, {render_sentence("no_bus")}),
        if(eta_seconds_2 IS NULL, NULL, {render_sentence("second_bus", format_eta("eta_seconds_2"))}),
        if(origin_stop_notice, {render_sentence("terminus")}, NULL),
        if(alert_active, {render_sentence("flagged")}, NULL),
        if(is_stale, {render_sentence("stale")}, NULL))"""
