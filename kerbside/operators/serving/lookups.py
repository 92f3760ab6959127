"""Batch lookups for rider requests by stop and line.

Each function precomputes one result per lookup key and then joins the requests to it, so requests
skewed towards a hot key, such as the hub stop, cost no more than any others.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.numbers import integer, nearest_minutes, whole_minutes
from kerbside.functions.text import non_blank, trim_whitespace
from kerbside.operators.common.keyed import join_lookup
from kerbside.operators.network.catalog import Catalog, with_line_labels
from kerbside.operators.network.service_calendar import day_window
from kerbside.operators.serving.alerts import ALERT_COLUMNS, ALERT_TEXT_COLUMNS
from kerbside.operators.serving.measures import day_window_column
from kerbside.operators.serving.stop_line import FREQUENCY_COLUMNS

# Requests can reference a line by ID or label, case-insensitively.
LINE_REFS_EXPR = "array_distinct(array(lower(line_id), lower(line_label)))"

_REQUESTED_STOP_EXPR = f"{integer('stop_id', 'BIGINT')} AS stop_id"
_REQUESTED_LINE_EXPR = f"lower({non_blank('line_ref')}) AS line_ref"


def line_etas(requests: DataFrame, serving_table: DataFrame) -> DataFrame:
    """Look up a line's ETAs at a stop.

    The status distinguishes 'not_served' from 'no_bus' and is 'ask_back' for ambiguous requests.
    """
    join_keys = ["stop_id", "line_ref", "direction"]
    eta_requests = requests.filter("intent = 'eta'").selectExpr(
        "request_id",
        _REQUESTED_STOP_EXPR,
        _REQUESTED_LINE_EXPR,
        "coalesce(CAST(direction_id AS STRING), 'any') AS direction",
    )
    candidates = serving_table.selectExpr(
        "CAST(stop_id AS BIGINT) AS stop_id",
        f"explode({LINE_REFS_EXPR}) AS line_ref",
        "explode(array(CAST(direction_id AS STRING), 'any')) AS direction",
        f"""struct(
            line_id,
            direction_id,
            {whole_minutes("eta_seconds_1")} AS minutes_1,
            {whole_minutes("eta_seconds_2")} AS minutes_2,
            is_stale,
            origin_stop_notice) AS answer""",
    )
    return join_lookup(
        eta_requests, _resolve_unique_matches(candidates, join_keys), join_keys
    ).selectExpr(
        "request_id",
        """CASE WHEN stop_id IS NULL OR line_ref IS NULL THEN 'invalid'
                WHEN matches IS NULL THEN 'not_served'
                WHEN matches > 1 THEN 'ask_back'
                WHEN answer.minutes_1 IS NOT NULL THEN 'coming'
                ELSE 'no_bus' END AS status""",
        "coalesce(matches, 0) AS matches",
        "answer.*",
    )


def stop_boards(requests: DataFrame, board: DataFrame) -> DataFrame:
    """Return each requested stop's lines ranked by label, or position 0 if it has no board."""
    board_requests = requests.filter("intent = 'board'").selectExpr(
        "request_id", _REQUESTED_STOP_EXPR
    )
    ranked_lines = board.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY stop_id ORDER BY line_label, line_id) AS position",
    )
    return join_lookup(board_requests, ranked_lines, ["stop_id"]).selectExpr(
        "request_id",
        "coalesce(position, 0) AS position",
        "line_id",
        "line_label",
        "destination",
        f"{nearest_minutes('eta_seconds')} AS eta_minutes",
        "origin_stop_notice",
        "is_stale",
    )


def get_scheduled_lines(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Look up the scheduled lines for each board request, even if the stop is not polled."""
    board_requests = requests.filter("intent = 'board'").selectExpr(
        "request_id", _REQUESTED_STOP_EXPR
    )
    stops = with_line_labels(catalog.stops, catalog.stop_lines)
    return join_lookup(board_requests, stops, ["stop_id"]).selectExpr(
        "request_id",
        "if(line_labels IS NULL, 'unknown_stop', 'answered') AS status",
        "stop_name",
        "coalesce(line_labels, array()) AS line_labels",
    )


def line_alerts(requests: DataFrame, serving_table: DataFrame) -> DataFrame:
    """Look up the active alert, if any, for each requested line."""
    alert_requests = requests.filter("intent = 'alert'").selectExpr(
        "request_id", _REQUESTED_LINE_EXPR
    )
    return join_lookup(
        alert_requests, index_lines_by_ref(serving_table, *ALERT_COLUMNS), ["line_ref"]
    ).selectExpr(
        "request_id",
        _line_match_status("if(answer.alert_active, 'alert', 'no_alert')"),
        "answer.line_id",
        *(f"answer.{column}" for column in ALERT_TEXT_COLUMNS),
    )


def line_frequencies(requests: DataFrame, serving_table: DataFrame) -> DataFrame:
    """Look up a line's headway for the requested day window, defaulting to today's."""
    frequency_requests = requests.filter("intent = 'frequency'").selectExpr(
        "request_id",
        _REQUESTED_LINE_EXPR,
        f"lower({trim_whitespace('day_window')}) AS asked_window",
    )
    day_window_expr = f"""CASE WHEN answer IS NULL THEN NULL
                      WHEN asked_window IN ('weekday', 'weekend') THEN asked_window
                      ELSE {day_window("answer.day_type")} END"""
    headway_expr = day_window_column("day_window", "answer.freq_observed_{}_min")
    return (
        join_lookup(
            frequency_requests,
            index_lines_by_ref(serving_table, "day_type", *FREQUENCY_COLUMNS),
            ["line_ref"],
        )
        .selectExpr("*", f"{day_window_expr} AS day_window")
        .selectExpr(
            "request_id",
            _line_match_status(
                f"if({headway_expr} IS NULL, 'not_enough_data', 'answered')"
            ),
            "answer.line_id",
            "day_window",
            f"{headway_expr} AS headway_min",
            f"{day_window_column('day_window', 'answer.freq_sample_size_{}')} AS sample_size",
        )
    )


def route_polylines(requests: DataFrame, shapes: DataFrame) -> DataFrame:
    """Look up the polyline for a label and direction, falling back to the opposite direction."""
    shape_requests = requests.filter("intent = 'shape'").selectExpr(
        "request_id",
        f"{non_blank('line_ref')} AS line_label",
        "coalesce(direction_id, 0) AS wanted",
    )
    valid_shapes = shapes.filter("point_count >= 2")
    # Resolve the shape key first so only the selected polyline is joined to each request.
    shape_keys = valid_shapes.groupBy("line_label").agg(
        expr("max(if(direction_id = 0, shape_key, NULL)) AS key_0"),
        expr("max(if(direction_id = 1, shape_key, NULL)) AS key_1"),
    )
    resolved_requests = join_lookup(
        shape_requests, shape_keys, ["line_label"]
    ).selectExpr(
        "request_id",
        "CASE wanted WHEN 0 THEN key_0 WHEN 1 THEN key_1 END AS exact",
        "coalesce(exact, if(wanted = 0, key_1, key_0)) AS shape_key",
    )
    return join_lookup(
        resolved_requests, valid_shapes.selectExpr("shape_key", "points"), ["shape_key"]
    ).selectExpr(
        "request_id",
        """CASE WHEN exact IS NOT NULL THEN 'found'
                WHEN shape_key IS NOT NULL THEN 'other_direction'
                ELSE 'none' END AS status""",
        "shape_key",
        "points",
    )


def index_lines_by_ref(serving_table: DataFrame, *line_columns: str) -> DataFrame:
    """Build a ``line_ref`` lookup with a ``matches`` count and, if unique, an ``answer`` struct.

    ``line_columns`` must have the same values across all serving rows of a line.
    """
    candidates = serving_table.selectExpr(
        f"explode({LINE_REFS_EXPR}) AS line_ref",
        f"struct(line_id, line_label, {', '.join(line_columns)}) AS answer",
    ).distinct()
    return _resolve_unique_matches(candidates, ["line_ref"])


def _resolve_unique_matches(candidates: DataFrame, keys: list[str]) -> DataFrame:
    return candidates.groupBy(*keys).agg(
        expr("count(*) AS matches"),
        expr("if(count(*) = 1, min(answer), NULL) AS answer"),
    )


def _line_match_status(unique_match_expr: str) -> str:
    return f"""CASE WHEN matches IS NULL THEN 'unknown_line'
                    WHEN matches > 1 THEN 'ask_back'
                    ELSE {unique_match_expr} END AS status"""
