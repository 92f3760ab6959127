"""Derive dashboard measures and display cards from the serving table."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import nearest_minutes, whole_minutes
from kerbside.operators.network.served import STOP_LINE_KEY
from kerbside.operators.network.service_calendar import day_window

ARRIVING_NOW_S = 30

_AVAILABILITY_EXPR = "if(has_upcoming_bus, 'coming', 'no_bus')"


def day_window_column(day_window_expr: str, column_template: str) -> str:
    """Return a SQL expression that selects the weekday or weekend column for a day window."""
    return f"""CASE {day_window_expr} WHEN 'weekday' THEN {column_template.format("weekday")}
                             WHEN 'weekend' THEN {column_template.format("weekend")} END"""


def build_business_view(serving_table: DataFrame) -> DataFrame:
    """Select ETAs in minutes, today's frequency, alert details and the highest-priority status."""
    return serving_table.selectExpr(
        *STOP_LINE_KEY,
        f"{whole_minutes('eta_seconds_1')} AS minutes_first_bus",
        f"{whole_minutes('eta_seconds_2')} AS minutes_second_bus",
        f"coalesce(eta_seconds_1 < {ARRIVING_NOW_S}, false) AS arriving_now",
        f"{day_window_column(day_window('day_type'), 'freq_observed_{}_min')} AS current_frequency_min",
        "alert_header AS alert_title",
        "alert_cause",
        "alert_effect",
        f"""CASE WHEN alert_active THEN 'alert'
                 WHEN is_stale THEN 'stale'
                 WHEN origin_stop_notice THEN 'terminus'
                 ELSE {_AVAILABILITY_EXPR} END AS service_status""",
    )


def build_display_cards(serving_table: DataFrame) -> DataFrame:
    """Build display cards with ETAs rounded to the nearest minute and all applicable badges."""
    return serving_table.selectExpr(
        *STOP_LINE_KEY,
        f"{nearest_minutes('eta_seconds_1')} AS minutes_1",
        f"{nearest_minutes('eta_seconds_2')} AS minutes_2",
        f"""array_compact(array(
            if(is_stale, 'stale', NULL),
            if(alert_active, 'alert', NULL),
            if(origin_stop_notice, 'terminus', NULL),
            {_AVAILABILITY_EXPR})) AS badges""",
    )
