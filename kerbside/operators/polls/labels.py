"""Extract label-to-line mappings and label colours from live API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literal
from kerbside.functions.text import extract_first_group, non_blank
from kerbside.operators.network.catalog import Catalog
from kerbside.operators.polls.arrivals import (
    HAS_POLL_TIME,
    LABEL_FIELDS,
    parse_polls,
    resolve_lines,
    get_valid_arrivals,
)

# Default to white on grey when the API has not reported colours for a line.
DEFAULT_BACKGROUND = "#6b7280"
DEFAULT_FOREGROUND = "#ffffff"

_HEX_COLOUR_PATTERN = r"^\s*#?([0-9A-Fa-f]{6})\s*\z"


def build_resolution_report(polls: DataFrame, catalog: Catalog) -> DataFrame:
    """Count arrivals and distinct stops by line label and resolution source."""
    group_keys = ["stop_id", "line_label", "reported_line_id"]
    arrival_counts = (
        get_valid_arrivals(polls)
        .selectExpr("ingest_id", "position", "datetime_polling", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(expr("count(*) AS arrivals"), expr("max(datetime_polling) AS last_seen"))
    )
    return (
        resolve_lines(arrival_counts, catalog)
        .groupBy("line_label", expr("line_source AS source"))
        .agg(
            expr("sum(arrivals) AS arrivals"),
            expr("count(DISTINCT stop_id) AS stops"),
            expr("max(last_seen) AS last_seen"),
        )
    )


def extract_reported_labels(polls: DataFrame) -> DataFrame:
    """Return the label-to-line mappings reported at each stop, with first and last seen times."""
    mapping_expr = f"struct({non_blank('e.label')} AS line_label, {non_blank('e.line')} AS line_id)"
    return (
        parse_polls(polls, entry_fields=LABEL_FIELDS)
        .filter(HAS_POLL_TIME)
        .selectExpr(
            "ingest_id", "request_stop_id AS stop_id", "datetime_polling", "entries"
        )
        .distinct()
        .selectExpr(
            "*", f"inline(array_distinct(transform(entries, e -> {mapping_expr})))"
        )
        .filter("line_label IS NOT NULL AND line_id IS NOT NULL")
        .groupBy("stop_id", "line_label", "line_id")
        .agg(
            expr("count(*) AS polls"),
            expr("min(datetime_polling) AS first_seen"),
            expr("max(datetime_polling) AS last_seen"),
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY stop_id, line_label) > 1 AS is_ambiguous"
        )
    )


def get_latest_label_colours(polls: DataFrame) -> DataFrame:
    """Return the most recently reported background and text colour for each label."""

    def latest_colour_expr(column: str, default: str) -> str:
        latest_expr = f"""max(struct(ingested_at, ingest_id, position, {column} AS hex))
            FILTER (WHERE {column} IS NOT NULL)"""
        return f"coalesce(concat('#', lower(({latest_expr}).hex)), {literal(default)}) AS {column}"

    return (
        parse_polls(polls, entry_fields="label STRING, color STRING, forecolor STRING")
        .selectExpr(
            "ingested_at", "ingest_id", "posexplode(entries) AS (position, entry)"
        )
        .selectExpr(
            "*",
            f"{non_blank('entry.label')} AS line_label",
            f"{extract_first_group('entry.color', _HEX_COLOUR_PATTERN)} AS bg",
            f"{extract_first_group('entry.forecolor', _HEX_COLOUR_PATTERN)} AS fg",
        )
        .filter("line_label IS NOT NULL")
        .groupBy("line_label")
        .agg(
            expr(latest_colour_expr("bg", DEFAULT_BACKGROUND)),
            expr(latest_colour_expr("fg", DEFAULT_FOREGROUND)),
        )
    )
