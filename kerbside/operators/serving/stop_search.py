"""Batch substring search over stop names for rider requests.

Matching ignores case, accents and surrounding whitespace. Each distinct search term is matched
once against each distinct name. All candidates are returned; no best match is selected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.text import folded
from kerbside.operators.common.keyed import join_lookup, skew_aware_join
from kerbside.operators.common.substrings import find_substrings
from kerbside.operators.network.catalog import Catalog, with_line_labels
from kerbside.session import run_concurrently
from kerbside.sources.scratch import staged


def find_matching_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per search request and stop whose name contains the search term."""
    searches, normalized_stops = _normalize_search_inputs(requests, stops)
    matches = staged(
        skew_aware_join(
            normalized_stops, _find_matching_names(searches, normalized_stops), ["name"]
        )
    )
    match_counts = matches.groupBy("needle").agg(expr("count(*) AS candidates"))
    searches_with_counts = join_lookup(searches, match_counts, ["needle"], "inner")
    return skew_aware_join(searches_with_counts, matches, ["needle"]).selectExpr(
        "request_id", "stop_id", "stop_name", "in_scope", "candidates"
    )


def find_lines_by_stop_name(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the lines at each search's matching in-scope stops, with 'ask_back' if they vary by stop."""
    searches, normalized_stops = _normalize_search_inputs(
        requests, catalog.stops.filter("in_scope")
    )
    labels_by_name = (
        with_line_labels(normalized_stops, catalog.stop_lines)
        .selectExpr("*", "sha2(to_json(line_labels), 256) AS label_set")
        .selectExpr(
            "name", "label_set", "posexplode_outer(line_labels) AS (position, label)"
        )
        .groupBy("name", "label")
        .agg(
            expr("count_if(coalesce(position, 0) = 0) AS stops"),
            expr("min(label_set) AS least_set"),
            expr("max(label_set) AS greatest_set"),
        )
    )
    matched_names = _find_matching_names(searches, normalized_stops)
    answers = (
        skew_aware_join(matched_names, labels_by_name, ["name"])
        .groupBy("needle")
        .agg(
            expr(
                "if(min(least_set) = max(greatest_set), 'answered', 'ask_back') AS status"
            ),
            expr("sum(stops) AS candidates"),
            expr("sort_array(collect_set(label)) AS line_labels"),
        )
    )
    return join_lookup(searches, answers, ["needle"]).selectExpr(
        "request_id",
        "coalesce(status, 'not_found') AS status",
        "coalesce(candidates, 0) AS candidates",
        "coalesce(line_labels, array()) AS line_labels",
    )


def _normalize_search_inputs(requests: DataFrame, stops: DataFrame) -> list[DataFrame]:
    """Normalize and stage search terms (``needle``) and stop names (``name``), scanning each input once."""
    searches = requests.filter("intent = 'search'").selectExpr(
        "request_id", f"{folded('stop_text')} AS needle"
    )
    normalized_stops = stops.selectExpr(
        "stop_id", "stop_name", "in_scope", f"{folded('stop_name')} AS name"
    )
    return run_concurrently(
        requests.sparkSession,
        lambda: staged(searches),
        lambda: staged(normalized_stops),
    )


def _find_matching_names(searches: DataFrame, normalized_stops: DataFrame) -> DataFrame:
    names = normalized_stops.selectExpr("name AS text_id", "name AS text").distinct()
    matches = find_substrings(names, searches.selectExpr("needle").distinct())
    return matches.selectExpr("text_id AS name", "needle").distinct()
