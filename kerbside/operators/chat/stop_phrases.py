"""Resolve the stops a question refers to, by stop number or partial name.

The word n-grams of each stop name are indexed once and matched to questions with equi-joins, so a
word shared by thousands of names costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literals
from kerbside.functions.text import folded, matches
from kerbside.operators.common.keyed import join_lookup
from kerbside.session import run_concurrently
from kerbside.sources.scratch import staged

# Articles, prepositions and titles, which do not help distinguish stop names.
FILLER_WORDS = "LOS LAS DEL POR CON UNA QUE PARA DON DONA SAN SANTA".split()
HAS_SAME_LINES = "min(line_set) = max(line_set)"


def parse_stop_id(digits: str) -> str:
    """Build an expression normalizing digits to a ``stop_id``; overflowing values match no stop."""
    return f"coalesce(CAST(try_cast({digits} AS BIGINT) AS STRING), {digits})"


def aggregate_stop_line_sets(stop_lines: DataFrame) -> DataFrame:
    """Return each served stop with its minimum name and ``line_set``, a hash of its line IDs."""
    return stop_lines.groupBy("stop_id").agg(
        expr("min(stop_name) AS stop_name"),
        expr("sha2(to_json(sort_array(collect_set(line_id))), 256) AS line_set"),
    )


def build_name_phrases(stops: DataFrame) -> DataFrame:
    """Explode each stop name into distinct ``phrase`` n-grams starting with a significant word."""
    ngrams = """transform(sequence(1, size(words) - start),
        length -> array_join(slice(words, start + 1, length), ' '))"""
    phrases = f"transform(words, (word, start) -> if({_is_significant_word('word')}, {ngrams}, array()))"
    return stops.selectExpr(
        "*", f"{_tokenize(folded('stop_name'))} AS words"
    ).selectExpr(
        *stops.columns, f"explode(array_distinct(flatten({phrases}))) AS phrase"
    )


def match_first_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the leftmost-longest ``phrase`` match in each question's ``text``."""
    max_phrase_lengths = phrases.groupBy(
        expr("substring_index(phrase, ' ', 1) AS word")
    ).agg(expr("max(size(split(phrase, ' '))) AS reach"))
    tokenized = texts.selectExpr("question_key", f"{_tokenize('text')} AS words")
    tokens = tokenized.selectExpr("question_key", "posexplode(words) AS (start, word)")
    match_starts = (
        join_lookup(tokens, max_phrase_lengths, ["word"], "inner")
        .groupBy("question_key")
        .agg(expr("min(start) AS start"), expr("min_by(reach, start) AS reach"))
    )
    candidates = (
        tokenized.join(match_starts, "question_key")
        .selectExpr("question_key", "slice(words, start + 1, reach) AS run")
        .selectExpr("*", "explode(sequence(1, size(run))) AS length")
        .selectExpr("question_key", "array_join(slice(run, 1, length), ' ') AS phrase")
    )
    matched = join_lookup(
        candidates, phrases.select("phrase").distinct(), ["phrase"], "left_semi"
    )
    return matched.groupBy("question_key").agg(expr("max(phrase) AS phrase"))


def resolve_stops(routed_questions: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Return ``status``, ``phrase``, ``candidates`` and ``stop_ids`` for each routed question.

    A stop number takes precedence over a name. If all candidates have the same lines, the status
    is 'resolved' and their IDs are listed; otherwise it is 'ambiguous'. With no candidates, it is
    'unknown_stop' if a number was given and 'no_stop' if not.
    """
    questions, stops = run_concurrently(
        routed_questions.sparkSession,
        lambda: staged(
            routed_questions.select("question_key", "stop_ref", "text").distinct()
        ),
        lambda: staged(aggregate_stop_line_sets(stop_lines)),
    )
    phrases = staged(build_name_phrases(stops))
    places = phrases.selectExpr("phrase AS place", "stop_id", "line_set").union(
        stops.selectExpr("stop_id", "stop_id", "line_set")
    )
    place_stats = places.groupBy("place").agg(
        expr("count(*) AS candidates"), expr(f"{HAS_SAME_LINES} AS same_lines")
    )
    resolved = (
        join_lookup(places, place_stats.filter("same_lines"), ["place"], "left_semi")
        .groupBy("place")
        .agg(expr("sort_array(collect_list(stop_id)) AS stop_ids"))
    )
    question_places = questions.join(
        match_first_phrases(questions.filter("stop_ref IS NULL"), phrases),
        "question_key",
        "left",
    ).selectExpr("*", f"coalesce({parse_stop_id('stop_ref')}, phrase) AS place")
    return join_lookup(
        question_places, place_stats.join(resolved, "place", "left"), ["place"]
    ).selectExpr(
        "question_key",
        """CASE WHEN same_lines THEN 'resolved'
                WHEN NOT same_lines THEN 'ambiguous'
                WHEN stop_ref IS NOT NULL THEN 'unknown_stop'
                ELSE 'no_stop' END AS status""",
        "phrase",
        "coalesce(candidates, 0) AS candidates",
        "coalesce(stop_ids, array()) AS stop_ids",
    )


def _tokenize(folded_text: str) -> str:
    return f"regexp_extract_all({folded_text}, '[A-Z0-9]+', 0)"


def _is_significant_word(word: str) -> str:
    return (
        f"{matches(word, '^[A-Z]{3,}$')} AND {word} NOT IN ({literals(FILLER_WORDS)})"
    )
