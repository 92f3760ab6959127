"""Parse questions into the intent and entities needed to answer them.

Extends the routing patterns with more ways to refer to a line, stop or day. Also matches full stop
names, including short names, common words and stops outside the zone, so the rider can be told
when a stop is not covered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.literals import literals
from kerbside.functions.text import folded, replace_matches
from kerbside.operators.chat.intents import (
    build_keyword_pattern,
    first_matching_name,
    extract_first_match,
    classify_intents,
)
from kerbside.operators.chat.places import COMMON_WORDS, MIN_NAME_LENGTH
from kerbside.operators.chat.stop_phrases import match_first_phrases, parse_stop_id
from kerbside.operators.common.keyed import first_per_key, join_lookup
from kerbside.operators.common.substrings import find_substrings
from kerbside.sources.scratch import staged

# These patterns expect ``words`` output: upper case, no accents, single spaces around each word.
_LINE_LABEL_PATTERN = r"([A-Z]{0,2}\d+[A-Z]?)"
_NOT_TIME_LOOKAHEAD = (
    r"(?! (?:MIN|DE (?:ENE|FEB|MAR|ABR|MAY|JUN|JUL|AGO|SEP|OCT|NOV|DIC)))"
)
_STOP_REF_PATTERN = (
    r" (?:PARADA|STOP)(?: NUMERO| NUMBER| NUM| NO)? (\d+) | (\d+)(?:번)? ?정류"
)
_LINE_REF_PATTERN = rf" (?:LINEA?|ROUTE|(?:AUTO)?BUS|EL|AL|LA|DEL|THE) {_LINE_LABEL_PATTERN}{_NOT_TIME_LOOKAHEAD} | {_LINE_LABEL_PATTERN}번(?! ?정류)"
_EXTRA_INTENT_PATTERNS = {
    "unsupported": build_keyword_pattern(
        "PRECIOS?|ABONOS?|PRICES?|COSTS?|SEATS?", " 왜 ", "혼잡"
    ),
    "alert": build_keyword_pattern("CORTES?|AVISOS?|NORMAL(LY)?|DIVERSIONS?", "사고"),
    "frequency": build_keyword_pattern("FREQUENCY", "간격", "자주"),
}
_EXTRA_DAY_WINDOW_PATTERNS = {
    "weekend": build_keyword_pattern("S(ATUR|UN)DAYS?"),
    "weekday": build_keyword_pattern(
        "LUNES|MARTES|MIERCOLES|JUEVES|VIERNES|(MON|TUES|WEDNES|THURS|FRI)DAYS?"
    ),
}
# Stop names that are very short or are common words match only after one of these keywords.
_PLACE_KEYWORDS = (
    "EN",
    "DE",
    "DESDE",
    "A",
    "POR",
    "PARADA",
    "AT",
    "FROM",
    "NEAR",
    "TO",
)


def words(folded_text: str) -> str:
    """Build an expression reducing folded text to its words, each surrounded by single spaces."""
    return replace_matches(f"concat(' ', {folded_text}, ' ')", r"[^\p{L}\p{N}]+", " ")


def parse_questions(
    questions: DataFrame, stops: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Extract ``lang``, ``intent``, ``place``, ``asked_line`` and ``asked_window`` per question.

    ``place`` is the stop number if one is given. Otherwise it is the earliest match, since riders
    state their location first: either a full name normalized by ``words`` or a partial name from
    ``phrases``. A question naming both a line and a stop is on topic without any travel keyword.
    """
    parsed = staged(
        classify_intents(questions)
        .withColumn("text", expr(words("text")))
        .selectExpr(
            "question_key",
            "text",
            "intent",
            "reply_lang AS lang",
            f"coalesce(stop_ref, {extract_first_match(_STOP_REF_PATTERN)}) AS digits",
            f"{extract_first_match(_LINE_REF_PATTERN)} AS asked_line",
            f"coalesce(day_window, {first_matching_name(_EXTRA_DAY_WINDOW_PATTERNS)}) AS asked_window",
        )
        .distinct()
    )
    without_stop_number = parsed.filter("digits IS NULL")
    prefer_phrase = """name IS NULL OR array(instr(text, concat(' ', phrase)), -length(phrase))
        < array(instr(text, name), -length(trim(name)))"""
    return (
        parsed.join(
            _match_first_stop_names(without_stop_number, stops), "question_key", "left"
        )
        .join(match_first_phrases(without_stop_number, phrases), "question_key", "left")
        .withColumn("phrase", expr(f"if({prefer_phrase}, phrase, NULL)"))
        .withColumn("text", expr("replace(text, coalesce(name, ''), ' ')"))
        .selectExpr(
            "question_key",
            "lang",
            f"coalesce({parse_stop_id('digits')}, phrase, name) AS place",
            "asked_line",
            "asked_window",
            f"""CASE WHEN intent IN ('unsupported', 'alert', 'frequency') THEN intent
                     WHEN intent = 'off_topic' AND (asked_line IS NULL OR name IS NULL) THEN intent
                     ELSE coalesce({first_matching_name(_EXTRA_INTENT_PATTERNS)},
                        if(asked_line IS NULL AND (place IS NOT NULL OR intent = 'lines'),
                           intent, 'eta')) END AS intent""",
        )
    )


def _match_first_stop_names(texts: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the leftmost-longest stop ``name`` match in each text."""
    needs_keyword = f"length(trim(name)) < {MIN_NAME_LENGTH} OR trim(name) IN ({literals(COMMON_WORDS)})"
    prefixed_names = (
        f"transform(array({literals(_PLACE_KEYWORDS)}), cue -> concat(' ', cue, name))"
    )
    needles = staged(
        stops.selectExpr(f"{words(folded('stop_name'))} AS name")
        .filter("name != ' '")
        .selectExpr(
            "name",
            f"explode(if({needs_keyword}, {prefixed_names}, array(name))) AS needle",
        )
        .groupBy("needle")
        .agg(expr("max_by(name, length(name)) AS name"))
    )
    search_texts = texts.selectExpr("question_key AS text_id", "text")
    matches = find_substrings(
        search_texts, needles.selectExpr("needle"), MIN_NAME_LENGTH + 1
    )
    first_matches = first_per_key(matches, ["text_id"], "start, length(needle) DESC")
    matched_names = join_lookup(first_matches, needles, ["needle"], "inner")
    return matched_names.selectExpr("text_id AS question_key", "name")
