"""Classify the intent of riders' free-text questions in Spanish, English or Korean.

Each question has a ``question_key``, ``question_text`` and ``lang``, and is classified
independently.
"""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.functions.literals import literal, literals
from kerbside.functions.text import folded, matches
from kerbside.operators.chat.extraction import IS_QUESTION
from kerbside.operators.chat.wording import LANGUAGES


def build_keyword_pattern(keywords: str, *korean_patterns: str) -> str:
    """Build a regex matching the keywords at ASCII word boundaries, or any Korean pattern."""
    return "|".join([rf"(?<!\w)(?:{keywords})(?!\w)", *korean_patterns])


# Patterns that detect the stop, line, intent, day window and language in folded text.
_LINE_LABEL_PATTERN = r"([A-Z]?\d+[A-Z]?)"
_STOP_REF_PATTERN = build_keyword_pattern(
    r"(?:PARADA|STOP)\s+(\d+)", r"(?<!\w)(\d+)\s*정류장"
)
_LINE_REF_PATTERN = build_keyword_pattern(
    rf"(?:LINEA?|(?:AUTO)?BUS|EL|AL|LA)\s+{_LINE_LABEL_PATTERN}",
    rf"(?<!\w){_LINE_LABEL_PATTERN}번",
)
_INTENT_PATTERNS = {
    "unsupported": build_keyword_pattern(
        r"BILLETES?|TARIFAS?|CUANTO\s+CUESTA|LLEN[OA]|OCUPACION|POR\s+QUE"
        r"|TICKETS?|FARES?|CROWDED|WHY",
        "요금",
    ),
    "alert": build_keyword_pattern(
        r"INCIDENCIAS?|DESVIOS?|AVERIAS?|VA\s+NORMAL|ALERTS?|DISRUPTIONS?", "우회"
    ),
    "frequency": build_keyword_pattern(r"FRECUENCIA|CADA\s+CUANTO|HOW\s+OFTEN", "배차"),
}
_TRAVEL_PATTERN = build_keyword_pattern(
    "(AUTO)?BUS(ES)?|LINEA?S?|PARADA|STOP|(LLEGA|PASA|TARDA|VIENE)N?|QUEDA|FALTA|VOY|COJO",
    "버스",
    "정류장",
    "노선",
)
_LINE_KEYWORD_PATTERN = build_keyword_pattern("LINEA?S?", "노선")
_DAY_WINDOW_PATTERNS = {
    "weekend": build_keyword_pattern(
        r"FIN(ES)?\s+DE\s+SEMANA|SABADOS?|DOMINGOS?|FESTIVOS?|WEEKENDS?", "주말"
    ),
    "weekday": build_keyword_pattern(r"ENTRE\s+SEMANA|LABORABLES?|WEEKDAYS?", "평일"),
}
_LANGUAGE_PATTERNS = {
    "ko": r"[\x{1100}-\x{11FF}]",
    "en": build_keyword_pattern("HOW|WHAT|WHICH|WHEN|WHERE|WHY|ANY|IS|THE"),
}


def select_chat_questions(messages_df: DataFrame) -> DataFrame:
    """Map riders' chat messages to the question schema, without deduplicating."""
    return messages_df.filter(IS_QUESTION).selectExpr(
        "concat('chat:', message_id) AS question_key",
        "message_text AS question_text",
        "lang",
    )


def select_inbox_questions(inbox_df: DataFrame) -> DataFrame:
    """Map pending questions from the inbox table to the question schema."""
    return inbox_df.selectExpr(
        "concat('inbox:', question_id) AS question_key", "question_text", "lang"
    )


def classify_intents(questions_df: DataFrame) -> DataFrame:
    """Return each row's ``intent``, ``stop_ref``, ``line_ref``, ``day_window`` and ``reply_lang``.

    The intent is the first match among unsupported (fares, crowding, causes), alert, frequency,
    off_topic (no travel keyword), eta (a line is mentioned), lines and board. The reply language is
    ``lang`` if supported, and is otherwise detected from the text. The output also includes the
    folded ``text``.
    """
    folded_df = questions_df.selectExpr(
        "*", f"coalesce({folded('question_text')}, '') AS text"
    )
    return folded_df.selectExpr(
        "*", f"{extract_first_match(_LINE_REF_PATTERN)} AS line_ref"
    ).selectExpr(
        "question_key",
        f"""coalesce({first_matching_name(_INTENT_PATTERNS)},
            CASE WHEN NOT {_text_matches(_TRAVEL_PATTERN)} THEN 'off_topic'
                 WHEN line_ref IS NOT NULL THEN 'eta'
                 WHEN {_text_matches(_LINE_KEYWORD_PATTERN)} THEN 'lines'
                 ELSE 'board' END) AS intent""",
        f"{extract_first_match(_STOP_REF_PATTERN)} AS stop_ref",
        "line_ref",
        f"{first_matching_name(_DAY_WINDOW_PATTERNS)} AS day_window",
        f"""if(lang IN ({literals(LANGUAGES)}), lang,
            coalesce({first_matching_name(_LANGUAGE_PATTERNS)}, '{LANGUAGES[0]}')) AS reply_lang""",
        "text",
    )


def first_matching_name(patterns: Mapping[str, str]) -> str:
    """Build a SQL expression for the first name whose pattern matches ``text``, or null if none."""
    return f"CASE {' '.join(f'WHEN {_text_matches(pattern)} THEN {literal(name)}' for name, pattern in patterns.items())} END"


def extract_first_match(pattern: str) -> str:
    """Build a SQL expression for the non-empty group (1 or 2) of the first match in ``text``."""
    groups = (
        f"regexp_extract(text, {literal(_decompose_hangul(pattern))}, {n})"
        for n in (1, 2)
    )
    return f"nullif(concat({', '.join(groups)}), '')"


def _text_matches(pattern: str) -> str:
    return matches("text", _decompose_hangul(pattern))


def _decompose_hangul(pattern: str) -> str:
    """Normalise a pattern to NFD, since text folding decomposes Hangul syllables into jamo."""
    return unicodedata.normalize("NFD", pattern)
