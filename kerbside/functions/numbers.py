"""Numeric string parsing and seconds-to-minutes conversion.

Only plain decimal notation is accepted. Invalid input and values that overflow their type are null.
"""

from kerbside.functions.text import extract_first_group, matches, trim_whitespace

_DECIMAL = r"^\s*[+-]?0*\d{1,308}(?:\.\d+)?\s*\z"
# The format from_json produces when reading a JSON float >= 1e7 or < 1e-3 as a string.
_SCIENTIFIC_NOTATION = r"^-?\d\.\d+E(?:[7-9]|-[4-9]|-?\d{2,3})\z"


def number(text: str) -> str:
    """Parse a decimal string as a double."""
    return f"if({matches(text, _DECIMAL)}, try_cast({text} AS DOUBLE), NULL)"


def integer(text: str, kind: str = "INT") -> str:
    """Parse a decimal string as the given integer type, truncating toward zero: '12.7' is 12."""
    integer_part = f"try_cast(substring_index({text}, '.', 1) AS {kind})"
    return f"if({matches(text, _DECIMAL)}, {integer_part}, NULL)"


def listed_number(entry: str) -> str:
    """Like ``number``, but for a JSON array element that may have been a string or a number."""
    scientific_value = (
        f"if({matches(entry, _SCIENTIFIC_NOTATION)}, try_cast({entry} AS DOUBLE), NULL)"
    )
    return f"coalesce({number(entry)}, {scientific_value})"


def stop_number(stop_id: str) -> str:
    """Extract the public stop number from a GTFS stop id: 'st_1_86' and '086' both yield 86."""
    digits = extract_first_group(trim_whitespace(stop_id), r"((?:^-)?(?<!\d)\d++)\z")
    return f"try_cast({digits} AS BIGINT)"


def whole_minutes(seconds: str) -> str:
    """Convert seconds to minutes, truncating toward zero, as reported in metrics."""
    return f"CAST({seconds} DIV 60 AS INT)"


def nearest_minutes(seconds: str) -> str:
    """Convert seconds to minutes, rounding half up, as shown on arrival boards."""
    return f"CAST(floor(({seconds} + 30L) / 60) AS INT)"
