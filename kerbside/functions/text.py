"""String cleaning and regex matching expressions."""

from kerbside.functions.literals import literal

WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; Spark's built-in trim removes only spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def non_blank(text: str) -> str:
    """Return the trimmed text, or null if it is blank."""
    return f"nullif({trim_whitespace(text)}, '')"


def is_not_blank(text: str) -> str:
    """Check that the text is not null, empty or whitespace-only."""
    return f"({text} IS NOT NULL AND {trim_whitespace(text)} != '')"


def folded(text: str) -> str:
    """Normalise text for name matching: uppercase, decompose, strip accents and trim.

    Spark has no Unicode normalisation function, so this calls its bundled ICU library.
    ``reflect`` is allowed only in projections: select the result before joining or grouping.
    """
    decomposed = (
        f"reflect('com.ibm.icu.text.Normalizer', 'decompose', upper({text}), false)"
    )
    unaccented = replace_matches(decomposed, r"[\x{300}-\x{36f}]", "")
    has_non_ascii = f"octet_length({text}) > length({text})"
    return trim_whitespace(f"if({has_non_ascii}, {unaccented}, upper({text}))")


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def extract_first_group(text: str, pattern: str) -> str:
    """Return the first capture group of the first regex match, or null if there is none."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def replace_matches(text: str, pattern: str, replacement: str) -> str:
    """Replace every regex match in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
