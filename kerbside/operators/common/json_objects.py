"""Strict single-pass JSON parsing."""

from pyspark.sql import DataFrame

from kerbside.functions.literals import literal
from kerbside.functions.text import replace_matches

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flawed')"""

# Matches numeric field values with a fraction or exponent. Spark would reformat them (1.50 to
# 1.5), so they are quoted before parsing. String contents do not match, because a quote inside a
# string always follows a backslash, never a letter.
_FRACTIONAL_VALUE_PATTERN = (
    r':(?=\s*+-?\d++[.eE])(?<=\w"\s{0,16}:)[ \t\n\r]*+'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)


def with_json_body(
    df: DataFrame, json_col: str, fields: str, *columns: str
) -> DataFrame:
    """Parse the given fields into ``body``, which is null unless the text is one valid JSON object.

    If ``columns`` (aliased expressions over ``body``) are given, add those instead. A value of the
    wrong type becomes null without affecting other entries or their positions.

    On its own, from_json ignores trailing content and does not distinguish malformed JSON from a
    type mismatch. The text is therefore parsed inside a wrapper whose last field is reached only
    if the text is well formed. The few records that Spark flags as corrupt are reparsed as
    variants and cast value by value.
    """
    quoted_json = replace_matches(json_col, _FRACTIONAL_VALUE_PATTERN, ':"$1"')
    wrapped = f"""concat('{{"items":[', {quoted_json}, '],"whole":true}}')"""
    schema = f"items ARRAY<STRUCT<{fields}>>, whole BOOLEAN"
    parsed = f"from_json({wrapped}, {literal(f'{schema}, flawed STRING')}, {_STRICT_JSON_OPTIONS})"
    reparsed = f"try_variant_get(try_parse_json(doc.flawed), '$', {literal(f'STRUCT<{schema}>')})"
    recovered = (
        f"transform(array({reparsed}), again -> {_unwrap_single_item('again')})[0]"
    )
    # Variants cannot hold duplicate keys, so those records fall back to the first parse result.
    well_formed = (
        f"from_json(doc.flawed, 'whole BOOLEAN', {_STRICT_JSON_OPTIONS}).whole"
    )
    body = f"""transform(array({parsed}), doc -> if(doc.flawed IS NULL, {_unwrap_single_item("doc")},
        coalesce({recovered}, if({well_formed}, {_unwrap_single_item("doc")}, NULL))))"""
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return df.selectExpr(
        "*",
        f"inline(transform({body}, body -> struct({', '.join(columns or ['body'])})))",
    )


def _unwrap_single_item(wrapper: str) -> str:
    return f"if({wrapper}.whole AND size({wrapper}.items) = 1, get({wrapper}.items, 0), NULL)"


def flatten_arrays(arrays: str) -> str:
    """Build an expression flattening an array of arrays, treating null arrays as empty."""
    return f"coalesce(flatten(array_compact({arrays})), array())"
