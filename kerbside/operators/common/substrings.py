"""Multi-pattern substring search using equi-joins instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbside.operators.common.keyed import join_lookup

SEGMENT_CHARS = 32
CHUNK_CHARS = 64
PREFIX_CHARS = 4
PREFIX_BUCKETS = 1 << 16


def find_substrings(
    texts: DataFrame, needles: DataFrame, min_chars: int = 1
) -> DataFrame:
    """Return ``text_id``, ``needle`` and 1-based ``start`` for every occurrence of a needle.

    At each text position, a prefix lookup gives the possible match lengths. Only substrings of
    those lengths are extracted and joined to the needles, so the cost scales with text length
    rather than the number of needles. Long needles are split into segments and match where all
    segments align.

    Args:
        texts: Rows of ``text_id`` and ``text``; duplicates do not affect the result.
        needles: Distinct ``needle`` strings to search for.
        min_chars: Minimum needle length; shorter needles are ignored.
    """
    segments = _split_into_segments(needles.filter(f"length(needle) >= {min_chars}"))
    # The shorter prefix is less selective, so use it only for needles too short for the full one.
    prefix_sizes = sorted({min_chars, max(min_chars, PREFIX_CHARS)})
    prefix = f"left(piece, if(length(piece) < {prefix_sizes[-1]}, {prefix_sizes[0]}, {prefix_sizes[-1]}))"
    # Safe to broadcast: at most PREFIX_BUCKETS rows of up to SEGMENT_CHARS integers for any input.
    widths_by_prefix = (
        segments.selectExpr(f"{_prefix_bucket(prefix)} AS head", "piece")
        .groupBy("head")
        .agg(expr("collect_set(length(piece)) AS widths"))
    )
    candidates = (
        _explode_positions(texts, prefix_sizes)
        .join(broadcast(widths_by_prefix), "head")
        .selectExpr("*", "explode(widths) AS width")
        .filter("position + width - 1 <= chunk_chars")
        .selectExpr(
            "text_id",
            "substring(chunk, position, width) AS piece",
            f"chunk_no * {CHUNK_CHARS} + position AS piece_start",
        )
    )
    return (
        join_lookup(candidates, segments, ["piece"], "inner")
        .groupBy("text_id", "needle", expr("piece_start - piece_offset AS start"))
        .agg(expr("size(collect_set(piece_offset)) AS pieces"))
        .filter(f"pieces * {SEGMENT_CHARS} >= length(needle)")
        .drop("pieces")
    )


def _split_into_segments(needles: DataFrame) -> DataFrame:
    """Split needles into segments; the last may overlap the previous one to stay full width."""
    last_offset = f"greatest(length(needle) - {SEGMENT_CHARS}, 0)"
    return needles.selectExpr(
        "needle", f"explode(sequence(0, length(needle) - 1, {SEGMENT_CHARS})) AS cut"
    ).selectExpr(
        "needle",
        f"least(cut, {last_offset}) AS piece_offset",
        f"substring(needle, piece_offset + 1, {SEGMENT_CHARS}) AS piece",
    )


def _explode_positions(texts: DataFrame, prefix_sizes: list[int]) -> DataFrame:
    """Explode texts by position, using short chunks because substring scans from the start."""
    chunk_pattern = (
        f"(?s)(?=(.{{1,{CHUNK_CHARS + SEGMENT_CHARS - 1}}})).{{1,{CHUNK_CHARS}}}"
    )
    bucket_exprs = (
        _prefix_bucket(f"substring(chunk, position, {size})") for size in prefix_sizes
    )
    return (
        texts.selectExpr(
            "text_id",
            f"posexplode(regexp_extract_all(text, '{chunk_pattern}')) AS (chunk_no, chunk)",
        )
        .selectExpr("*", "length(chunk) AS chunk_chars")
        .selectExpr(
            "*", f"explode(sequence(1, least(chunk_chars, {CHUNK_CHARS}))) AS position"
        )
        .selectExpr("*", f"explode(array({', '.join(bucket_exprs)})) AS head")
    )


def _prefix_bucket(prefix: str) -> str:
    return f"pmod(hash({prefix}), {PREFIX_BUCKETS})"
