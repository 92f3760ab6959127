"""Dropping lines that an earlier document already holds, with built-in functions only.

Only hashes and positions are sorted, and the answer is a small bitmap per document, so a corpus
can stay as it is stored and be filtered when it is read.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kerbside.functions.literals import literal
from kerbside.llm.columns import pack_row_struct, deterministic_uniform
from kerbside.sources.scratch import staged

MAX_COMMON_LINES = 10_000

_LINES = r"split(coalesce({text}, ''), '\n', -1)"
_HASH_COLUMNS = ("hash_high", "hash_low")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 10, probe_share: float = 0.02
) -> DataFrame:
    """``doc_id`` and ``keep`` for each document that loses a line.

    Texts are split at line feeds, and lines are compared without the ASCII white space at their
    ends and with A-Z in lower case, by a 128-bit hash. A line of ``min_length`` code points or
    more stays only in the smallest ``doc_id`` that holds it, however often it occurs there.

    Bit ``i % 64`` of ``keep[i div 64]`` is set if line ``i``, counted from 0, stays. The bitmap is
    compressed by leaving out words that are all ones, so an untouched document needs no row.
    Copies of a row take nothing from each other, and rows without an id take no part.

    ``probe_share`` is the share of documents in which very common lines are looked for. It
    decides how evenly the work is dealt out, never the result.
    """
    lines = _with_common_line_owners(staged(_hash_lines(docs, min_length)), probe_share)
    undecided = lines.filter("owner IS NULL OR owner = doc_id").drop("owner")
    first_holder = f"""first(doc_id) OVER (
        PARTITION BY {", ".join(_HASH_COLUMNS)} ORDER BY doc_id, position ROWS UNBOUNDED PRECEDING)"""
    streamed = (
        undecided.repartitionByRange(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, "doc_id", "position")
        .withColumn("owner", expr(first_holder))
    )
    return (
        streamed.unionByName(lines)
        .filter("doc_id > owner")
        .select("doc_id", "position")
        .repartition("doc_id")
        .groupBy("doc_id", expr("shiftright(position, 6) AS word"))
        .agg(expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy("doc_id")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    # lower() is much faster than translate(), but would also change letters beyond ASCII.
    key = f"""if(length(line) = octet_length(line), lower(line),
        translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"""
    return (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(
            "doc_id", f"posexplode({_LINES.format(text='text')}) AS (position, line)"
        )
        .withColumn("line", expr(f"btrim(line, {literal(whitespace)})"))
        .filter(f"length(line) >= {min_length}")
        .selectExpr("doc_id", "position", f"{key} AS key")
        .selectExpr(
            "xxhash64(1, key) AS hash_high",
            "xxhash64(2, key) AS hash_low",
            "doc_id",
            "position",
        )
    )


def _with_common_line_owners(lines: DataFrame, probe_share: float) -> DataFrame:
    """Give very common lines their first holder as ``owner``, by an aggregate within each task.

    Their other occurrences, which would all fall into one range, then need no sorting.
    """
    common = (
        lines.filter(f"{deterministic_uniform('doc_id', 0)} < {probe_share}")
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter("count > 1")
        .orderBy(expr("-count"), *_HASH_COLUMNS)
        .limit(MAX_COMMON_LINES)
    )
    owners = (
        lines.join(broadcast(common), list(_HASH_COLUMNS), "left_semi")
        .groupBy(*_HASH_COLUMNS)
        .agg(expr("min(doc_id) AS owner"))
    )
    return lines.join(broadcast(staged(owners)), list(_HASH_COLUMNS), "left")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row with only its kept lines as ``text``, and with ``n_lines`` and ``n_dropped``.

    A null text stays null and counts as one empty line. A text that loses every line is empty.
    """
    lines = _LINES.format(text="row.text")
    words = """transform(sequence(0, array_max(map_keys(keep))),
        word -> try_element_at(keep, word))"""
    # The outer transform() names the unpacked bitmap, so that it is not built anew for each line.
    kept = f"""transform(array({words}), words -> filter({lines}, (line, position) ->
        bit_get(coalesce(get(words, shiftright(position, 6)), -1L), position % 64) = 1))[0]"""
    dropped = (
        "aggregate(map_values(keep), 0L, (total, bits) -> total + bit_count(~bits))"
    )
    row = (
        col("row")
        .withField(
            "text", expr(rf"if(keep IS NULL, row.text, array_join({kept}, '\n'))")
        )
        .withField("n_lines", expr(f"CAST(size({lines}) AS BIGINT)"))
        .withField("n_dropped", expr(f"coalesce({dropped}, 0L)"))
    )
    # Most documents have a bitmap, and bitmaps are far larger in memory than in their files.
    unbroadcast = bitmaps.select("doc_id", "keep").hint("shuffle_hash")
    joined = pack_row_struct(docs, "doc_id").join(unbroadcast, "doc_id", "left")
    return joined.select(row.alias("row")).select("row.*")


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Work out the keep bitmaps and apply them."""
    return apply_bitmaps(docs, staged(build_keep_bitmaps(docs, min_length)))
