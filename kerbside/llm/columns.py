"""SQL expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame

from kerbside.sources.scratch import staged_with

MAX_BROADCAST_ENTRIES = 500_000

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

# Fall back to a hash of the text when doc_id is null.
DOCUMENT_KEY = "coalesce(CAST(doc_id AS BIGINT), xxhash64(text))"


def deterministic_uniform(column: str, seed: int) -> str:
    """Return SQL that hashes the value and seed to [0, 1), so task retries give the same result."""
    return f"(shiftrightunsigned(xxhash64({seed}, {column}), 11) / {float(1 << 53)}D)"


def pack_row_struct(df: DataFrame, *expressions: str) -> DataFrame:
    """Select the expressions and pack all columns into a ``row`` struct to avoid name collisions."""
    return df.selectExpr("struct(*) AS row", *expressions)


def stage_with_join_hint(df: DataFrame, entry_count_expr: str = "1") -> DataFrame:
    """Stage per-document results and add a join hint based on their size.

    ``entry_count_expr`` gives the number of small entries in each row. Entries are counted because
    the staged files compress too well for file size to be a reliable estimate. Results with up to
    ``MAX_BROADCAST_ENTRIES`` entries are broadcast. Larger ones use a shuffle hash join, which
    shuffles the texts but avoids sorting them.
    """
    staged_df, total_entries = staged_with(df, f"sum({entry_count_expr})")
    return staged_df.hint(
        "broadcast" if (total_entries or 0) <= MAX_BROADCAST_ENTRIES else "shuffle_hash"
    )
