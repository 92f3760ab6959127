"""Builders for small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCS_DDL = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CLASHING_COLUMNS = """row key keep words count spans found label copies rate bucket size part host template
    fingerprint id cell position domain""".split()


def documents(spark: SparkSession, texts: list[str | None] | list[tuple]) -> DataFrame:
    """Build documents from texts (numbered from 0) or (id, text) pairs, adding CLASHING_COLUMNS."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(make_df(spark, rows, DOCS_DDL))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'own' AS {name}" for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: list[dict]) -> bool:
    return all(row[name] == "own" for row in rows for name in CLASHING_COLUMNS)


def generate_random_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne tu ra si vo"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )
