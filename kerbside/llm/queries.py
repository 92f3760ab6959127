"""Queries that run each corpus operator with production parameters on a folder's full tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.literals import literals
from kerbside.llm import (
    decontamination,
    domains,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    sharding,
    simhash,
    token_counts,
)
from kerbside.sources.files import Files
from kerbside.sources.scratch import create_scratch_dir

DOMAIN_WEIGHTS = {"prose": 0.92, "low quality": 0.06, "toxic": 0.02}
NUM_NEIGHBOURS = 20
NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

_SMALL_TABLE_BYTES_PER_CORE = 3 << 20


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that defines the query's expected result on the same tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if it is one file too small to split across cores."""
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) != 1:
        return df
    size_bytes = Files(spark, folder).size(f"{folder}/{name}.parquet")
    return (
        df.repartition(n_cores)
        if size_bytes < n_cores * _SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def read_domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read document labels as domains: toxic, otherwise prose or low quality; null if unknown."""
    return read_table(spark, folder, "labels").selectExpr(
        "doc_id",
        """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'prose'
            WHEN quality = 0 THEN 'low quality' END AS domain""",
    )


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mostly prose mixture and return each document's posteriors, rate and copy count."""
    docs = read_texts(spark, folder)
    model = domains.fit_domain_model(docs, read_domain_labels(spark, folder))
    domains_expr = f"CAST(array({literals(model.domains)}) AS ARRAY<STRING>)"
    return mixing.fit_mixture(
        docs, model, mixing.Recipe(DOMAIN_WEIGHTS)
    ).rates.selectExpr(
        "doc_id",
        "n_tokens",
        f"get({domains_expr}, int(array_position(posterior, array_max(posterior))) - 1) AS domain",
        f"zip_with({domains_expr}, posterior, (domain, probability) -> struct(domain, probability))"
        " AS posterior",
        "rate",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors, NUM_NEIGHBOURS)
    return neighbours.search(index, vectors.filter("vec_id % 20 = 0"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main article text and its length in code points."""
    pages = read_texts(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_overlaps(
        read_texts(spark, folder), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = token_counts.count_tokens(
        read_texts(spark, folder), token_counts.load_tokenizer(path)
    )
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def balanced_shards(
    spark: SparkSession, folder: str, n_old_shards: int = 6
) -> DataFrame:
    """Reshard a content-hashed corpus into eight balanced shards and return document locations."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    old_shard = sharding.hash_shard("text", n_old_shards)
    plan = sharding.plan_resharding(docs, old_shard, sharding.Target(NUM_SHARDS))
    return sharding.write_shards(
        docs, plan, f"{create_scratch_dir(spark)}/shards"
    ).selectExpr(
        "doc_id",
        f"{sharding.ROW_SIZE_EXPR} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    return simhash.find_near_duplicate_groups(read_texts(spark, folder)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of documents held out."""
    docs = read_texts(spark, folder).selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS STRING)) % 5 = 0 AS held_out"
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
