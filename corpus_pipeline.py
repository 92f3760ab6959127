"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input schema. ``sf_dir`` contains the documents, benchmark and labels tables.

The first stage drops null and empty texts, and long texts are never truncated. Rows that share an
id are kept or dropped together, and rows with a null id are never treated as duplicates. Other
columns may be null or have any name, and empty input is supported.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import (
    decontamination,
    domains,
    language_id,
    mixing,
    queries,
    sharding,
    simhash,
)
from kerbside.session import build_session
from kerbside.sources.files import Files
from kerbside.sources.scratch import create_scratch_dir, staged

# Documents are never upsampled, so the target weights are reached by downsampling.
MIXTURE_CONFIG = mixing.Recipe(queries.DOMAIN_WEIGHTS, budget=0.8, max_rate=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts without letters and, if any document has a ``lang``, those in unknown languages."""
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to the target proportions of prose, low-quality and toxic text."""
    model = domains.fit_domain_model(docs, queries.read_domain_labels(spark, sf_dir))
    return mixing.resample(docs, mixing.fit_mixture(docs, model, MIXTURE_CONFIG))


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, balancing bytes with minimal movement from each source's shard."""
    return _write_shards(docs, f"{create_scratch_dir(spark)}/shards")


def _write_shards(docs: DataFrame, folder: str) -> DataFrame:
    source_shard = sharding.hash_shard("source", queries.NUM_SHARDS)
    plan = sharding.plan_resharding(
        docs, source_shard, sharding.Target(queries.NUM_SHARDS)
    )
    return sharding.write_shards(docs, plan, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("mixing", mix_domains),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output once as Parquet."""
    docs = queries.read_texts(spark, sf_dir)
    for _, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        docs = output_df if stage is balance_shards else staged(output_df)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> str:
    """Like ``run``, but checkpoint each stage in ``folder`` and return the path to the shards.

    Output is published under the stage's name only once it is complete. After a failure, even an
    application crash, the same call resumes from the last checkpoint. New input needs a new folder.
    """
    files = Files(spark, folder)
    input_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        output_path = f"{folder}/{name}"
        staging_path = f"{folder}/drafts/{name}-{uuid4().hex}"
        if not files.exists(output_path):
            docs = spark.read.parquet(input_path)
            if stage is balance_shards:
                _write_shards(docs, staging_path)
            else:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.publish(staging_path, output_path)
        input_path = output_path
    return input_path


def main() -> None:
    """Run or resume the pipeline and print the path to the shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder of documents, benchmark and labels")
    parser.add_argument("output", help="the folder for the results of all stages")
    args = parser.parse_args()
    print(run_with_checkpoints(build_session(), args.tables, args.output))


if __name__ == "__main__":
    main()
