"""Tests that run each pipeline stage on the previous stage's output. Injected texts are synthetic."""

import shutil
import subprocess
import sys
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from kerbside.llm import (
    context_trees,
    page_slots,
    suffix_automaton,
    token_counts,
    transcripts,
)
from kerbside.sources.scratch import staged
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)

LETTERLESS, NULL, ORIGINAL, COPY, NEAR_COPY, LEAK = range(10_000, 10_006)


@pytest.fixture(scope="module")
def outputs(spark, data_dir, tmp_path_factory) -> dict[str, dict[int, dict]]:
    """Return the input documents and each stage's output, keyed by stage name and doc_id."""
    source_dir = data_dir / "sf0.01"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(source_dir / "documents.parquet")
    words = " ".join(docs["text"][:8].to_pylist()).split()
    original, leak_prefix = (
        " ".join(Random(seed).choices(words, k=5_000)) for seed in (1, 2)
    )
    benchmark_text = pq.read_table(source_dir / "benchmark.parquet")["text"][0].as_py()
    texts = [
        "1 2 3",
        None,
        original,
        original,
        f"{original} end",
        f"{leak_prefix} {benchmark_text} end",
    ]
    injected_rows = [
        {"doc_id": LETTERLESS + n, "text": text} for n, text in enumerate(texts)
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(injected_rows, docs.schema)])
    pq.write_table(docs, corpus_dir / "documents.parquet")
    for name in ("benchmark", "labels"):
        shutil.copyfile(source_dir / f"{name}.parquet", corpus_dir / f"{name}.parquet")

    df = with_clashing_columns(
        spark.read.parquet(str(corpus_dir / "documents.parquet"))
    )
    rows_by_stage = {"documents": records(df)}
    for name, stage in corpus_pipeline.STAGES:
        df = staged(stage(spark, df, str(corpus_dir)))
        rows_by_stage[name] = records(df)
        assert preserves_clashing_columns(rows_by_stage[name])
        assert len(rows_by_stage[name]) == len(
            {row["doc_id"] for row in rows_by_stage[name]}
        )
    return {
        name: {row["doc_id"]: row for row in rows}
        for name, rows in rows_by_stage.items()
    }


def test_language_id_drops_only_unidentified_texts(outputs):
    dropped_ids = outputs["documents"].keys() - outputs["language_id"].keys()
    assert {LETTERLESS, NULL} <= dropped_ids and len(dropped_ids) < 10


def test_language_id_without_labels_drops_only_texts_without_letters(
    spark, sample_folder
):
    docs_df = documents(spark, [None, "", "1 2 3", "kalo mitu", "버스"])
    unlabelled_df = docs_df.selectExpr("*", "CAST(NULL AS STRING) AS lang")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, sample_folder
    )
    assert filtered_df.columns == unlabelled_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id") == [(3,), (4,)]


def test_near_dedup_keeps_one_document_per_duplicate_group(outputs):
    deduplicated = outputs["simhash_near_dedup"]
    assert deduplicated.keys() & {ORIGINAL, COPY, NEAR_COPY} == {ORIGINAL}
    assert (
        len({row["text"] for row in deduplicated.values()}) == len(deduplicated) > 800
    )


def test_decontamination_removes_leaked_passage_and_preserves_clean_documents(outputs):
    before = outputs["simhash_near_dedup"]
    after = outputs["benchmark_decontamination"]
    assert len(after[LEAK]["text"].split()) <= 5_002
    assert after[ORIGINAL] == before[ORIGINAL]
    assert sum(row == before[doc_id] for doc_id, row in after.items()) > 0.9 * len(
        before
    )


def test_mixing_downsamples_without_modifying_documents(outputs):
    before = outputs["benchmark_decontamination"]
    after = outputs["mixing"]
    assert 0.6 * len(before) < len(after) < 0.9 * len(before)
    assert all(row == before[doc_id] for doc_id, row in after.items())


def test_sharding_assigns_all_documents_to_eight_balanced_shards(outputs):
    shard_bytes = Counter()
    for doc_id, row in outputs["sharding"].items():
        assert outputs["mixing"][doc_id].items() < row.items()
        shard_bytes[row["shard"]] += len(row["text"].encode()) + 1
    assert outputs["sharding"].keys() == outputs["mixing"].keys()
    assert len(shard_bytes) == 8 and max(shard_bytes.values()) < 1.02 * min(
        shard_bytes.values()
    )


def test_empty_tables_pass_through_every_stage(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert shards_df.columns[-2:] == ["slot", "shard"] and records(shards_df) == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    extract_dir, calls = data_dir / "sf0.001", []

    def keep_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_on_first_attempt(spark, docs_df, sf_dir):
        calls.append("shaky")
        return docs_df.filter(f"assert_true({len(calls)} > 2 OR doc_id < 50) IS NULL")

    stages = [
        ("even", keep_even_ids),
        ("shaky", fail_on_first_attempt),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_with_checkpoints(spark, str(extract_dir), str(tmp_path))
    shards = pq.read_table(
        corpus_pipeline.run_with_checkpoints(spark, str(extract_dir), str(tmp_path))
    )

    input_ids = pq.read_table(extract_dir / "documents.parquet")["doc_id"].to_pylist()
    assert calls == ["even", "shaky", "shaky"]
    assert sorted(shards["doc_id"].to_pylist()) == sorted(
        doc_id for doc_id in input_ids if doc_id % 2 == 0
    )
    assert set(shards["shard"].to_pylist()) == set(range(8))


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = [
        context_trees.ContextTree,
        page_slots.main_text,
        suffix_automaton.SuffixAutomaton,
        token_counts.TiktokenSplitter,
        token_counts.HuggingFaceSplitter,
        transcripts.TranscriptModel,
    ]
    unpickle_script = "import pickle, sys; sys.modules['kerbside'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(executor_objects)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
