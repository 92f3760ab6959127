"""End-to-end tests for the CLI commands, reading from and writing to disk. All rows are synthetic."""

import os
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.llm.cli import main
from tests.comparison import to_sorted_tuples


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def store(new_path):
    def write_parquet(**columns: list) -> str:
        pq.write_table(pa.table(columns), path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    def run_command(name: str, input_path: str, *options: str) -> str:
        assert main([name, input_path, output_path := new_path(), *options]) == 0
        return output_path

    return run_command


def read_parquet_rows(path: str, *columns: str) -> list[tuple]:
    return to_sorted_tuples(pq.read_table(path), *columns)


def test_commands_can_be_chained(run, store):
    docs_path = store(
        doc_id=[1, 2],
        text=["a shared line\none", "a shared line\nit is a secret answer"],
    )
    benchmark_path = store(item_id=["item"], text=["Secret answer?"])
    clean_path = run(
        "decontaminate",
        run("drop-repeated-lines", docs_path),
        "--benchmark",
        benchmark_path,
    )
    assert read_parquet_rows(clean_path, "doc_id", "text") == [
        (1, "a shared line\none"),
        (2, "it is a \n"),
    ]

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts_path = run("count-tokens", clean_path, "--tokenizer", tokenizer_path)
    assert read_parquet_rows(counts_path, "doc_id", "n_tokens") == [(1, 4), (2, 3)]


def test_search_vectors_uses_saved_index(run, store):
    embeddings = np.random.default_rng(1).normal(size=(200, 8))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    vectors_path = store(vec_id=list(range(200)), embedding=embeddings.tolist())
    index_path = run("index-vectors", vectors_path, "--neighbours", "1")
    queries_path = store(vec_id=[1_000, 1_001], embedding=embeddings[[7, 9]].tolist())
    results_path = run("search-vectors", queries_path, "--index", index_path)
    assert read_parquet_rows(results_path, "query_id", "vec_id") == [
        (1_000, 7),
        (1_001, 9),
    ]


def test_existing_output_is_not_overwritten(spark, store, capsys):
    docs_path = store(doc_id=[1], text=["text"])
    assert main(["drop-near-duplicates", docs_path, docs_path]) == 1
    assert "exists already" in capsys.readouterr().err
    assert read_parquet_rows(docs_path, "text") == [("text",)]
