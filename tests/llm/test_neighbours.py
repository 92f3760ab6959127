"""Tests for learned partitioning, and for nearest-neighbour search against brute force."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import neighbours, queries
from kerbside.llm.learned_partitions import partition_graph, fit_router, build_knn_graph
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import with_clashing_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_vectors_df(spark, rows: list[tuple]):
    row_dicts = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(row_dicts, SCHEMA))
    )


def recall(results: list[tuple], embeddings: np.ndarray, k: int) -> float:
    """Validate ranks and scores, then return recall@k over every 20th vector."""
    hits = []
    for query_id in range(0, len(embeddings), 20):
        query_results = [row[1:] for row in results if row[0] == query_id]
        scores = (embeddings.astype(float) * embeddings[query_id]).cumsum(axis=1)[:, -1]
        assert [rank for rank, _, _ in query_results] == list(range(1, k + 1))
        assert all(
            score == scores[vec_id] and vec_id != query_id
            for _, vec_id, score in query_results
        )
        assert query_results == sorted(query_results, key=lambda row: (-row[2], row[1]))
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += [vec_id in true_neighbours for _, vec_id, _ in query_results]
    return float(np.mean(hits))


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=2_400)]
    return (centres + 0.3 * rng.normal(size=centres.shape)).astype(np.float32)


def test_partitions_are_balanced_with_low_edge_cut_and_router_preserves_locality(
    clustered,
):
    graph = build_knn_graph(
        clustered / np.linalg.norm(clustered, axis=1, keepdims=True), 10
    )
    labels = partition_graph(graph, 8)
    predicted_labels = fit_router(clustered, 8).home(clustered)
    assert np.bincount(labels).tolist() == [300] * 8
    assert np.mean(labels[graph] == labels[:, None]) > 0.85
    assert np.mean(predicted_labels[graph] == predicted_labels[:, None]) > 0.8


def test_clustered_vectors_with_many_duplicates_need_few_probes(spark, clustered):
    embeddings = (
        clustered * np.linspace(0.8, 1.2, len(clustered), dtype=np.float32)[:, None]
    )
    embeddings[::3] = embeddings[0]
    vectors_df = make_vectors_df(spark, list(enumerate(embeddings.tolist())))
    index = neighbours.build_index(
        vectors_df, 10, neighbours.IndexSettings(block_rows=200)
    )
    results = to_sorted_tuples(
        neighbours.search(index, vectors_df.filter("vec_id % 20 = 0"))
    )
    assert index.sizes.sum() == len(embeddings) and index.probes <= len(index.sizes) / 4
    assert index.recall >= 0.95 and recall(results, embeddings, 10) >= 0.9


@pytest.mark.parametrize("extract", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_dir, extract):
    embeddings_table = run_sql(
        data_dir / extract, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    embeddings = np.array(embeddings_table["embedding"].to_pylist())
    results = to_sorted_tuples(
        queries.nearest_neighbours(spark, str(data_dir / extract))
    )
    assert recall(results, embeddings, 20) >= 0.9


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, nan], [inf, 1], [-inf, 1]]
    rows = [(1, [1, 1]), (4, [2, 0]), (3, [2]), (2, [0, 2]), (2, [0, 2]), (5, [-1, 0])]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)]
    )
    queries_df = vectors_df.filter("vec_id NOT IN (2, 3, 4, 5)")
    result_df = neighbours.search(neighbours.build_index(vectors_df, 20), queries_df)
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 5, -1.0),
    ]


def test_identical_vectors_are_routed_to_one_partition():
    assert len(set(fit_router(np.ones((40, 3)), 3).home(np.ones((5, 3))))) == 1


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        records(neighbours.search(neighbours.build_index(empty_df, 5), empty_df)) == []
    )
