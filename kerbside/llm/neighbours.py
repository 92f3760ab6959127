"""Approximate nearest neighbour search by inner product over learned partitions.

Input tables have ``vec_id`` and ``embedding`` columns. Rows with a null id are ignored, as are
vectors that are null, empty, all zero or contain a null or non-finite component. Shorter vectors
are zero-padded. Duplicate rows count once, and a query never matches its own id. Results contain
``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties are
broken by the smaller id.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from kerbside.llm.batches import rank_within_runs
from kerbside.llm.columns import deterministic_uniform
from kerbside.llm.learned_partitions import Router, fit_router
from kerbside.llm.tiles import group_into_tiles
from kerbside.sources.files import Files
from kerbside.sources.scratch import staged

_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell BIGINT"
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """Index training parameters, which also bound the data collected to the driver.

    The partition count is half the square root of the row count, capped at ``max_parts``. Training
    uses ``sample_per_part`` vectors per partition. A brute-force search for ``test_queries``
    vectors then gives the ground truth for choosing the fewest probes that reach ``target_recall``.
    """

    max_parts: int = 512
    sample_per_part: int = 96
    test_queries: int = 256
    target_recall: float = 0.95
    block_rows: int = 4096


@dataclass(frozen=True)
class Index:
    """Valid vectors with their partition id in ``cell``, and the recall measured at ``probes``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    neighbours: int
    probes: int
    recall: float
    block_rows: int


def build_index(
    vectors: DataFrame, k: int, settings: IndexSettings = IndexSettings()
) -> Index:
    """Learn partitions from a sample, assign every row, and tune probes for top-``k`` search."""
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows, dim = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    n_partitions = max(1, min(settings.max_parts, isqrt(n_rows) // 2))
    sample = _sample(
        valid_vectors, n_rows, n_partitions * settings.sample_per_part, seed=1
    )
    router = fit_router(_to_matrix(sample["vector"], dim), n_partitions)

    @arrow_udf("BIGINT")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.home(_to_matrix(batch, dim)))

    rows = staged(valid_vectors.withColumn("cell", assign_partition("vector")))
    sizes = np.zeros(n_partitions, np.int64)
    for cell, size in rows.groupBy("cell").count().collect():
        sizes[cell] = size
    test_queries = _sample(rows, n_rows, settings.test_queries, seed=2).sort_by("id")
    recalls = _recall_by_probes(rows, test_queries, router, k, settings.block_rows)
    n_probes = min(
        n_partitions, int(np.searchsorted(recalls, settings.target_recall)) + 1
    )
    return Index(
        rows,
        router,
        sizes,
        k,
        n_probes,
        float(recalls[n_probes - 1]),
        settings.block_rows,
    )


def save_index(index: Index, folder: str) -> None:
    """Save an index to a new folder. Metadata is written last so a partial write never loads."""
    index.rows.write.parquet(f"{folder}/rows")
    metadata = {
        "weights": index.router.weights.tolist(),
        "bias": index.router.bias.tolist(),
        "sizes": index.sizes.tolist(),
        "neighbours": index.neighbours,
        "probes": index.probes,
        "recall": index.recall,
        "block_rows": index.block_rows,
    }
    files = Files(index.rows.sparkSession, folder)
    files.write_text(f"{folder}/index.json", json.dumps(metadata))


def load_index(spark: SparkSession, folder: str) -> Index:
    """Load an index written by ``save_index``."""
    metadata = json.loads(Files(spark, folder).read_text(f"{folder}/index.json"))
    router = Router(
        *(np.array(metadata.pop(name), np.float32) for name in ("weights", "bias"))
    )
    sizes = np.array(metadata.pop("sizes"))
    return Index(spark.read.parquet(f"{folder}/rows"), router, sizes, **metadata)


def search(index: Index, queries: DataFrame) -> DataFrame:
    """Return each query's nearest neighbours from its highest-ranked partitions.

    If those contain too few rows, more partitions are probed until the query has enough neighbours
    or the index is exhausted. Oversized partitions are searched in full, block by block.
    """
    router = index.router
    sizes = index.sizes
    k = index.neighbours
    n_probes = index.probes
    dim = len(router.weights)

    @arrow_udf("ARRAY<BIGINT>")
    def select_partitions(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(batch, dim))
        insufficient_probes = (sizes[ranking].cumsum(axis=1) <= k).sum(axis=1)
        probe_counts = (insufficient_probes + 1).clip(n_probes, len(sizes))
        cells = ranking[np.arange(len(sizes)) < probe_counts[:, None]]
        return pa.ListArray.from_arrays(np.append(0, probe_counts.cumsum()), cells)

    def rerank(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        return _top_k_in_block(tile.filter(is_probe), tile.filter(~is_probe), dim, k)

    routed_queries = staged(
        _filter_valid_vectors(queries).withColumn("cells", select_partitions("vector"))
    )
    members = index.rows.selectExpr("id", "vector", "cell", "false AS is_probe").union(
        routed_queries.selectExpr("id", "vector", "explode(cells)", "true")
    )
    candidates = group_into_tiles(members, index.block_rows).applyInArrow(
        rerank, _CANDIDATE_SCHEMA
    )
    return _global_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _recall_by_probes(
    rows: DataFrame, test_queries: pa.Table, router: Router, k: int, block_rows: int
) -> np.ndarray:
    """Compute recall@k for the test queries when probing their top 1, 2, ... partitions."""
    dim, n_partitions = router.weights.shape
    if n_partitions == 1 or not test_queries.num_rows:
        return np.append(np.zeros(n_partitions - 1), 1)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                block = pa.table(batch.slice(start, block_rows))
                yield from _top_k_in_block(test_queries, block, dim, k).to_batches()

    ground_truth = _global_top_k(
        rows.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
    ).toArrow()
    partition_ranks = router.ranking(_to_matrix(test_queries["vector"], dim)).argsort(
        axis=1
    )
    query_idx = np.searchsorted(
        test_queries["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = partition_ranks[query_idx, ground_truth["cell"].to_numpy()]
    return (np.bincount(probe_ranks, minlength=n_partitions).cumsum() + 1e-9) / (
        len(probe_ranks) + 1e-9
    )


def _top_k_in_block(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    queries = _deduplicate_by_id(queries)
    rows = _deduplicate_by_id(rows)
    points = _to_matrix(rows["vector"], dim)

    # Among identical vectors, only those with the smallest ids can reach any query's top k.
    _, group_ids = np.unique(points.view(f"V{8 * dim}").ravel(), return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    candidate_idx = np.sort(order[rank_within_runs(group_ids[order]) <= k])
    rows = rows.select(["id", "cell"]).take(candidate_idx)
    points = points[candidate_idx]

    results = []
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        allowed_mask = query_batch["id"].to_numpy()[:, None] != rows["id"].to_numpy()
        query_matrix = _to_matrix(query_batch["vector"], dim)
        query_idx, point_idx, scores = _top_k_inner_products(
            query_matrix, points, allowed_mask, k
        )
        results.append(
            pa.table(
                {
                    "query_id": query_batch["id"].take(query_idx),
                    "vec_id": rows["id"].take(point_idx),
                    "score": scores,
                    "cell": rows["cell"].take(point_idx),
                }
            )
        )
    return pa.concat_tables(results)


def _top_k_inner_products(
    queries: np.ndarray, points: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and scores for each query's top ``k`` allowed points.

    Rounding error in a matrix product varies by position, so it is only used to select candidates.
    These are rescored by summing in component order, so identical vectors get identical scores.
    """
    approx_scores = np.where(allowed_mask, queries @ points.T, -np.inf)
    cutoff_idx = max(0, len(points) - k)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(points).max()
    thresholds = (
        np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    )
    query_idx, point_idx = np.nonzero(
        allowed_mask & (approx_scores >= thresholds[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, point_component in zip(queries.T, points.T, strict=True):
        scores += query_component[query_idx] * point_component[point_idx]
    top_k = np.lexsort((point_idx, -scores, query_idx))[rank_within_runs(query_idx) < k]
    return query_idx[top_k], point_idx[top_k], scores[top_k]


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return candidates.withColumn("rank", expr(rank_expr)).filter(f"rank <= {k}")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # array_contains never returns false if an element is null, and Spark orders NaN above infinity.
    return vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "embedding AS vector"
    ).filter(
        """id IS NOT NULL AND array_contains(vector, double('inf')) IS FALSE
        AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf')
        AND (array_max(vector) > 0 OR array_min(vector) < 0)"""
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    uniform_expr = deterministic_uniform("id", seed)
    oversampled = df.filter(f"{uniform_expr} * {n_rows} < {sample_size * 1.1 + 50}")
    return oversampled.orderBy(expr(uniform_expr)).limit(sample_size).toArrow()


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``dim`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dim])
