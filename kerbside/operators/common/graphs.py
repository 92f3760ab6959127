"""Connected components of a graph given as an edge list of ``node`` and ``neighbour``."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.operators.common.keyed import join_lookup, skew_aware_join
from kerbside.sources.scratch import staged, staged_with

STEPS_PER_JOB = 4


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a ``label`` identifying its connected component."""
    labels, *later_mappings = compute_contractions(edges) or [
        edges.selectExpr("node", "node AS label").limit(0)
    ]
    for mapping in later_mappings:
        label_lookup = mapping.selectExpr("node AS label", "label AS merged")
        labels = join_lookup(labels, label_lookup, ["label"]).selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
    return labels


def compute_contractions(edges: DataFrame) -> list[DataFrame]:
    """Return successive ``node`` to ``label`` mappings that contract each component to one node.

    Each node takes the label with the minimum hash within a few hops, using a new seed every
    iteration. This is randomised contraction (Bögeholz, Brand and Todor, 2020), which is expected
    to converge in O(log n) iterations on any graph, including long chains.
    """
    mappings = []
    for seed in count():
        edges, edge_count = staged_with(_symmetrize_edges(edges), "count(*)")
        if not edge_count:
            break
        labels = _select_min_hash_label(edges.withColumn("label", expr("node")), seed)
        for _ in range(STEPS_PER_JOB - 1):
            labels = _select_min_hash_label(
                skew_aware_join(edges, labels, ["node"]), seed
            )
        labels = staged(labels)
        mappings.append(labels)
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, labels), labels
        )
    return mappings


def _select_min_hash_label(labelled_edges: DataFrame, seed: int) -> DataFrame:
    return labelled_edges.groupBy(expr("neighbour AS node")).agg(
        expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def _relabel_and_reverse_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return join_lookup(edges, labels, ["node"]).selectExpr(
        "neighbour AS node", "label AS neighbour"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges in both directions, with self-loops for non-isolated nodes only."""
    return (
        edges.filter("node != neighbour")
        .selectExpr(
            """stack(4, node, neighbour, neighbour, node, node, node, neighbour, neighbour)
            AS (node, neighbour)"""
        )
        .distinct()
    )
