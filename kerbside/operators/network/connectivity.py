"""Connected components and shortest paths over the bus network.

Both algorithms traverse only transfer stops, never materializing stop pairs or line pairs, and
iterate until convergence. Each Spark job runs several steps and writes its result to shared
storage, which truncates the query plan and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.operators.common.graphs import STEPS_PER_JOB, compute_contractions
from kerbside.operators.common.keyed import join_lookup
from kerbside.sources.scratch import staged, staged_with


def find_connected_components(stop_lines: DataFrame) -> DataFrame:
    """Return each stop's connected component, identified by its minimum stop ID, and its size."""
    stop_line_pairs = staged(stop_lines.selectExpr("stop_id", "line_id").distinct())
    # Label each line with its minimum stop ID, and each stop with the minimum label of its lines.
    line_nodes = stop_line_pairs.groupBy("line_id").agg(expr("min(stop_id) AS node"))
    stop_line_nodes = join_lookup(stop_line_pairs, line_nodes, ["line_id"], "inner")
    stop_labels = stop_line_nodes.groupBy("stop_id").agg(expr("min(node) AS neighbour"))
    edges = join_lookup(stop_line_nodes, stop_labels, ["stop_id"], "inner")

    members = stop_labels.selectExpr("stop_id", "neighbour AS node").union(
        line_nodes.selectExpr("NULL AS stop_id", "node")
    )
    for label_mapping in compute_contractions(edges):
        members = join_lookup(members, label_mapping, ["node"]).selectExpr(
            "stop_id", "coalesce(label, node) AS node"
        )
    component_sizes = members.groupBy("node").agg(
        expr("min(stop_id) AS component_id"),
        expr("count(stop_id) AS component_stops"),
        expr("count_if(stop_id IS NULL) AS component_lines"),
    )
    return join_lookup(
        members.filter("stop_id IS NOT NULL"), component_sizes, ["node"], "inner"
    ).drop("node")


def count_rides_from_busiest_stop(stop_lines: DataFrame) -> DataFrame:
    """Return the minimum number of rides to each stop from the stop with the most lines.

    Uses breadth-first search. ``rides`` is null for unreachable stops.
    """
    stop_line_pairs = staged(stop_lines.selectExpr("stop_id", "line_id").distinct())
    line_counts = stop_line_pairs.groupBy("stop_id").count()
    busiest_stop = line_counts.orderBy(expr("-count"), "stop_id").first()
    origin = f"CAST({busiest_stop.stop_id if busiest_stop else 'NULL'} AS BIGINT)"
    transfers = staged(
        join_lookup(
            stop_line_pairs, line_counts.filter("count > 1"), ["stop_id"], "left_semi"
        )
    )

    visited = stop_line_pairs.filter(f"stop_id = {origin}").selectExpr(
        "line_id", "1 AS rides"
    )
    for depth in count(1, STEPS_PER_JOB):
        reached = frontier = visited.filter(f"rides = {depth}")
        for _ in range(STEPS_PER_JOB - 1):
            reached = _min_rides_per_key(
                _expand_frontier(reached, transfers).union(frontier), "line_id"
            )
        reached = _min_rides_per_key(
            _expand_frontier(reached, transfers).union(visited), "line_id"
        )
        visited, max_depth = staged_with(reached, "max(rides)")
        if max_depth != depth + STEPS_PER_JOB:
            break
    return _min_rides_per_key(
        join_lookup(stop_line_pairs, visited, ["line_id"]), "stop_id"
    ).selectExpr(
        "stop_id",
        f"{origin} AS origin_stop_id",
        f"if(stop_id = {origin}, 0, rides) AS rides",
    )


def _expand_frontier(lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the lines reachable from ``lines`` with one more ride.

    Only the frontier may be broadcast; the full network must not be broadcast at every step.
    """
    reached_stops = _min_rides_per_key(
        join_lookup(transfers, lines, ["line_id"], "inner"), "stop_id"
    )
    next_lines = join_lookup(transfers, reached_stops, ["stop_id"], "inner")
    return next_lines.selectExpr("line_id", "rides + 1 AS rides")


def _min_rides_per_key(rides: DataFrame, key: str) -> DataFrame:
    return rides.groupBy(key).agg(expr("min(rides) AS rides"))
