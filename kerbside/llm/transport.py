"""Minimum-cost flow for the transportation problem, using successive shortest paths."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source (rows) to each sink (columns).

    All supply is assigned without exceeding any sink's capacity. Amounts and unit costs must be
    non-negative integers. Direct edges with the same cost as a shortest path are also shortest
    paths and are saturated in the same iteration, so few distinct costs mean few path searches.
    """
    supplies = supplies.astype(np.int64)
    capacities = capacities.astype(np.int64)
    if supplies.sum() > capacities.sum():
        raise ValueError("the capacities cannot hold all bytes")
    flow = np.zeros(costs.shape, np.int64)
    while supplies.any():
        sources, sinks = _shortest_path(supplies, capacities, costs, flow)
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(
            supplies[sources[-1]], capacities[sinks[0]], *flow[reverse_edges]
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        supplies[sources[-1]] -= bottleneck
        capacities[sinks[0]] -= bottleneck
        path_cost = costs[sources, sinks].sum() - costs[reverse_edges].sum()
        _saturate_edges(
            (costs == path_cost) & (capacities > 0), supplies, capacities, flow
        )
    return flow


def _saturate_edges(
    edge_mask: np.ndarray,
    supplies: np.ndarray,
    capacities: np.ndarray,
    flow: np.ndarray,
) -> None:
    """Push as much flow along the selected edges as supply and capacity allow, in place."""
    for source in np.flatnonzero((supplies > 0) & edge_mask.any(axis=1)):
        available = capacities * edge_mask[source]
        added_flow = np.clip(
            supplies[source] - (available.cumsum() - available), 0, available
        )
        flow[source] += added_flow
        supplies[source] -= added_flow.sum()
        capacities -= added_flow


def _shortest_path(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray, flow: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual network and return the path in reverse, last sink first."""
    source_dist = np.where(supplies > 0, 0.0, np.inf)
    sink_dist = np.full(len(capacities), np.inf)
    source_pred = np.full(len(supplies), -1)
    sink_pred = np.full(len(capacities), -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < sink_dist
        if not improved.any():
            break
        sink_dist[improved] = forward_dist.min(axis=0)[improved]
        sink_pred[improved] = forward_dist.argmin(axis=0)[improved]
        reverse_dist = np.where(flow > 0, sink_dist - costs, np.inf)
        improved = reverse_dist.min(axis=1) < source_dist
        source_dist[improved] = reverse_dist.min(axis=1)[improved]
        source_pred[improved] = reverse_dist.argmin(axis=1)[improved]

    sources, sinks = [], []
    sink = int(np.where(capacities > 0, sink_dist, np.inf).argmin())
    while sink >= 0:
        sinks.append(sink)
        sources.append(int(sink_pred[sink]))
        sink = int(source_pred[sources[-1]])
    return sources, sinks
