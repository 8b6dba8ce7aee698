"""Minimum-cost flow solver for moving bytes from oversized shards to shards with spare capacity."""

import numpy as np


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow matrix that routes all ``supply`` within target ``capacity``.

    ``costs`` is an integer matrix with a row per source and a column per target. Uses successive
    shortest paths, where each augmenting path may cancel earlier flow to reroute it.
    """
    if supply.sum() > capacity.sum():
        raise ValueError(
            f"{supply.sum()} bytes must move, but there is room for {capacity.sum()}"
        )
    supply, capacity = supply.copy(), capacity.copy()
    flow = np.zeros(costs.shape, np.int64)
    if not supply.any():
        return flow

    # No path is shorter than a minimum-cost edge, so fill those edges greedily without a search.
    for source, is_min_cost in enumerate(costs == costs.min()):
        available = capacity * is_min_cost
        flow[source] = (supply[source] - (available.cumsum() - available)).clip(
            0, available
        )
        supply[source] -= flow[source].sum()
        capacity -= flow[source]

    while supply.any():
        sources, targets = _find_shortest_path(
            supply > 0, capacity > 0, flow > 0, costs
        )
        reverse_edges = sources[:-1], targets[1:]
        bottleneck = min(
            capacity[targets[0]], supply[sources[-1]], *flow[reverse_edges]
        )
        flow[sources, targets] += bottleneck
        flow[reverse_edges] -= bottleneck
        capacity[targets[0]] -= bottleneck
        supply[sources[-1]] -= bottleneck
    return flow


def _find_shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford and return the shortest augmenting path's forward edges, last to first."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    target_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(source_dist), -1)
    target_pred = np.full(len(target_dist), -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        improved = forward_dist.min(axis=0) < target_dist
        target_pred[improved] = forward_dist.argmin(axis=0)[improved]
        target_dist = np.minimum(target_dist, forward_dist.min(axis=0))
        reverse_dist = np.where(has_flow, target_dist - costs, np.inf)
        improved = reverse_dist.min(axis=1) < source_dist
        if not improved.any():
            break
        source_pred[improved] = reverse_dist.argmin(axis=1)[improved]
        source_dist = np.minimum(source_dist, reverse_dist.min(axis=1))

    sources, targets = [], []
    target = np.where(has_capacity, target_dist, np.inf).argmin()
    while target >= 0:
        targets.append(target)
        sources.append(target_pred[target])
        target = source_pred[sources[-1]]
    return sources, targets
