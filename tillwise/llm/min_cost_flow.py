"""Solve minimum-cost flow from suppliers to consumers using successive shortest paths."""

import numpy as np

_INFINITE_DISTANCE = 2**60


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the supplier-to-consumer flow matrix that routes all supply at minimum cost.

    ``cost`` has one row per supplier and one column per consumer. All values must be non-negative
    integers, and total capacity must be at least the total supply.
    """
    if supply.sum() > capacity.sum():
        raise ValueError(f"A capacity of {capacity.sum()} can't hold {supply.sum()}")
    flow = np.zeros(cost.shape, np.int64)
    remaining_supply = supply.copy()
    remaining_capacity = capacity.copy()
    while remaining_supply.any():
        distance, prev_supplier, prev_consumer = _find_shortest_paths(
            cost, flow, remaining_supply > 0
        )
        consumers = [
            np.where(remaining_capacity > 0, distance, _INFINITE_DISTANCE).argmin()
        ]
        while (predecessor := prev_consumer[prev_supplier[consumers[-1]]]) >= 0:
            consumers.append(predecessor)
        path = np.array(consumers)
        suppliers = prev_supplier[path]
        reverse_edges = suppliers[:-1], path[1:]
        bottleneck = min(
            remaining_supply[suppliers[-1]],
            remaining_capacity[path[0]],
            *flow[reverse_edges],
        )
        flow[suppliers, path] += bottleneck
        flow[reverse_edges] -= bottleneck
        remaining_supply[suppliers[-1]] -= bottleneck
        remaining_capacity[path[0]] -= bottleneck
    return flow


def _find_shortest_paths(
    cost: np.ndarray, flow: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual network, where reverse edges have negated costs.

    Returns each consumer's distance, each consumer's predecessor supplier, and each supplier's
    predecessor consumer (-1 if there is none).
    """
    supplier_distance = np.where(is_source, 0, _INFINITE_DISTANCE)
    consumer_distance = np.full(cost.shape[1], _INFINITE_DISTANCE)
    prev_supplier = np.full(cost.shape[1], -1)
    prev_consumer = np.full(cost.shape[0], -1)
    while True:
        _relax(consumer_distance, prev_supplier, (supplier_distance[:, None] + cost).T)
        if not _relax(
            supplier_distance,
            prev_consumer,
            np.where(flow > 0, consumer_distance - cost, _INFINITE_DISTANCE),
        ):
            return consumer_distance, prev_supplier, prev_consumer


def _relax(
    distance: np.ndarray, predecessors: np.ndarray, candidate_distances: np.ndarray
) -> bool:
    is_shorter = candidate_distances.min(axis=1) < distance
    distance[is_shorter] = candidate_distances[is_shorter].min(axis=1)
    predecessors[is_shorter] = candidate_distances[is_shorter].argmin(axis=1)
    return bool(is_shorter.any())
