"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut.

See Greig, Porteous and Seheult, "Exact maximum a posteriori estimation for binary images" (1989).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    source_capacities: Sequence[int],
    sink_capacities: Sequence[int],
    edges: Iterable[tuple[int, int, int]],
) -> list[int]:
    """Return the sorted nodes on the source side of a minimum cut. Ties go to the smallest source side.

    Node i has terminal capacities `source_capacities[i]` and `sink_capacities[i]`. Edges are undirected
    `(u, v, capacity)` tuples.
    """
    # Saturate the direct source-node-sink paths first, leaving each node connected to at most one terminal.
    excess = [
        supply - demand
        for supply, demand in zip(source_capacities, sink_capacities, strict=True)
    ]
    residual = [Counter() for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    while True:
        parents = _find_augmenting_paths(excess, residual)
        deficit_nodes = [node for node in parents if excess[node] < 0]
        if not deficit_nodes:
            return sorted(parents)
        for target in deficit_nodes:
            _augment(target, parents, excess, residual)


def _find_augmenting_paths(
    excess: list[int], residual: list[Counter]
) -> dict[int, int | None]:
    """Run BFS from all nodes with positive excess, stopping at deficit nodes, and return the parent map."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    parents = dict.fromkeys(queue)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                if not excess[neighbour]:
                    queue.append(neighbour)
    return parents


def _augment(
    target: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[Counter],
) -> None:
    path, origin = [], target
    while parents[origin] is not None:
        path.append((parents[origin], origin))
        origin = parents[origin]
    flow = min(excess[origin], -excess[target], *(residual[u][v] for u, v in path))
    excess[origin] -= flow
    excess[target] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
