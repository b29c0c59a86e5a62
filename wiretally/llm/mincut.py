"""Minimum-cost binary labelling of graph nodes using a minimum cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask selecting the nodes that maximise total gain minus the cost of cut edges.

    A positive gain is the capacity of an arc from the source, and a negative gain that of an arc to
    the sink. An edge (u, v, cost) has capacity `cost` in both directions. Dinic's algorithm finds
    the maximum flow, and nodes reachable from the source in the residual graph are selected, so
    ties go to the smallest selection.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while True:
        sources = [node for node, remaining in enumerate(supply) if remaining > 0]
        levels, level_graph = _build_level_graph(sources, residual)
        if all(supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(supply))]
        for source in sources:
            _push_blocking_flow(source, supply, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Return each reachable node's BFS level and its neighbours in the next level."""
    levels = dict.fromkeys(sources, 0)
    level_graph = {}
    queue = list(sources)
    for node in queue:
        next_level, level_graph[node] = levels[node] + 1, []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = next_level
                queue.append(neighbour)
            if capacity and levels[neighbour] == next_level:
                level_graph[node].append(neighbour)
    return levels, level_graph


def _push_blocking_flow(
    source: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow from `source` to demand nodes along `level_graph` until no augmenting path remains."""
    path = [source]
    while supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            arcs = list(zip(path, path[1:]))
            flow = min(
                supply[source], -supply[node], *(residual[u][v] for u, v in arcs)
            )
            supply[source] -= flow
            supply[node] += flow
            for u, v in arcs:
                residual[u][v] -= flow
                residual[v][u] += flow
                if not residual[u][v]:
                    level_graph[u].pop()
            path = [source]
        elif level_graph[node]:
            path.append(level_graph[node][-1])
        elif node == source:
            return
        else:
            path.pop()
            level_graph[path[-1]].pop()
