"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity connects the source to a node, and is cut if the node is on the sink side. A negative
    one connects the node to the sink. An edge (u, v, capacity) is cut if its endpoints are on different sides.

    Each node's excess is pushed along shortest augmenting paths. Once no path remains, every node reachable from it
    is permanently assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    def augment(start: int) -> None:
        parents, queue = {start: start}, deque([start])
        while queue and excess[queue[0]] >= 0:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        if not queue:
            for node in parents:
                on_source_side[node] = True
            return
        end = node = queue[0]
        path = []
        while node != start:
            path.append((parents[node], node))
            node = parents[node]
        flow = min(
            excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
        )
        excess[start] -= flow
        excess[end] += flow
        for tail, head in path:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            augment(start)
    return on_source_side
