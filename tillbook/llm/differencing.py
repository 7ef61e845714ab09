"""Karmarkar-Karp multiway differencing: partition lengths into windows of near-equal load."""

from __future__ import annotations

import heapq
import random
from collections.abc import Iterable, Sequence

# Consecutive rebalancing rounds without progress before more windows are added.
MAX_STALLED_ROUNDS = 12
# When rebalancing stalls, add one extra window per this many overfull windows.
OVERFULL_PER_NEW_WINDOW = 8

# (total load, item indices)
Window = tuple[int, list[int]]


def partition_by_differencing(
    lengths: Sequence[int], items: Iterable[int], num_windows: int
) -> list[Window]:
    """Partition the items into `num_windows` windows using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing heavy windows with light ones, until
    one remains. Empty windows stay implicit until the end.
    """
    heap = [(-lengths[item], item, [(lengths[item], [item])]) for item in items]
    heapq.heapify(heap)
    while len(heap) > 1:
        priority, tie_break, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        overlap = len(first) + len(second) - num_windows
        if overlap < 0:
            first += second
        else:
            first.sort()
            second.sort()
            pairs = zip(first[:overlap], reversed(second[:overlap]))
            first[:overlap] = [(a[0] + b[0], a[1] + b[1]) for a, b in pairs] + second[
                overlap:
            ]
            first.sort()
            priority = first[0][0] - first[-1][0]
        heapq.heappush(heap, (priority, tie_break, first))
    windows = heap[0][2] if heap else []
    return windows + [(0, []) for _ in range(num_windows - len(windows))]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the lengths into windows of at most `capacity` and return each window's indices.

    Differencing starts from a lower bound on the window count. Overfull windows are rebalanced
    against lighter ones, and more windows are added whenever rebalancing stalls.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be between 1 and {capacity}")
    full_windows = [[item] for item, length in enumerate(lengths) if length == capacity]
    items = [item for item, length in enumerate(lengths) if length < capacity]
    volume_bound = -(-sum(lengths[item] for item in items) // capacity)
    num_large_items = sum(2 * lengths[item] > capacity for item in items)

    windows = partition_by_differencing(
        lengths, items, max(volume_bound, num_large_items)
    )
    rng = random.Random(0)
    while num_overfull := _rebalance_overfull_windows(lengths, windows, capacity, rng):
        windows += [(0, []) for _ in range(1 + num_overfull // OVERFULL_PER_NEW_WINDOW)]
    return full_windows + [sorted(indices) for _, indices in windows if indices]


def _rebalance_overfull_windows(
    lengths: Sequence[int], windows: list[Window], capacity: int, rng: random.Random
) -> int:
    """Rebalance overfull windows against underfull ones in place. Return the number still overfull."""
    min_overfull, stalled_rounds = len(windows) + 1, 0
    while True:
        overfull = [index for index, (load, _) in enumerate(windows) if load > capacity]
        stalled_rounds = 0 if len(overfull) < min_overfull else stalled_rounds + 1
        min_overfull = min(min_overfull, len(overfull))
        if not overfull or stalled_rounds >= MAX_STALLED_ROUNDS:
            return len(overfull)
        free_space = [max(capacity - load, 0) for load, _ in windows]
        for source, target in zip(
            overfull, rng.choices(range(len(windows)), free_space, k=len(overfull))
        ):
            pair = partition_by_differencing(
                lengths, windows[source][1] + windows[target][1], 2
            )
            if max(pair)[0] <= max(windows[source], windows[target])[0]:
                windows[target], windows[source] = pair
