"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Based on Krell et al. (2021). The problem size depends on the window, not on the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Lengths are rounded into this many buckets, which keeps the combinations in the thousands.
_LENGTH_CLASSES = 128


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout, given as piece counts by length, used for ``repeats`` sequences."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(histogram: np.ndarray, depth: int = 4) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n up to the window.

    Enumerates all combinations of at most ``depth`` length buckets that fill the window, then fits
    their repeat counts to the histogram and rounds them. Remaining pieces are packed greedily.
    """
    remaining = histogram.copy()
    window = len(histogram) - 1
    bucket_width = -(-window // _LENGTH_CLASSES)
    bucket_ids = (np.arange(window + 1) + bucket_width // 2) // bucket_width
    combinations = np.array(
        list(_combinations(int(bucket_ids[-1]), depth, int(bucket_ids[-1])))
    )
    solution = solve_repeats(combinations, np.bincount(bucket_ids, remaining))

    patterns = []
    for i in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        slots = [
            np.flatnonzero(bucket_ids == bucket) for bucket in combinations[i] if bucket
        ]
        repeats_left = round(solution[i])
        while repeats_left and (pieces := _fill_slots(remaining, slots)):
            patterns.append(_allocate_pattern(remaining, pieces, repeats_left))
            repeats_left -= patterns[-1].repeats
    while pieces := _fill_greedily(remaining):
        patterns.append(_allocate_pattern(remaining, pieces, int(remaining.max())))
    return patterns


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the per-bucket ``demand``.

    Uses the Lawson-Hanson active-set method. Its solutions use no more combinations than there are
    buckets, so the rounding error is small. Bucket 0 represents an empty slot.
    """
    demand = np.concatenate([[0.0], demand[1:]])
    tolerance = 1e-9 * max(demand.max(), 1)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    residual = demand
    for _ in range(10 * len(demand)):
        gains = residual[combinations].sum(axis=1)
        if gains.max() <= 100 * tolerance:
            break
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0.0)
        while True:
            matrix = np.zeros((len(demand), len(active)))
            np.add.at(matrix, (combinations[active].T, np.arange(len(active))), 1)
            matrix[0] = 0
            solution = np.linalg.solve(
                matrix.T @ matrix + 1e-12 * np.eye(len(active)), matrix.T @ demand
            )
            if (solution >= 0).all():
                break
            repeats += (
                repeats[solution < 0] / (repeats - solution)[solution < 0]
            ).min() * (solution - repeats)
            keep_mask = (repeats > tolerance) | (solution >= 0)
            active = active[keep_mask]
            repeats = repeats[keep_mask]
        repeats = solution
        residual = demand - matrix @ solution
    return np.bincount(active, repeats, len(combinations))


def _combinations(
    total: int, n_slots: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield integer partitions of ``total`` into ``n_slots`` non-increasing parts, allowing zeros."""
    if n_slots == 1:
        yield (total,)
        return
    for first in range(-(-total // n_slots), min(total, max_value) + 1):
        for rest in _combinations(total - first, n_slots - 1, first):
            yield first, *rest


def _fill_slots(remaining: np.ndarray, slots: list[np.ndarray]) -> Counter[int]:
    """Choose an available length for each slot, compensating for earlier rounding errors."""
    pieces: Counter[int] = Counter()
    capacity = len(remaining) - 1
    for next_idx, slot in enumerate(slots, 1):
        target_length = capacity - sum(
            int(later_slot[len(later_slot) // 2]) for later_slot in slots[next_idx:]
        )
        candidates = [
            length
            for length in slot.tolist()
            if length <= capacity and remaining[length] > pieces[length]
        ]
        if not candidates:
            return Counter()
        best_length = min(candidates, key=lambda length: abs(length - target_length))
        pieces[best_length] += 1
        capacity -= best_length
    return pieces


def _fill_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence by repeatedly adding the longest available piece that fits."""
    pieces: Counter[int] = Counter()
    capacity = max_length = len(remaining) - 1
    while len(candidates := np.flatnonzero(remaining[1 : max_length + 1])):
        length = int(candidates[-1]) + 1
        pieces[length] = min(int(remaining[length]), capacity // length)
        capacity -= length * pieces[length]
        max_length = min(capacity, length - 1)
    return pieces


def _allocate_pattern(
    remaining: np.ndarray, pieces: Counter[int], max_repeats: int
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pieces.items()),
    )
    for length, count in pieces.items():
        remaining[length] -= count * repeats
    return PackingPattern(pieces, repeats)
