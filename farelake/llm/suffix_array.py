"""Task-local steps of the repeat search: split texts by anchor and scan a suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farelake.llm.batches import combine_hashes, concat_ranges, run_starts

# Hash in blocks of this size so the working set fits in the CPU cache, regardless of text length.
_BLOCK_BYTES = 2**15
# Sentinel for the byte preceding an excerpt, and for intervals whose preceding bytes differ.
_LEFT_DIVERSE = -1


@dataclass(frozen=True)
class Excerpts:
    """Text spans in which all windows share the same anchor.

    ``rows`` holds the source text indices and ``keys`` the anchor hashes. ``recurs`` flags excerpts
    that contain their anchor more than once and may therefore repeat internally.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats. Repeat ``i`` occurs at ``suffixes[firsts[i] : firsts[i] + counts[i]]``."""

    suffixes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def occurrences(self, selection: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each occurrence of the selected repeats, by repeat."""
        interval_starts = self.firsts[selection]
        counts = self.counts[selection]
        return self.suffixes[concat_ranges(interval_starts, counts)], np.repeat(
            self.lengths[selection], counts
        )

    def longest_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest occurrence per start, which covers nested repeats in periodic text."""
        max_lengths = np.zeros(len(self.suffixes), np.int32)
        # Nodes are in post-order, so iterating in reverse lets children overwrite their ancestors.
        nodes = np.column_stack([self.firsts, self.counts, self.lengths]).tolist()
        for interval_start, count, length in reversed(nodes):
            max_lengths[interval_start : interval_start + count] = length
        return self.suffixes[max_lengths > 0], max_lengths[max_lengths > 0]


def split_into_excerpts(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Excerpts:
    """Split the texts concatenated in ``data`` into excerpts that cover every window.

    Each text must be at least ``window`` bytes long. A window's anchor is its minimizer: the
    leftmost substring of ``anchor_length`` bytes with the lowest hash. It depends only on the
    window's content, so equal windows fall in excerpts with equal keys.
    """
    change_points, anchor_positions, keys = _find_anchors(data, window, anchor_length)
    stops = offsets[1:] - window + 1
    boundaries = np.unique(
        np.concatenate([change_points[run_starts(keys)], offsets[:-1], stops])
    )
    rows = offsets.searchsorted(boundaries[:-1], "right") - 1

    # Only repetitive text keeps the same anchor for more windows than this.
    max_windows = 2 * (window - anchor_length + 1)
    excerpt_counts = -(-np.diff(boundaries) // max_windows) * (
        boundaries[:-1] < stops[rows]
    )
    starts = np.repeat(boundaries[:-1], excerpt_counts) + max_windows * concat_ranges(
        0 * excerpt_counts, excerpt_counts
    )
    last_window_starts = (
        np.minimum(starts + max_windows, np.repeat(boundaries[1:], excerpt_counts)) - 1
    )
    first, last = (
        change_points.searchsorted(positions, "right") - 1
        for positions in (starts, last_window_starts)
    )
    keys = keys[first].view(np.int64)
    has_repeated_anchor = anchor_positions[first] != anchor_positions[last]
    return Excerpts(
        np.repeat(rows, excerpt_counts),
        starts,
        last_window_starts + window,
        keys,
        has_repeated_anchor,
    )


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, window: int
) -> Repeats:
    """Find repeats of at least ``window`` bytes that cannot be extended in either direction.

    ``data`` holds the concatenated excerpts and ``copies`` their occurrence counts. Maximal repeats
    are the left-diverse nodes of the longest common prefix (LCP) interval tree, i.e. those whose
    suffixes are preceded by different bytes (Abouelhoda et al., 2004).
    """
    window_counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    left_bytes = np.roll(data, 1).astype(np.int16)
    left_bytes[offsets[:-1]] = _LEFT_DIVERSE
    weights = np.minimum(copies, 2)[rows]
    candidates = _select_candidate_suffixes(
        _window_hashes(data, window)[starts], left_bytes[starts], weights
    )
    candidates = np.repeat(candidates, weights[candidates])

    raw = data.tobytes()
    suffixes = [
        raw[start:end]
        for start, end in zip(
            starts[candidates].tolist(), offsets[rows[candidates] + 1].tolist()
        )
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffix_array = starts[candidates][order]
    lcp = [
        _common_prefix_length(suffixes[i], suffixes[j])
        for i, j in zip(order, order[1:])
    ]
    intervals = list(
        _iter_left_diverse_intervals(lcp, left_bytes[suffix_array].tolist(), window)
    )
    return Repeats(suffix_array, *np.array(intervals, np.int64).reshape(-1, 3).T)


def _select_candidate_suffixes(
    buckets: np.ndarray, left_bytes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes to sort, bucketed by the hash of their first window.

    Each bucket is a subtree of the LCP interval tree. It has no maximal repeat if it contains only
    one suffix, or if all its suffixes share a preceding byte. Hash collisions only add candidates.
    """
    order = np.argsort(buckets)
    bucket_starts = run_starts(buckets[order])
    min_left, max_left = (
        ufunc.reduceat(left_bytes[order], bucket_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = np.add.reduceat(weights[order], bucket_starts) > 1
    is_candidate = is_repeated & ((min_left != max_left) | (min_left == _LEFT_DIVERSE))
    return order[np.repeat(is_candidate, np.diff(bucket_starts, append=len(order)))]


def _iter_left_diverse_intervals(
    lcp: list[int], left_bytes: list[int], min_length: int
) -> Iterator[tuple[int, ...]]:
    """Traverse the LCP interval tree bottom-up, yielding (start, count, depth) per left-diverse node.

    ``lcp`` holds the common prefix length of each suffix and the next. Each stack entry is an open
    interval: its depth, its first suffix index, and the preceding byte its suffixes share so far.
    """
    stack = [[0, 0, _LEFT_DIVERSE]]
    for index, (depth, left_byte) in enumerate(zip([*lcp, 0], left_bytes)):
        depth = depth if depth >= min_length else 0
        start = index
        while True:
            top = stack[-1]
            if depth > top[0]:
                stack.append([depth, start, left_byte])
                break
            if top[2] != left_byte:
                top[2] = _LEFT_DIVERSE
            if depth == top[0]:
                break
            closed_depth, start, left_byte = stack.pop()
            if left_byte == _LEFT_DIVERSE:
                yield start, index + 1 - start, closed_depth


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _find_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the window starts where the anchor may change, plus anchor positions and hashes."""
    block_results = []
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = _window_hashes(
            data[block_start : block_start + _BLOCK_BYTES + window - 1], anchor_length
        )
        minimizers = (hashes & np.uint64(2**64 - 2**32)) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        change_points = run_starts(minimizers)
        anchor_positions = minimizers[change_points].view(np.int64) & (2**32 - 1)
        block_results.append(
            (
                block_start + change_points,
                block_start + anchor_positions,
                hashes[anchor_positions],
            )
        )
    return tuple(map(np.concatenate, zip(*block_results)))


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    item_size = 8 if width >= 8 else 1
    hashes = np.ndarray(
        len(data) - item_size + 1, f"<u{item_size}", data, strides=(1,)
    ).astype(np.uint64)
    for step in _doubling_steps(item_size, width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step
