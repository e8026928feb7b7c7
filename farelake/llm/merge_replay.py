"""Apply byte-level BPE merges to a batch of words using vectorized operations."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.batches import (
    TOKEN_DTYPE,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

# Marks word boundaries, tokens consumed by a merge, and pairs with no merge rule.
_SENTINEL = 2**31 - 1


def tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids."""
    by_id = {rank: token for token, rank in ranks.items()}
    return pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary())


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a two-row lookup table of sorted, bit-packed token pairs and their merge ranks."""
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(
        [*sorted(merges), (_SENTINEL << 32 | _SENTINEL, _SENTINEL)]
    ).T.copy()


def encode_words(words: pa.Array, vocabulary: pa.Array, merges: np.ndarray) -> pa.Array:
    """Encode each word as packed token ids. A word in the vocabulary maps to that single token."""
    data, offsets = flatten_bytes(words)
    byte_ids = pc.index_in(
        [bytes([byte]) for byte in range(256)], vocabulary
    ).to_numpy()
    tokens = np.insert(byte_ids.astype(np.int64)[data], offsets, _SENTINEL)
    _MergeReplayer(tokens, merges).run()

    token_mask = tokens != _SENTINEL
    token_offsets = sizes_to_offsets(token_mask)[offsets + np.arange(len(offsets))]
    single_ids = to_binary_array(
        np.arange(len(vocabulary), dtype=TOKEN_DTYPE), np.arange(len(vocabulary) + 1)
    )
    whole_word_ids = single_ids.take(pc.index_in(words.cast(pa.binary()), vocabulary))
    return pc.coalesce(
        whole_word_ids,
        to_binary_array(tokens[token_mask].astype(TOKEN_DTYPE), token_offsets),
    )


class _MergeReplayer:
    """Applies BPE merges in place to concatenated words stored as a linked list of tokens.

    The inverted index maps each merge rank to the positions where its pair occurs. ``_pending``
    holds the current merge rank of each token and its successor; index entries that no longer
    match it are stale and are skipped.
    """

    def __init__(self, tokens: np.ndarray, merges: np.ndarray):
        self._tokens, (self._pairs, self._ranks) = tokens, merges
        positions = np.arange(len(tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pending = np.full(len(tokens), _SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> None:
        """Repeatedly apply the lowest-ranked merge, left to right, until no merges remain."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.concatenate(self._index.pop(rank))
            if len(
                candidates := np.sort(candidates[self._pending[candidates] == rank])
            ):
                left_idx = self._without_overlaps(candidates[run_starts(candidates)])
                n_safe = self._undisturbed(left_idx, rank)
                self._merge(left_idx[:n_safe], rank)
                if n_safe < len(left_idx):
                    self._enter(candidates[self._pending[candidates] == rank])

    def _merge(self, left_idx: np.ndarray, rank: int) -> None:
        right_idx = self._after[left_idx]
        self._tokens[left_idx], self._tokens[right_idx], self._pending[right_idx] = (
            rank,
            _SENTINEL,
            _SENTINEL,
        )
        self._after[left_idx] = self._after[right_idx]
        self._before[self._after[left_idx]] = left_idx
        self._enter(np.concatenate([self._before[left_idx], left_idx]))

    def _enter(self, left_idx: np.ndarray) -> None:
        ranks = self._rank_of(
            self._tokens[left_idx], self._tokens[self._after[left_idx]]
        )
        self._pending[left_idx] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _SENTINEL)]
        left_idx, ranks = left_idx[order], ranks[order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._index:
                heapq.heappush(self._queue, rank)
            self._index.setdefault(rank, []).append(left_idx[start:end])

    def _without_overlaps(self, left_idx: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, as in "aaaa"."""
        starts = np.flatnonzero(
            np.append(True, self._after[left_idx[:-1]] != left_idx[1:])
        )
        if len(starts) == len(left_idx):
            return left_idx
        return left_idx[
            concat_ranges(0 * starts, np.diff(starts, append=len(left_idx))) % 2 == 0
        ]

    def _undisturbed(self, left_idx: np.ndarray, rank: int) -> int:
        """Count the merges safe to apply now. One may enable a lower rank, which takes priority."""
        next_idx = self._after[self._after[left_idx]]
        follows_merge = np.append(False, next_idx[:-1] == left_idx[1:])
        prev_tokens = np.where(
            follows_merge, rank, self._tokens[self._before[left_idx]]
        )
        next_tokens = self._tokens[next_idx]
        new_ranks = np.minimum(
            self._rank_of(prev_tokens, rank), self._rank_of(rank, next_tokens)
        )
        return (
            int(np.argmax(new_ranks < rank)) + 1
            if new_ranks.min() < rank
            else len(left_idx)
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)
