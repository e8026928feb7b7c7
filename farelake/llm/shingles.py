"""Build sets of word n-grams (shingles), ordered by ascending document frequency."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelake.llm.batches import (
    Batches,
    to_binary_array,
    combine_hashes,
    hash_words,
    sizes_to_offsets,
    concat_ranges,
    chunk_batches,
    split_words,
)

_MIN_STRIPE_SIZE = 256
# A token is a non-negative long: the frequency class followed by the top bits of the shingle hash.
_HASH_BITS = 52
_NUM_FREQUENCY_CLASSES = 2 ** (63 - _HASH_BITS)
_CLASSES_PER_DOUBLING = 56


def compute_frequency_classes(
    df: DataFrame, shingle_size: int, counter_bits: int
) -> np.ndarray:
    """Estimate document frequency classes of the shingles in ``text`` with fixed-size hash counters.

    Shingles that hash to the same counter share a class. Collisions make the order of rare shingles
    approximate, which adds candidates but never changes results, since prefix filtering is exact
    under any fixed order. In return, shingles are not shuffled and the ordering takes two bytes per
    counter regardless of corpus size. Task counts are summed in stripes, a few per shuffle partition.
    """
    num_counters = 2**counter_bits
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_stripes = max(
        min(4 * 2 ** num_partitions.bit_length(), num_counters // _MIN_STRIPE_SIZE), 1
    )
    stripe_size = num_counters // num_stripes

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(num_counters, np.uint32)
        for chunk in chunk_batches(batches, "text"):
            hashes, _ = _sort_and_deduplicate(
                *_shingle_hashes(chunk["text"], shingle_size)
            )
            np.add.at(counts, _counter_index(hashes, num_counters), np.uint32(1))
        if counts.any():
            stripe_counts = to_binary_array(
                counts, stripe_size * np.arange(num_stripes + 1)
            )
            yield pa.record_batch(
                {"stripe": np.arange(num_stripes), "values": stripe_counts}
            )

    def merge_and_classify(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(stripe_size, np.int64))
        for batch in batches:
            for stripe, partial_counts in zip(
                batch["stripe"].to_pylist(), batch["values"]
            ):
                totals[stripe] += np.frombuffer(partial_counts.as_buffer(), np.uint32)
        for stripe, counts in totals.items():
            log_counts = _CLASSES_PER_DOUBLING * np.log2(1 + counts - counts.min())
            frequency_classes = np.minimum(
                log_counts, _NUM_FREQUENCY_CLASSES - 1
            ).astype(np.uint16)
            yield pa.record_batch(
                {"stripe": [stripe], "values": [frequency_classes.tobytes()]}
            )

    schema = "stripe long, values binary"
    partial_counts_df = df.select("text").mapInArrow(count_shingles, schema)
    frequency_classes = np.zeros((num_stripes, stripe_size), np.uint16)
    for stripe, values in (
        partial_counts_df.repartition("stripe")
        .mapInArrow(merge_and_classify, schema)
        .collect()
    ):
        frequency_classes[stripe] = np.frombuffer(values, np.uint16)
    return frequency_classes.ravel()


def build_ordered_token_sets(
    column: pa.Array, shingle_size: int, frequency_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order (rarest first) and per-text offsets."""
    hashes, offsets = _shingle_hashes(column, shingle_size)
    class_bits = (
        frequency_classes[_counter_index(hashes, len(frequency_classes))].astype(
            np.int64
        )
        << _HASH_BITS
    )
    return _sort_and_deduplicate(
        class_bits | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64), offsets
    )


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_counters - 1)


def _shingle_hashes(
    column: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles. A non-empty text shorter than ``shingle_size`` is one shingle."""
    words, offsets = split_words(pc.ascii_lower(column))
    word_hashes = hash_words(words)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)
    hashes = word_hashes[starts]
    for step in range(1, shingle_size):
        hashes = combine_hashes(
            hashes, word_hashes.take(starts + step, mode="clip") * (step < text_lengths)
        )
    return hashes, sizes_to_offsets(shingle_counts)


def _sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], sizes_to_offsets(is_new)[offsets]
