"""Arrow helpers for the operators that run Python inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

import farelake.llm

# Pickle by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(farelake.llm)

SLAB_BYTES = 2 * 2**20

# Token ids are stored as one binary value per text, in the layout of a training file.
TOKEN_DTYPE = np.dtype("<u4")

Batches = Iterator[pa.RecordBatch]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLAB_BYTES
) -> Batches:
    """Split batches on row boundaries into chunks of about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of chunks that exceed ``limit`` by at most their last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair in ``starts`` and ``counts``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    _, offset_buffer, data = (large_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Treat each text as a single word, returning the same format as :func:`split_words`."""
    return texts, np.arange(len(texts) + 1)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    dict_array = words.dictionary_encode()
    distinct = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[dict_array.indices.to_numpy()]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise. The result is order-sensitive."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


class WordEncoder:
    """Encodes texts word by word, keeping a size-bounded cache of encoded words across calls."""

    # Every call scans the whole cache once, so batches should be large enough to amortize that.
    SLAB_BYTES = 6 * 2**20
    _MEMORY_BYTES = 32 * 2**20

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``words`` in order, and ``offsets`` converted to token offsets."""
        dict_array = words.cast(pa.string()).dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return data.view(TOKEN_DTYPE), byte_offsets[offsets] // TOKEN_DTYPE.itemsize

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self._ids, self._encode_words(misses)])
            if len(misses)
            else self._ids
        )
        if ids.nbytes + self._words.nbytes + misses.nbytes <= self._MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(indices)
