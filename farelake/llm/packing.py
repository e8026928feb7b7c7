"""Pack tokenized documents into training sequences with little padding.

Documents are split only when they exceed the sequence length. Only the histogram of piece lengths
is collected to the driver; the resulting plan assigns a slot to the n-th piece of each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm.batches import (
    TOKEN_DTYPE,
    Batches,
    WordEncoder,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_batches,
    split_words,
    whole_texts,
)
from farelake.llm.frames import materialize, texts
from farelake.llm.packing_plan import PackingPattern, plan_sequences
from farelake.session import create_local_dataframe

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, offset long"
_WORDS_PER_CALL = 2000


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of up to ``window`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and ``ids`` packed as 4-byte little-endian integers. A null or empty text produces only
    ``end_id``. Rows are processed independently, regardless of id; other columns are ignored. Empty
    input returns no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    encode_per_word = _supports_per_word_encoding(tokenizer)
    split_fn, encode_fn = (
        (split_words, _encode_words)
        if encode_per_word
        else (whole_texts, _encode_texts)
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = WordEncoder(
            partial(encode_fn, Tokenizer.from_str(tokenizer_broadcast.value))
        )
        for batch in chunk_batches(batches, "text", WordEncoder.SLAB_BYTES):
            ids, offsets = encoder.encode(*split_fn(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // window)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            starts = window * concat_ranges(0 * piece_counts, piece_counts)
            lengths = np.minimum(doc_lengths[row_idx] - starts, window)
            pieces = to_binary_array(ids, sizes_to_offsets(lengths))
            columns = [
                batch["doc_id"].take(row_idx),
                starts,
                lengths,
                doc_lengths[row_idx],
                pieces,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return texts(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_pieces(pieces_df: DataFrame, window: int = 4096, depth: int = 4) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Input columns are
    preserved, except any with the two new names, and shuffled only once. Duplicate pieces each get
    their own slot, and pieces of equal length are assigned in a deterministic order. Empty input
    returns no rows.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces_df.select(F.col("length").cast("long"), F.struct("*").alias("piece"))
    )
    histogram = np.zeros(window + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    for length, count in materialized_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[length] = count

    # The plan grows with the window and not with the corpus, so it can always be broadcast.
    slots_df = create_local_dataframe(
        pieces_df.sparkSession, _slots(plan_sequences(histogram, depth)), _SLOTS_SCHEMA
    )
    joined_df = _rank_within_length(materialized_df).join(
        F.broadcast(slots_df), "length"
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return one row per sequence with its ``ids``, piece ``offsets`` and ``n_tokens``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    part = F.struct("offset", F.col("ids").cast("string").alias("ids"))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()).cast("string"),
        pad_length.cast("int"),
    )
    ids = F.concat(F.array_join("parts.ids", ""), padding).cast("binary").alias("ids")
    return sequences_df.select(
        "sequence_id", "n_tokens", F.col("parts.offset").alias("offsets"), ids
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether per-word encoding matches full-text encoding, so word ids can be cached."""
    probe = " One two\tthree's,\n\n4 5\r\n- -\x0b\x0csix  "
    encoded_words = _encode_texts(tokenizer, pa.array(probe.split())).to_pylist()
    return [b"".join(encoded_words)] == _encode_texts(
        tokenizer, pa.array([probe])
    ).to_pylist()


def _encode_texts(tokenizer: Tokenizer, column: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in column.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words in batches to halve the runtime, then split the ids by word using offsets."""
    packed_batches = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            " ".join(batch.to_numpy(False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = sizes_to_offsets(pc.utf8_length(batch).to_numpy() + 1)
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        packed_batches.append(
            to_binary_array(ids, token_starts.searchsorted(word_starts))
        )
    return pa.concat_arrays(packed_batches)


def _rank_within_length(pieces_df: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length, salting the partition key to avoid skew."""
    n_buckets = int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces_df.withColumn(
        "lane", F.expr(f"pmod(hash(piece.doc_id, piece.start), {n_buckets})")
    )
    bucket_sizes_df = salted_df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = bucket_sizes_df.select(
        "length", "lane", bucket_offset.alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn("rank", rank)


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target sequence position for each length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.repeats
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.repeats
