"""Byte-level BPE encoding and decoding. Encoding replays the merges over a corpus.

Merges are applied in bulk rather than word by word. Each task concatenates the distinct words in
its partition, indexes the positions of each token pair, and applies the merges in rank order. A
merge visits only its indexed positions and re-indexes only their two neighbours. Words repeat often
enough that replaying the merges in every task is cheap, which avoids shuffling the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from farelake.llm.batches import (
    TOKEN_DTYPE,
    Batches,
    WordEncoder,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    chunk_batches,
    whole_texts,
)
from farelake.llm.frames import texts
from farelake.llm.merge_replay import encode_words, build_merge_table, tokens_by_id

# Matches contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a Base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``n_tokens`` and little-endian uint32 ``ids``.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null and empty texts
    produce no ids. Rows are encoded independently, regardless of ``doc_id``, and other columns are
    ignored. Empty input returns no rows.
    """
    return texts(docs).mapInArrow(
        _make_encoder(docs.sparkSession, ranks, pattern), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    decode_udf = F.arrow_udf(_make_decoder(encoded_df.sparkSession, ranks), "binary")
    return encoded_df.withColumn("decoded", decode_udf(F.coalesce("ids", F.lit(b""))))


def round_trip(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encode_partition = _make_encoder(docs.sparkSession, ranks, pattern)
    decode_ids = _make_decoder(docs.sparkSession, ranks)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in encode_partition(batches):
            yield batch.append_column("decoded", decode_ids(batch["ids"]))

    return texts(docs).mapInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _make_encoder(
    spark: SparkSession, ranks: Ranks, pattern: str
) -> Callable[[Batches], Batches]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary has a token for each of the 256 bytes"
        )
    tables = spark.sparkContext.broadcast(
        (tokens_by_id(ranks), build_merge_table(ranks))
    )

    def encode_partition(batches: Batches) -> Batches:
        compiled = regex.compile(pattern)
        word_encoder = WordEncoder(lambda words: encode_words(words, *tables.value))

        def encode_phrases(phrases: pa.Array) -> pa.Array:
            words = _matches(compiled, phrases.to_numpy(zero_copy_only=False))
            flat_words = pa.array(list(chain.from_iterable(words)), pa.string())
            return to_binary_array(
                *word_encoder.encode(
                    flat_words, sizes_to_offsets(list(map(len, words)))
                )
            )

        phrase_encoder = WordEncoder(encode_phrases)
        split_texts = _split_phrases if pattern == SPLIT_PATTERN else whole_texts
        for chunk in chunk_batches(batches, "text", WordEncoder.SLAB_BYTES):
            ids, offsets = phrase_encoder.encode(*split_texts(chunk["text"]))
            columns = [chunk["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    return encode_partition


def _make_decoder(spark: SparkSession, ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    vocabulary = spark.sparkContext.broadcast(tokens_by_id(ranks))

    def decode_chunk(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        tokens = vocabulary.value.take(data.view(TOKEN_DTYPE))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        text_bytes, token_offsets = flatten_bytes(tokens)
        return to_binary_array(
            text_bytes, token_offsets[offsets // TOKEN_DTYPE.itemsize]
        )

    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch([ids], ["ids"])], "ids")
        return pa.concat_arrays([decode_chunk(chunk["ids"]) for chunk in chunks])

    return decode_ids


def _matches(pattern: regex.Pattern, phrases: Sequence[str]) -> list[list[str]]:
    """Return the matches in each phrase, following the tokenizer libraries' Unicode version.

    The ``regex`` module may use a newer Unicode version. Letters and digits that only it recognizes
    are masked with a symbol before matching, or token ids would differ between training and serving.
    """
    chars = "".join(set("".join(phrases)))
    masked_chars = normalizers.Replace(
        Regex(r"\p{Cn}"), "\N{REPLACEMENT CHARACTER}"
    ).normalize_str(chars)
    if masked_chars == chars:
        return list(map(pattern.findall, phrases))
    masks = str.maketrans(chars, masked_chars)
    return [
        [
            phrase[match.start() : match.end()]
            for match in pattern.finditer(phrase.translate(masks))
        ]
        for phrase in phrases
    ]


def _split_phrases(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character.

    Returns the flattened phrases and per-text offsets. No match of ``SPLIT_PATTERN`` spans such a
    boundary, so the pattern only needs to run on distinct phrases.
    """
    data, offsets = flatten_bytes(column)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    has_visible_neighbour = is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & has_visible_neighbour
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), boundaries.searchsorted(
        offsets
    )
