"""Test that sequence packing is lossless and that packing plans are efficient."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm import packing
from farelake.llm.packing_plan import plan_sequences, solve_repeats
from farelake.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_contain_each_token_exactly_once(documents, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    seq_len = 256
    rows = [*((n, prose(n % 90, n % 90)) for n in range(200)), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = range(0, len(ids), seq_len)
        expected += [
            (doc_id, pos, len(ids), ids[pos : pos + seq_len].tobytes())
            for pos in starts
        ]

    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(rows), tokenizer, 2, seq_len), seq_len
    ).cache()
    assert to_multiset(
        packed_df.select("doc_id", "start", "doc_tokens", "ids")
    ) == to_multiset(expected)
    sequence_bytes = defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequence_bytes[piece.sequence_id])
        assert 4 * piece.length == len(piece.ids)
        sequence_bytes[piece.sequence_id] += piece.ids
    assert sum(map(len, sequence_bytes.values())) > 0.99 * 4 * seq_len * len(
        sequence_bytes
    )
    for sequence in packing.assemble_sequences(packed_df, 0xFF80, seq_len).collect():
        pad_len = (
            0 if sequence.n_tokens.bit_count() == 1 else seq_len - sequence.n_tokens
        )
        assert pad_len >= 0
        assert (
            sequence.ids
            == sequence_bytes[sequence.sequence_id] + b"\x80\xff\0\0" * pad_len
        )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
def test_plan_covers_length_histogram_exactly(counts):
    remaining = np.array([0, *counts])
    for pattern in plan_sequences(remaining.copy()):
        assert pattern.repeats > 0 and sum(pattern.pieces.elements()) <= len(counts)
        for length, count in pattern.pieces.items():
            remaining[length] -= count * pattern.repeats
    assert not remaining.any()


def test_least_squares_finds_packing_missed_by_longest_first():
    histogram = np.bincount([5, 5, 4, 4, 3, 3], minlength=13) * 1000
    assert sum(pattern.repeats for pattern in plan_sequences(histogram)) == 2000


def test_solve_repeats_returns_non_negative_least_squares_solution():
    combinations = np.array([[3, 0, 0], [2, 1, 0], [1, 1, 1]])
    assert solve_repeats(combinations, np.array([0, 2, 10, 4])) == pytest.approx(
        [4, 6, 0]
    )


def test_handles_empty_input_and_rejects_oversized_pieces(documents, table):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(documents([]), tokenizer, 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(
            table([(1, 9)], "doc_id long, n long").withColumn("length", F.col("n")), 8
        )
