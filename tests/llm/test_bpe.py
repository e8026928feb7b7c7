"""Tests for BPE encoding parity with tiktoken and encode/decode round trips."""

from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import bpe
from farelake.llm.merge_replay import encode_words, build_merge_table, tokens_by_id
from farelake.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def encode_with_tiktoken(ranks, texts, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(documents):
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    unicode_text = " ".join(
        f"a{chr(code_point)}{chr(code_point)}1" for code_point in range(0x800)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "We'll   see,\n\n  they've 1,234!  "),
        (2, unicode_text),
    ]
    expected = [
        (doc_id, len(ids) // 4, ids, (text or "").encode())
        for (doc_id, text), ids in zip(
            rows, encode_with_tiktoken(ranks, [text for _, text in rows])
        )
    ]
    assert to_multiset(
        bpe.decode(bpe.encode(documents(rows), ranks), ranks)
    ) == to_multiset(expected)
    assert to_multiset(bpe.round_trip(documents(rows), ranks)) == to_multiset(expected)


def test_pretokenization_matches_tiktoken_across_code_points(documents):
    # These merges apply only where the character after the "a" or "1" is a letter or a digit.
    tokens = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        " ".join(f"a{char}1{char}" for char in chunk) for chunk in batched(chars, 4096)
    ]
    result_df = bpe.encode(documents(list(enumerate(texts))), ranks).select(
        "doc_id", "ids"
    )
    assert to_multiset(result_df) == to_multiset(
        enumerate(encode_with_tiktoken(ranks, texts))
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=6),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    encoded = encode_words(
        pa.array(words, pa.string()), tokens_by_id(ranks), build_merge_table(ranks)
    )
    assert encoded.to_pylist() == encode_with_tiktoken(ranks, words)


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+\s?|\s"])
def test_whitespace_splitting_matches_tiktoken(documents, pattern):
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE))
    ranks |= {
        token.encode(): 60_000 + n for n, token in enumerate(["  ", "a ", " \n", "\n "])
    }
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("aé \n\xa0", repeat=length)
    ]
    result_df = bpe.encode(documents(list(enumerate(texts))), ranks, pattern).select(
        "doc_id", "ids"
    )
    assert to_multiset(result_df) == to_multiset(
        enumerate(encode_with_tiktoken(ranks, texts, pattern))
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(documents):
    assert bpe.decode(bpe.encode(documents([]), BYTE_RANKS), BYTE_RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents([]), {b"a": 0})
