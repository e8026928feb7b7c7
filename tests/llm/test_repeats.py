"""Test repeated-substring detection against a brute-force sliding-window count."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.batches import sizes_to_offsets
from farelake.llm.repeats import remove_repeats, find_repeat_groups
from farelake.llm.suffix_array import find_maximal_repeats
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_near_duplicate, prose


def brute_force(rows, min_length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + min_length]
        for _, data in encoded
        for i in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded:
        repeat_mask = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        retained = np.frombuffer(data, np.uint8)[~repeat_mask[:-1]].tobytes()
        yield doc_id, len(data), int(
            (repeat_mask[:-1] & ~repeat_mask[1:]).sum()
        ), retained


def run_repeat_removal(docs_df, **options):
    cleaned_df = remove_repeats(docs_df, **options)
    return to_multiset(
        cleaned_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )


def test_matches_brute_force(documents):
    passage = prose(1, 120)
    filler = "".join(filter(str.isascii, prose(2, 200)))
    texts = [
        *(
            f"{prose(10 + n, 50)} {make_near_duplicate(passage, n, n % 3)} {prose(20 + n, 30)}"
            for n in range(8)
        ),
        *(f"{n}{filler[:199]}{n}" for n in range(2)),
        *(f"{n}{filler[300:500]}{n}" for n in range(2)),
        f"{prose(3, 60)} | {prose(4, 40)} / {prose(3, 60)}",
        *(
            "xyz" * 67,
            "uvw" * 68,
            "b" * 200,
            "c" * 201,
            prose(5, 50) + "echo " * 60 + prose(6, 50),
        ),
        *(filler[600:750], filler[750:900], filler[600:900]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert run_repeat_removal(documents(rows)) == to_multiset(brute_force(rows, 200))


def test_matches_brute_force_with_skewed_anchors(documents, as_if_large):
    passage = prose(1, 12)
    rows = [
        (n, f"{prose(n % 50, 8)} {passage} {prose(100 + n % 70, 8)}") for n in range(90)
    ]
    rows += [(100 + n, "ab" * (10 + n) + prose(n, 3)) for n in range(9)]
    assert run_repeat_removal(documents(rows), min_length=24, crowded=1) == to_multiset(
        brute_force(rows, 24)
    )


def test_preserves_utf8_boundaries_and_extra_columns(documents):
    rows = [(1, "1é-the same middle-ñ1"), (2, "2ũ-the same middle-ò2")]
    result_df = remove_repeats(documents(rows), min_length=12).select(
        "doc_id", "text", "kept", "start"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "11", b"1\xc3\xb11", "extra"), (2, "22", b"2\xc5\xb22", "extra")]
    )


@pytest.mark.parametrize("crowded", [256, 1])
def test_groups_all_occurrences_of_a_passage(documents, crowded):
    long_text = prose(1, 400)
    short_text = prose(2, 60)
    rows = [
        (1, f"1{long_text}1"),
        (2, f"22{long_text}2{short_text}4"),
        (3, f"333{long_text}3"),
        (4, f"5{short_text}5"),
    ]
    groups: dict[int, set] = {}
    for row in find_repeat_groups(documents(rows), crowded=crowded).collect():
        groups.setdefault(row.repeat_id, set()).add(
            (row.doc_id, row.start, row.end - row.start)
        )
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    assert sorted(groups.values(), key=len) == [
        {(2, long_size + 3, short_size), (4, 1, short_size)},
        {(1, 1, long_size), (2, 2, long_size), (3, 3, long_size)},
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab", min_size=3, max_size=14), min_size=1, max_size=4))
def test_maximal_repeats_match_brute_force(texts):
    offsets = sizes_to_offsets(list(map(len, texts)))
    occurrences: dict[str, list] = {}
    for doc_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                context = text[:start][-1:] or doc_idx, text[end : end + 1] or doc_idx
                occurrences.setdefault(text[start:end], []).append(
                    (offsets[doc_idx] + start, *context)
                )
    expected = {
        (len(substring), frozenset(pos for pos, _, _ in matches))
        for substring, matches in occurrences.items()
        if len({left for _, left, _ in matches}) > 1
        and len({right for _, _, right in matches}) > 1
    }
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    repeats = find_maximal_repeats(data, offsets, np.ones(len(texts), int), 3)
    intervals = zip(repeats.firsts, repeats.counts, repeats.lengths)
    assert {
        (length, frozenset(repeats.suffixes[i : i + n])) for i, n, length in intervals
    } == expected


def test_handles_empty_input(documents):
    assert remove_repeats(documents([])).collect() == []
