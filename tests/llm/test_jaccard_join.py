"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pytest

from farelake.llm import jaccard_join
from farelake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    connected_components,
    make_near_duplicate,
    lower,
    prose,
    words,
)


def build_similarity_graph(rows, shingle_size, threshold_pct):
    tokenized = [words(lower(text)) for _, text in rows]
    offsets = [
        range(max(len(tokens) - shingle_size + 1, bool(tokens))) for tokens in tokenized
    ]
    shingle_sets = [
        {tuple(tokens[i : i + shingle_size]) for i in starts}
        for tokens, starts in zip(tokenized, offsets)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return shingle_sets, edges


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets, edges = build_similarity_graph(rows, shingle_size, threshold_pct)
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, connected_components(len(rows), edges)
    ):
        yield doc_id, len(shingles), min(rows[member][0] for member in component)


def corpus():
    texts = [
        make_near_duplicate(prose(n % 5, 40 + 70 * (n % 5)), n, n % 8)
        for n in range(160)
    ]
    texts += [make_near_duplicate(prose(7, 70), n, 1) for n in range(120)]
    vocabulary = [f"w{n}" for n in range(400)]
    texts += [" ".join(vocabulary[3 * n : 3 * n + 100]) for n in range(30)]
    texts += [" ".join(vocabulary[300 : 300 + n]) for n in (11, 12, 19, 22)]
    texts += ["Two Words", "two\twords", "two words two", "É", "é"]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_matches_brute_force(documents):
    result_df = find_near_duplicate_groups(documents(corpus()), words=3, threshold=0.9)
    assert to_multiset(result_df) == to_multiset(brute_force(corpus(), 3, 90))


def test_returns_each_pair_once_with_its_similarity(documents):
    shingle_sets, edges = build_similarity_graph(corpus(), 5, 80)
    ids = [doc_id for doc_id, _ in corpus()]
    canonical_ids = [
        ids[shingle_sets.index(shingles)] if shingles else doc_id
        for doc_id, shingles in zip(ids, shingle_sets)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected_pairs = {
        (
            *sorted([canonical_ids[a], canonical_ids[b]]),
            overlap,
            overlap / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if shingle_sets[a] != shingle_sets[b]
        and (overlap := len(shingle_sets[a] & shingle_sets[b]))
    }
    result = find_similar_pairs(documents(corpus()))
    assert len(expected_pairs) > 1000 and to_multiset(result.pairs) == to_multiset(
        expected_pairs
    )
    assert to_multiset(result.members) == to_multiset(
        (ids[n], canonical_ids[n], degrees[n]) for n in range(len(ids))
    )


def test_keeps_one_row_per_group_regardless_of_partitioning(
    documents, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_POSTINGS", 4)
    monkeypatch.setattr(jaccard_join, "_TILE_TOKENS", 6000)
    docs_df = documents(corpus())
    result_df = drop_near_duplicates(docs_df, counter_bits=6)
    expected = {
        (doc_id, text or "")
        for (doc_id, text), (_, _, min_doc_id) in zip(
            corpus(), brute_force(corpus(), 5, 80)
        )
        if doc_id == min_doc_id
    }
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents([]), threshold=0)
