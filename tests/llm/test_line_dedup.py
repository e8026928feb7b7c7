"""Test line deduplication against a pure Python reference implementation."""

from collections import Counter

from farelake.llm.line_dedup import drop_common_lines
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, lower, prose


def brute_force(rows, min_documents):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_freq = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(
            retained
        ), "extra"


def test_matches_brute_force_at_min_documents_threshold(documents):
    variants = ["Sign Up É", " sign up É\r", "\tSIGN UP É\x0c"]
    rows = [
        (n, f"{line}\n\n{prose(n, 9)}\nsign up é{n // 2}\n{line}\n")
        for n, line in enumerate(variants)
    ]
    rows += [
        (5, "twice\ntwice\ntwice"),
        (6, "twice"),
        (6, "twice"),
        (None, "sign up É"),
        *EDGE_CASE_ROWS,
    ]
    actual = drop_common_lines(documents(rows), min_documents=3)
    assert actual.columns == [*documents(rows).columns, "n_lines", "n_dropped"]
    actual = to_multiset(
        actual.select("doc_id", "text", "n_lines", "n_dropped", "dropped")
    )
    assert actual == to_multiset(brute_force(rows, 3))
    assert (None, "", 1, 1, "extra") in actual and (6, "twice", 1, 0, "extra") in actual


def test_drops_lines_at_and_far_above_threshold(documents):
    rows = [(n, "menu\n" * 300 + f"pair {n // 2}\nown {n}") for n in range(200)]
    result_df = drop_common_lines(documents(rows), min_documents=2).select(
        "doc_id", "text"
    )
    assert to_multiset(result_df) == to_multiset((n, f"own {n}") for n in range(200))


def test_handles_empty_input(documents):
    assert drop_common_lines(documents([])).collect() == []
