"""Test the licence scan against a brute-force search and hand-written notices."""

import re

import pytest

from farelake.llm.licence_texts import LicenceTemplate
from farelake.llm.licences import scan_licences, summarize_matches
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, lower, prose

LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(doc_id, text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (pos, label)
        for pos in range(len(tokens))
        for phrase, label in LICENCE_PHRASES.items()
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first, last, labels


def test_base_phrase_positions_match_brute_force(documents):
    texts = [
        "CC BY-NC",
        "cc cc by nc by nc, CC_BY\nNC",
        "mit license under the",
        "by nc",
        "éunder the MIT license; under the MIT licensed; under the GPL license; cc by",
        f"{prose(1, 3000)} Under the MIT License. {prose(2, 20)} Apache License, Version 2.0",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = summarize_matches(scan_licences(documents(rows))).drop(
        "labels", "score"
    )
    assert to_multiset(result_df) == to_multiset(brute_force(*row) for row in rows)


def test_notice_matching_allows_variation_but_requires_key_phrases(documents):
    mit_prefix = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Acme "
        "Widget software and associated documentation files (the Software), to deal in the "
        "Software "
    )
    texts = [
        mit_prefix + "without restriction",
        mit_prefix + "only on Sundays",
        "Permission is hereby granted, free of charge, to park here without restriction",
        "Licensed under the GNU General Public License, version 3. All rights reserved.",
        prose(1, 200),
    ]
    scanned_df = scan_licences(documents(list(enumerate(texts))))
    actual = sorted(summarize_matches(scanned_df).collect())
    assert [row.labels for row in actual] == [
        "mit",
        "",
        "",
        "all-rights-reserved,gpl-3",
        "",
    ]
    assert 0.8 < actual[0].score < 1 and [row.score for row in actual[1:]] == [
        0,
        0,
        1,
        0,
    ]


def test_handles_empty_input_and_rejects_invalid_template(documents):
    assert scan_licences(documents([])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            documents([]), [LicenceTemplate("own", "free for all", ("all free",))]
        )
