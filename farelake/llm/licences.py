"""Detect licence notices with a positional inverted index, using only DataFrame functions.

The first pass computes the document frequency of each template word. The rarest words of every
template become its anchors, and the index maps each anchor to the templates and offsets where it
occurs. The second pass looks up the anchors in each document. Where two of them agree on a
template and its start position, the key phrases are verified around that position.
The index size depends only on the templates, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import ascii_lower, index_range, eval_once, texts
from farelake.llm.licence_texts import TEMPLATES, LicenceTemplate

# Applied after lowercasing: matches digits, a-z and all non-ASCII characters.
_WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
_ANCHORS_PER_TEMPLATE = 4
# Tolerance for inserted or deleted words, such as a product name, in a notice with key phrases.
_SLACK_WORDS = 8

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<label: string, is_base: boolean, length: int, slack: int,
    phrases: array<string>, pairs: array<struct<words: string, weight: double>>>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Scan the full text of each document and return ``doc_id``, ``n_words`` and ``matches``.

    A match contains the template's ``label`` and ``is_base``, its estimated ``start`` as a
    zero-based word offset, and a ``score``: the IDF-weighted fraction of the template's bigrams
    found there. Every key phrase contains two anchors, so no occurrence of a key phrase is missed,
    regardless of word frequencies.

    Case and ASCII punctuation are ignored. Null and empty texts have no words and no matches. Rows
    are scanned independently, regardless of id; other columns are ignored. Empty input returns no
    rows.
    """
    words_df = texts(docs).select(
        "doc_id",
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    idf = _compute_idf(
        words_df, {word for template in templates for word in _words(template.text)}
    )
    postings = _build_inverted_index(templates, idf)
    template_records = _nested_literal(
        [_template_to_record(template, idf) for template in templates], _TEMPLATES_TYPE
    )

    def find_matches(words: Column) -> Column:
        def score_candidate(candidate: Column) -> Column:
            template_id = F.pmod(candidate, F.lit(len(templates)))
            start = ((candidate - template_id) / len(templates)).cast("int")
            return eval_once(
                template_records[template_id],
                lambda template: _score_template_match(words, template, start),
            )

        candidates = _find_candidate_positions(words, postings, len(templates))
        return F.filter(
            F.transform(candidates, score_candidate),
            lambda match: match["score"] >= min_score,
        )

    n_words = F.size("words").cast("long").alias("n_words")
    return words_df.select(
        "doc_id", n_words, eval_once(F.col("words"), find_matches).alias("matches")
    )


def summarize_matches(scanned_df: DataFrame) -> DataFrame:
    """Summarize each document's matches: base match count and positions, plus sorted labels.

    ``score`` is the highest match score, or 0 if there are no matches.
    """

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    all_matches = F.col("matches")
    base_matches = F.filter(all_matches, lambda match: match["is_base"])
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(words_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute smoothed IDF. An empty string is appended to each row to count the documents."""
    present_words = F.array_intersect(
        "words", _nested_literal(sorted(vocabulary), "array<string>")
    )
    exploded_df = words_df.select(
        F.explode_outer(F.array_append(present_words, "")).alias("word")
    )
    doc_freqs = dict(exploded_df.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        offsets_by_idf = sorted(
            range(len(words)), key=lambda offset: -idf[words[offset]]
        )
        anchors = set(offsets_by_idf[:_ANCHORS_PER_TEMPLATE])
        for phrase in template.mandatory:
            phrase_offsets = _find_phrase_offsets(_words(phrase), words)
            anchors.update(
                [offset for offset in offsets_by_idf if offset in phrase_offsets][:2]
            )
        for offset in sorted(anchors):
            index[words[offset]].append({"template": template_id, "offset": offset})
    return index


def _find_phrase_offsets(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words)):
        if len(phrase) >= 2 and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"a key phrase is two or more successive words of its template, not {phrase}"
    )


def _template_to_record(
    template: LicenceTemplate, idf: Mapping[str, float]
) -> dict[str, Any]:
    words = _words(template.text)
    bigrams = [
        (f" {left} {right} ", idf[left] + idf[right])
        for left, right in zip(words, words[1:])
    ]
    total_weight = sum(weight for _, weight in bigrams)
    return {
        "label": template.label,
        "is_base": template.is_base,
        "length": len(words),
        "slack": _SLACK_WORDS if template.key_phrases else 0,
        "phrases": [f" {' '.join(_words(phrase))} " for phrase in template.mandatory],
        "pairs": [
            {"words": bigram, "weight": weight / total_weight}
            for bigram, weight in bigrams
        ],
    }


def _find_candidate_positions(
    words: Column, postings: Mapping[str, list], n_templates: int
) -> Column:
    """Return candidates with at least two anchor votes, as ``start * n_templates + template``."""
    index = _nested_literal(postings, _POSTINGS_TYPE)

    def get_votes(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: (position - posting["offset"]).cast("long") * n_templates
            + posting["template"],
        )

    def find_repeated_votes(sorted_votes: Column) -> Column:
        return F.array_distinct(
            F.filter(sorted_votes, lambda vote, i: vote == F.get(sorted_votes, i + 1))
        )

    anchor_positions = F.filter(
        index_range(F.size(words)), lambda i: words[i].isin(*postings)
    )
    return eval_once(
        F.sort_array(F.flatten(F.transform(anchor_positions, get_votes))),
        find_repeated_votes,
    )


def _score_template_match(words: Column, template: Column, start: Column) -> Column:
    """Match the template around ``start``. The score is null if a key phrase is missing."""
    passage_start = F.greatest(start - template["slack"], F.lit(0))
    passage_end = start + template["length"] + template["slack"]
    passage = F.concat_ws(
        " ",
        F.lit(""),
        F.slice(words, passage_start + 1, passage_end - passage_start),
        F.lit(""),
    )

    def score_passage(text: Column) -> Column:
        matched_bigrams = F.filter(
            template["pairs"], lambda bigram: text.contains(bigram["words"])
        )
        score = F.aggregate(
            matched_bigrams, F.lit(0.0), lambda acc, bigram: acc + bigram["weight"]
        )
        has_phrases = F.forall(
            template["phrases"], lambda phrase: text.contains(phrase)
        )
        return F.when(has_phrases, F.round(score, 6))

    return F.struct(
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        start.alias("start"),
        eval_once(passage, score_passage).alias("score"),
    )


def _nested_literal(value: Any, ddl: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
