"""Test the quality metrics against a pure Python reference, and test the rule cascade."""

from collections import Counter

from pyspark.sql import functions as F

from farelake.llm import quality
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, prose, words


def counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_python_reference(documents):
    texts = ["a b c x a b c", "a a a a", "a a a", "a b\n \n \na b\na b \n<é>"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    stale_df = documents(rows).withColumn("n_words", F.lit("stale"))
    result_df = quality.measure(stale_df).select("doc_id", *metric_columns)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *counts(text)) for doc_id, text in rows
    )


def test_rules_reject_low_quality_text_and_keep_prose(documents):
    # The low-quality samples are synthetic, built by corrupting generated prose.
    tokens = prose(1, 120).split()
    texts = {
        "null": None,
        "49 words": " ".join(tokens[:49]),
        "repeated": " ".join(tokens[:40] * 3),
        "glued": " ".join(word * 6 for word in tokens),
        "symbols": "# ".join(tokens),
        "same lines": "ok\n" * 9 + " ".join(tokens),
        "shouting": " ".join(tokens).upper(),
        "numbers": " ".join(f"{word} {i}" for i, word in enumerate(tokens)),
        "bullets": "\n".join(f"-{word}" for word in tokens),
        "ellipses": "...\n".join(tokens),
        "50 words": " ".join(tokens[:50]),
        "half repeated": " ".join(tokens[:90] + tokens[:30]),
    }
    result_df = quality.apply_quality_rules(documents(list(enumerate(texts.values()))))
    passing_cases = {
        list(texts)[row.doc_id] for row in result_df.filter("kept").collect()
    }
    assert passing_cases == {"50 words", "half repeated"}


def test_cascade_is_ordered_by_rejection_rate_per_cost(documents):
    steps = F.sequence(F.lit(1), F.length("text") * 2000)
    expensive_expr = F.aggregate(steps, F.lit(0), lambda acc, x: (acc + x) % 7)
    rules = {
        "never": F.col("doc_id") < 0,
        "costly": expensive_expr >= 0,
        "cheap": F.col("doc_id") >= 2,
    }
    docs_df = documents([(doc_id, prose(doc_id, 60)) for doc_id in range(20)])
    profiles = quality.profile_rules(docs_df, rules)
    rule_order = [(profile.name, profile.rejected_share) for profile in profiles]
    assert rule_order == [("cheap", 0.9), ("costly", 1), ("never", 0)]


def test_cascade_short_circuits_after_first_rejection(documents, monkeypatch):
    rules = {"first": F.col("doc_id") > 0, "second": F.raise_error("text").isNull()}
    profiles = [quality.RuleProfile(name, 0, 0) for name in rules]
    monkeypatch.setattr(quality, "profile_rules", lambda *_: profiles)
    assert (
        quality.apply_quality_rules(documents([(1, "a")]), rules).first().rejected_by
        == "first"
    )


def test_handles_empty_input(documents):
    assert (
        quality.apply_quality_rules(documents([]), quality.base_rules()).collect() == []
    )
