"""Heuristic quality filters, run as a short-circuit cascade using only DataFrame functions.

The rules follow Rae et al. (2021), excluding the English-specific ones. Each rule is profiled on
a sample, and those with the most rejections per second run first. The order affects only the
cost, never whether a document is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    WHITE_SPACE,
    WORD_PATTERN,
    index_range,
    eval_once,
    materialize,
    text_or_empty,
)

_WINDOW_WORDS = 3
# Runtimes below this on the whole sample are too short to compare reliably.
_LEAST_SECONDS = 0.005


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime and rejection rate on the sample."""

    name: str
    seconds: float
    rejected_share: float

    @property
    def rejection_per_cost(self) -> float:
        """Rejection rate divided by runtime, used to order the cascade (highest first)."""
        return self.rejected_share / max(self.seconds, _LEAST_SECONDS)


def measure(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, replacing existing columns with the same names.

    Words are separated by ASCII whitespace; a null text has none.

    - ``n_words`` and ``word_chars``: number of words and of code points in those words
    - ``n_symbols``: number of characters from the set ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once
    """
    text = text_or_empty()
    metrics = {
        "n_words": F.size(_words()),
        "word_chars": F.length(F.array_join(_words(), "")),
        "n_symbols": _count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": eval_once(
            _non_blank_lines(text),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": eval_once(
            eval_once(_words(), _word_ngrams), _count_words_in_repeated_ngrams
        ),
    }
    return docs.withColumns(
        {name: value.cast("long") for name, value in metrics.items()}
    )


def base_rules() -> dict[str, Column]:
    """Return the minimum quality rules. Each evaluates to true for documents it rejects."""
    return {
        "too_short": F.col("n_words") < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    }


def default_rules() -> dict[str, Column]:
    """Return the base rules plus filters for lists, symbols, uppercase text and other non-prose."""
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_lines = F.size(_non_blank_lines(text_or_empty()))
    return base_rules() | {
        "odd_word_length": (word_chars < 2 * n_words) | (word_chars > 12 * n_words),
        "symbols": F.col("n_symbols") > 0.1 * n_words,
        "repeated_lines": F.col("n_dup_lines") > 0.5 * n_lines,
        "shouting": _count_matches(r"\p{Lu}") > 0.5 * word_chars,
        "few_letters": _count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)") > 0.2 * n_words,
        "bullet_lines": _count_matches(r"(?md)^[ \t]*+[-*•‣◦▪]") > 0.9 * n_lines,
        "trailing_ellipses": _count_matches(r"(?m)(?:\.\.\.|…)[ \t]*+$")
        > 0.3 * n_lines,
    }


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 500
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents; return the profiles in cascade order.

    A rule's cost includes computing the metrics it needs, but excludes scanning the sample.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample_df = measure(materialize(docs.sample(fraction, seed=0).repartition(1)))

    def time_rule(predicate: Column) -> tuple[float, float]:
        start_time = time.perf_counter()
        rejection_rate = sample_df.agg(
            F.avg(F.when(predicate, 1.0).otherwise(0.0))
        ).first()[0]
        return time.perf_counter() - start_time, rejection_rate or 0.0

    scan_seconds = min(
        time_rule(F.octet_length(text_or_empty()) == 0)[0] for _ in range(2)
    )
    results = {name: time_rule(predicate) for name, predicate in rules.items()}
    profiles = [
        RuleProfile(name, max(seconds - scan_seconds, 0.0), rejection_rate)
        for name, (seconds, rejection_rate) in results.items()
    ]
    return sorted(
        profiles, key=lambda profile: (-profile.rejection_per_cost, profile.seconds)
    )


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_rows: int = 500
) -> DataFrame:
    """Add the metrics from :func:`measure`, ``rejected_by`` and ``kept`` to every row.

    ``rejected_by`` is the first rule in the cascade that rejects the document; later rules are
    skipped. If several rules would reject it, the name may differ between runs. Null and empty
    texts count as too short. Each row is evaluated independently and in full, regardless of id or
    length. Empty input returns no rows. Existing columns with the same names are replaced.
    """
    rules = default_rules() if rules is None else rules
    rule_order = [profile.name for profile in profile_rules(docs, rules, sample_rows)]
    cascade = F.coalesce(
        *[F.when(rules[name], name) for name in rule_order], F.lit(None).cast("string")
    )
    evaluated_df = measure(docs).withColumn("rejected_by", cascade)
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def _words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _count_matches(pattern: str) -> Column:
    return F.regexp_count(text_or_empty(), F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )


def _word_ngrams(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(_WINDOW_WORDS)]
        )

    return F.transform(index_range(F.size(words) - (_WINDOW_WORDS - 1)), build_ngram)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_covered_positions(i: Column) -> Column:
            starts = sorted_ngrams[i]["start"], sorted_ngrams[i + 1]["start"]
            return F.array(
                *[start + offset for start in starts for offset in range(_WINDOW_WORDS)]
            )

        indices = index_range(F.size(sorted_ngrams) - 1)
        duplicate_indices = F.filter(
            indices,
            lambda i: sorted_ngrams[i]["words"] == sorted_ngrams[i + 1]["words"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_covered_positions))
            )
        )

    indexed_ngrams = F.transform(
        windows, lambda text, i: F.struct(text.alias("words"), i.alias("start"))
    )
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        eval_once(F.sort_array(indexed_ngrams), count_covered_words)
    )
