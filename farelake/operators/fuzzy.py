"""Fuzzy string matching by edit distance, without a cross join."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def near_matches(texts: DataFrame, words: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct ``text`` and ``word`` pairs with an edit ``distance`` <= ``max_distance``.

    Each word is split into ``max_distance + 1`` segments, so any matching text contains at least
    one of them unchanged, near its original position (Li et al., "Pass-Join", 2011). Joining on
    segments therefore finds every match, and distances are computed only for those candidates.
    """
    num_segments = max_distance + 1
    segment = F.col("segment")
    index = (
        words.select("word", F.length("word").alias("length"))
        .withColumn("segment", F.explode(F.lit(list(range(num_segments)))))
        .withColumn(
            "piece", _extract_segment(F.col("word"), segment, num_segments, F.lit(0))
        )
    )

    length_diff = F.col("way")[0]
    shift = F.col("way")[2]
    probes = (
        texts.select("text", F.explode(_segment_alignments(max_distance)).alias("way"))
        .withColumns(
            {"length": F.length("text") - length_diff, "segment": F.col("way")[1]}
        )
        .withColumn(
            "piece", _extract_segment(F.col("text"), segment, num_segments, shift)
        )
    )

    candidates = probes.join(index, ["length", "segment", "piece"])
    scored = candidates.select(
        "text", "word", F.levenshtein("text", "word").alias("distance")
    )
    return scored.filter(F.col("distance") <= max_distance).distinct()


def _segment_alignments(max_distance: int) -> Column:
    """Return the alignments to probe, as (length difference, segment index, shift) arrays.

    In any match, some unchanged segment has at most as many edits before it as there are segments
    before it, and likewise after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        f"array({length_diff}, {segment}, {shift})"
        for length_diff, segment, shift in product(
            offsets, range(max_distance + 1), offsets
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    return F.expr(f"array({', '.join(alignments)})")


def _extract_segment(
    text: Column, segment: Column, num_segments: int, shift: Column
) -> Column:
    start = (F.col("length") * segment / num_segments).cast("int")
    end = (F.col("length") * (segment + 1) / num_segments).cast("int")
    return text.substr(start + shift + 1, end - start)
