"""Remove boilerplate lines shared by many documents, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    index_range,
    skew_aware_join,
    eval_once,
    restore_passthrough_columns,
    pack_passthrough_columns,
    materialize,
)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines from ``text`` whose key occurs in at least ``min_documents`` documents.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than ``min_length`` code points are always kept. Only
    128-bit hashes of the keys are counted and joined, and each text is shuffled once, to join it
    with the line positions to drop.

    Every row is returned, with the remaining lines as ``text``, the original line count as
    ``n_lines``, and ``n_dropped``. Existing columns with these names are replaced; all others are
    preserved. A null or empty text counts as one empty line. Rows with the same id and text count
    as one document; null is treated like any other id. Empty input returns no rows.
    """
    packed_df = pack_passthrough_columns(docs)
    lines_df = materialize(_hash_lines(packed_df, min_length))
    counts_df = lines_df.groupBy("line_hash").agg(
        F.count_distinct("row_key").alias("n_documents"), F.count("*").alias("n_rows")
    )
    common_lines_df = materialize(
        counts_df.filter(F.col("n_documents") >= min_documents)
    )
    dropped_by_row = skew_aware_join(lines_df, common_lines_df, "line_hash").groupBy(
        "row_key"
    )
    dropped_by_row = dropped_by_row.agg(F.collect_set("position").alias("dropped"))

    dropped_positions = F.coalesce("dropped", F.array().cast("array<int>"))
    return restore_passthrough_columns(
        packed_df.join(dropped_by_row, "row_key", "left"),
        docs.columns,
        text=eval_once(
            _split_lines(),
            lambda all_lines: _remove_lines_at(all_lines, dropped_positions),
        ),
        n_lines=F.size(_split_lines()).cast("long"),
        n_dropped=F.size(dropped_positions).cast("long"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    lines_df = df.select(
        "row_key", F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    keyed_df = lines_df.filter(F.length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    line_hash = F.struct(
        F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    )
    return keyed_df.select("row_key", "position", line_hash.alias("line_hash"))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    retained_positions = F.array_except(index_range(F.size(lines)), positions)
    return F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
