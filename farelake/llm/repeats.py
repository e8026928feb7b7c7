"""Find and remove long repeated substrings with a distributed suffix array.

Sorting all suffixes of a corpus in one task is infeasible, and unnecessary: two suffixes can only
share a long repeat if their first ``min_length`` bytes (their window) are equal.

1. Each window has an anchor (minimizer), a shorter substring selected by content alone. Texts are
   split into excerpts whose windows share one anchor.
2. Anchors are counted by hash. Excerpts with a unique anchor cannot repeat and are filtered out.
3. Excerpts are deduplicated and partitioned by anchor. Tasks build enhanced suffix arrays of their
   excerpts and scan the LCP interval tree for maximal repeats, comparing the actual bytes.
4. The excerpts of a hot anchor are searched recursively with a longer anchor. At the last level
   the anchor is the whole window, so no group stays large, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import (
    Batches,
    flatten_bytes,
    run_starts,
    chunk_bounds,
    chunk_batches,
)
from farelake.llm.frames import (
    index_range,
    skew_aware_join,
    eval_once,
    restore_passthrough_columns,
    pack_passthrough_columns,
    materialize,
)
from farelake.llm.suffix_array import Repeats, split_into_excerpts, find_maximal_repeats
from farelake.operators.skew import salted_join

_EXCERPT_CHUNK_BYTES = 2**20
_SCAN_BYTES = 2**17
_MATCHES_PER_BATCH = 2**16

# An extractor converts a task's repeats and their bytes into (starts, ends, piece ids) batches.
_Matches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
_MatchExtractor = Callable[[Repeats, np.ndarray], _Matches]


def remove_repeats(
    docs: DataFrame, min_length: int = 200, crowded: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Texts are UTF-8. All occurrences are removed, including overlapping ones and those within a
    single document. Matches never cross document boundaries. An anchor with more than ``crowded``
    distinct excerpts is split further to reduce skew, which does not affect the result.

    Every row is returned with its original size ``n_bytes``, the removed ``spans`` (start, end),
    the ``kept`` bytes, and those bytes as ``text``, minus any characters split by a span boundary.
    Existing columns with these names are replaced and all others pass through. Null text is treated
    as empty, duplicate rows count as repeats, null is a valid id, and empty input returns no rows.
    """
    packed_df = pack_passthrough_columns(docs)
    matches_df = _RepeatSearch(min_length, crowded, by_piece=False).run(packed_df)
    spans_df = _merge_overlaps(matches_df, ["owner"]).groupBy(
        F.col("owner").alias("row_key")
    )
    spans_df = spans_df.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    removed_spans = F.coalesce(
        "spans", F.array().cast(spans_df.schema["spans"].dataType)
    )
    segments = eval_once(
        F.col("text").cast("binary"),
        lambda data: _segments_outside_spans(data, removed_spans),
    )
    valid_segments = F.transform(segments, _trim_partial_utf8)
    return restore_passthrough_columns(
        packed_df.join(spans_df, "row_key", "left"),
        docs.columns,
        text=F.array_join(valid_segments, ""),
        n_bytes=F.octet_length("text").cast("long"),
        spans=removed_spans,
        kept=F.array_join(segments, "").cast("binary"),
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 200, crowded: int = 256
) -> DataFrame:
    """Return ``repeat_id``, ``doc_id``, ``start`` and ``end`` for each occurrence of each repeat.

    Tasks find a long repeat in pieces, which are merged when they occur in the same documents at
    the same relative offsets. A passage therefore forms one group, unless part of it also occurs
    elsewhere or it overlaps itself, in which case it forms several overlapping groups. Nulls and
    duplicate rows are handled as in :func:`remove_repeats`.
    """
    matches_df = materialize(
        _RepeatSearch(min_length, crowded, by_piece=True)
        .run(pack_passthrough_columns(docs))
        .distinct()
    )
    origins_df = matches_df.groupBy("piece").agg(
        F.min(F.struct("owner", "start"))["start"].alias("origin")
    )
    matches_df = salted_join(matches_df, origins_df, ["piece"]).withColumn(
        "shift", F.expr("start - origin")
    )
    layouts_df = matches_df.groupBy("piece").agg(
        F.bit_xor(F.xxhash64("owner", "shift")).alias("layout")
    )
    merged_df = _merge_overlaps(
        salted_join(matches_df, layouts_df, ["piece"]), ["layout", "owner", "shift"]
    )
    repeat_id = F.xxhash64("layout", F.col("start") - F.col("shift")).alias("repeat_id")
    return merged_df.select(repeat_id, "owner.doc_id", "start", "end")


@dataclass(frozen=True)
class _RepeatSearch:
    """Spark jobs for one repeat search. Merges overlapping matches unless ``by_piece`` is set."""

    window: int
    crowded: int
    by_piece: bool

    def run(self, packed_df: DataFrame) -> DataFrame:
        """Return ``owner`` (the source row key), ``start``, ``end`` and ``piece`` per match."""
        if self.window < 1:
            raise ValueError("a repeat is at least one byte long")
        anchor_lengths = sorted(
            {max(self.window // 3, 1), self.window - self.window // 12, self.window}
        )
        texts_df = packed_df.select(
            "row_key", F.col("text").cast("binary"), F.lit(1).cast("long")
        )
        texts_df = texts_df.toDF("owner", "bytes", "copies").filter(
            F.length("bytes") >= self.window
        )
        return self._find(texts_df, anchor_lengths)

    def _find(self, texts_df: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy("key", "digest", "bytes").agg(
                F.sum("copies").alias("copies")
            )

        excerpts_df = materialize(self._shared_excerpts(texts_df, anchor_lengths[0]))
        key_counts_df = excerpts_df.groupBy("key").agg(
            F.count_distinct("digest").alias("n_distinct"), F.count("*").alias("n_rows")
        )
        hot_keys_df = (
            materialize(key_counts_df.filter(F.col("n_distinct") > self.crowded))
            if anchor_lengths[1:]
            else None
        )
        if hot_keys_df is None or hot_keys_df.isEmpty():
            matches_df = self._scanned(deduplicate(excerpts_df))
        else:
            hot_excerpts_df = deduplicate(
                skew_aware_join(excerpts_df, hot_keys_df, "key")
            ).drop("key")
            hot_matches_df = self._find(
                materialize(hot_excerpts_df.withColumnRenamed("digest", "owner")),
                anchor_lengths[1:],
            )
            if not self.by_piece:
                hot_matches_df = _merge_overlaps(hot_matches_df, ["owner", "piece"])
            cold_matches_df = self._scanned(
                deduplicate(
                    skew_aware_join(excerpts_df, hot_keys_df, "key", "left_anti")
                )
            )
            matches_df = cold_matches_df.unionByName(
                hot_matches_df.withColumnRenamed("owner", "digest")
            )
        joined_df = salted_join(
            excerpts_df.select("digest", "owner", "offset"), matches_df, ["digest"]
        )
        span_exprs = [f"offset + {bound} AS {bound}" for bound in ("start", "end")]
        return joined_df.selectExpr("owner", *span_exprs, "piece")

    def _shared_excerpts(self, texts_df: DataFrame, anchor: int) -> DataFrame:
        """Return excerpts with a non-unique anchor. Partial aggregation avoids hot-anchor skew."""
        schema = f"owner {dict(texts_df.dtypes)['owner']}, offset long, key long, copies long"
        anchor_counts = texts_df.mapInArrow(
            partial(_list_anchors, self.window, anchor), schema
        ).groupBy("key")
        # Hash the owner into two longs so that Spark does not fall back to sort-based aggregation.
        owner_hashes = {
            "high": F.xxhash64("owner"),
            "low": F.xxhash64(F.lit(1), "owner"),
        }
        anchor_counts = anchor_counts.agg(
            F.sum("copies"), F.first("offset"), *map(F.first, owner_hashes.values())
        )
        singletons_df = anchor_counts.toDF(
            "key", "uses", "offset", *owner_hashes
        ).filter("uses = 1")
        singletons_df = singletons_df.groupBy(*owner_hashes).agg(
            F.collect_list("offset").alias("lone")
        )
        annotated_df = texts_df.withColumns(owner_hashes).join(
            singletons_df, list(owner_hashes), "left"
        )
        emit_excerpts = partial(_emit_shared_excerpts, self.window, anchor)
        return annotated_df.mapInArrow(
            emit_excerpts, f"{schema}, digest binary, bytes binary"
        )

    def _scanned(self, excerpts_df: DataFrame) -> DataFrame:
        partitioned_df = excerpts_df.repartition("key").sortWithinPartitions("key")
        scan = partial(
            _scan, self.window, _all_occurrences if self.by_piece else _covered_spans
        )
        return materialize(
            partitioned_df.mapInArrow(
                scan, "digest binary, start long, end long, piece long"
            )
        )


def _list_anchors(window: int, anchor: int, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "bytes", _EXCERPT_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["bytes"])
        excerpts = split_into_excerpts(data, offsets, window, anchor)
        yield pa.record_batch(
            {
                "owner": chunk["owner"].take(excerpts.rows),
                "offset": excerpts.starts - offsets[excerpts.rows],
                "key": excerpts.keys,
                "copies": chunk["copies"].to_numpy()[excerpts.rows] + excerpts.recurs,
            }
        )


def _emit_shared_excerpts(window: int, anchor: int, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "bytes", _EXCERPT_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["bytes"])
        excerpts = split_into_excerpts(data, offsets, window, anchor)
        singleton_counts = pc.list_value_length(chunk["lone"]).fill_null(0).to_numpy()
        singleton_starts = (
            np.repeat(offsets[:-1], singleton_counts)
            + chunk["lone"].flatten().to_numpy()
        )
        is_shared = ~np.isin(excerpts.starts, singleton_starts)
        rows, starts, raw = (
            excerpts.rows[is_shared],
            excerpts.starts[is_shared],
            data.tobytes(),
        )
        excerpt_bytes = [
            raw[start:end]
            for start, end in zip(starts.tolist(), excerpts.ends[is_shared].tolist())
        ]
        yield pa.record_batch(
            {
                "owner": chunk["owner"].take(rows),
                "offset": starts - offsets[rows],
                "key": excerpts.keys[is_shared],
                "copies": chunk["copies"].take(rows),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, excerpt_bytes), pa.binary()
                ),
                "bytes": pa.array(excerpt_bytes, pa.binary()),
            }
        )


def _scan(window: int, report: _MatchExtractor, batches: Batches) -> Batches:
    for chunk in _align_batches_to_keys(chunk_batches(batches, "bytes", _SCAN_BYTES)):
        data, offsets = flatten_bytes(chunk["bytes"])
        repeats = find_maximal_repeats(
            data, offsets, chunk["copies"].to_numpy(), window
        )
        for starts, ends, piece_ids in report(repeats, data):
            rows = offsets.searchsorted(starts, "right") - 1
            columns = [
                chunk["digest"].take(rows),
                starts - offsets[rows],
                ends - offsets[rows],
            ]
            yield pa.record_batch(
                [*columns, piece_ids], ["digest", "start", "end", "piece"]
            )


def _align_batches_to_keys(batches: Batches) -> Batches:
    """Rebatch input sorted by ``key`` so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_key_start = run_starts(batch["key"].to_numpy())[-1]
        pending = [batch.slice(last_key_start)]
        if last_key_start:
            yield batch.slice(0, last_key_start)
    yield from pending


def _all_occurrences(repeats: Repeats, data: np.ndarray) -> _Matches:
    representatives = zip(repeats.suffixes[repeats.firsts], repeats.lengths)
    digests = b"".join(
        xxhash.xxh3_64_digest(data[start : start + length])
        for start, length in representatives
    )
    for bounds in chunk_bounds(repeats.counts, _MATCHES_PER_BATCH):
        starts, lengths = repeats.occurrences(selection := slice(*bounds))
        piece_ids = np.repeat(
            np.frombuffer(digests, np.int64)[selection], repeats.counts[selection]
        )
        yield starts, starts + lengths, piece_ids


def _covered_spans(repeats: Repeats, _: np.ndarray) -> _Matches:
    """Yield the spans covered by any repeat, merging overlaps locally within the task."""
    starts, lengths = repeats.longest_occurrences()
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_span_start = starts >= np.concatenate([[0], max_ends])[:-1]
    yield starts[is_span_start], max_ends[np.roll(is_span_start, -1)], np.zeros(
        is_span_start.sum(), np.int64
    )


def _merge_overlaps(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Each key belongs to a single text."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    runs_df = spans_df.withColumn("opening", run_start).withColumn(
        "run", F.max("opening").over(window_spec)
    )
    return runs_df.groupBy(*keys, F.col("run").alias("start")).agg(
        F.max("end").alias("end")
    )


def _segments_outside_spans(data: Column, spans: Column) -> Column:
    """Return the substrings of ``data`` outside the sorted ``spans``. They may be invalid UTF-8."""

    def get_segment(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(data))
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.transform(index_range(F.size(spans) + 1), get_segment)


def _trim_partial_utf8(part: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)
