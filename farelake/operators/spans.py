"""Sessionization and anchored time windows over keyed events.

Both operators take and return *spans*: a key, ``first`` and ``last`` timestamps, and additive
integer measures. All are non-null. A single event is a span whose ``first`` equals its ``last``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import epoch_seconds, interval, slot_number
from farelake.operators.skew import HotKeys


def events_as_spans(
    rows: DataFrame, key: str, ts_col: str, **measures: Column
) -> DataFrame:
    """Convert each row to a single-event span, replacing null measures with 0."""
    exprs = [
        F.coalesce(m.cast("long"), F.lit(0)).alias(name) for name, m in measures.items()
    ]
    return rows.select(
        key, F.col(ts_col).alias("first"), F.col(ts_col).alias("last"), *exprs
    )


def sessionize(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans into sessions wherever they are at most ``gap`` apart.

    Spans that start in the same ``gap``-sized time slot are pre-aggregated before the shuffle, so
    the window sees at most one row per key and slot. Sessions can be fed back in with new events.
    """
    preaggregated = _merge(spans, key, slot_number(F.col("first"), gap))
    window = Window.partitionBy(key).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = preaggregated.withColumn(
        "_opens", F.col("first") - previous_end > interval(gap)
    )
    numbered = flagged.withColumn("_session", F.count_if("_opens").over(window))
    return _merge(numbered, key, F.col("_session"))


def anchored_windows(
    events: DataFrame, key: str, duration: timedelta, hot: HotKeys
) -> DataFrame:
    """Group each key's events into windows that last ``duration`` from their first event.

    The first event after a window ends starts the next one; ``number`` is the 1-based window index.

    Each window depends on the previous one, so a key's events cannot simply be partitioned by time.
    Hot keys are partitioned by *phase* instead: the event time modulo ``duration``. A window starts
    and ends at the same phase, so a task holding a narrow band of phases can identify which of its
    events might start a window, and pre-aggregates the rest into those. The few remaining spans
    are then scanned in order like the events of any other key.
    """
    if hot:
        sliced = hot.with_slices(events, [key])
        non_hot = sliced.filter("_slices = 1").drop("_slices")
        events = non_hot.unionByName(
            _preaggregate_events(sliced.filter("_slices > 1"), key, duration)
        )
    return _merge_into_windows(
        events.withColumn("_cycle", F.lit(0)), [key], duration
    ).drop("_cycle")


def _preaggregate_events(events: DataFrame, key: str, duration: timedelta) -> DataFrame:
    per_timestamp = _merge(events, key, F.col("first"), also=["_slices"])
    seconds = int(duration.total_seconds())
    phase = F.pmod(epoch_seconds(F.col("first")), F.lit(seconds)) / seconds
    banded = per_timestamp.withColumns(
        {
            "_band": F.floor(phase * F.col("_slices")),
            "_cycle": slot_number(F.col("first"), duration),
        }
    )
    return _merge_into_windows(banded.drop("_slices"), [key, "_band"], duration).drop(
        "_band", "_cycle", "number"
    )


def _measure_columns(spans: DataFrame, keys: Sequence[str]) -> list[str]:
    excluded = (*keys, "first", "last")
    return [
        name
        for name in spans.columns
        if name not in excluded and not name.startswith("_")
    ]


def _merge(
    spans: DataFrame, key: str, group_expr: Column, also: Sequence[str] = ()
) -> DataFrame:
    merged = spans.groupBy(key, *also, group_expr.alias("_group")).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(name).alias(name) for name in _measure_columns(spans, [key])),
    )
    return merged.drop("_group")


def _merge_into_windows(
    spans: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    numbered = spans.withColumn("number", F.lit(1).cast("long"))
    sorted_spans = numbered.repartition(*keys).sortWithinPartitions(*keys, "first")
    merger = _make_window_merger(
        keys, _measure_columns(spans, keys), duration // timedelta(microseconds=1)
    )
    return sorted_spans.mapInArrow(merger, numbered.schema)


def _make_window_merger(
    keys: Sequence[str], measures: Sequence[str], window_us: int
) -> Callable:
    """Build a ``mapInArrow`` function that merges sorted spans into windows, one batch at a time.

    The function references nothing from this package, so executors do not need it installed.
    """

    def detect_changes(spans: pa.Table, columns: Sequence[str]) -> np.ndarray:
        differs = [
            pc.not_equal(spans[name][1:], spans[name][:-1]).to_numpy()
            for name in columns
        ]
        return np.append(True, np.any(differs, axis=0))

    def merge_batch(spans: pa.Table, num_carried: int) -> tuple[pa.Table, int]:
        new_key = detect_changes(spans, keys)
        times = spans["first"].cast(pa.int64()).to_numpy()
        # Build one monotonic timeline for the batch, with different keys more than a window apart.
        gaps = np.where(
            new_key, window_us + 1, np.diff(times, prepend=0).clip(0, window_us + 1)
        )
        offsets = np.cumsum(gaps)

        is_start = (gaps > window_us) | detect_changes(spans, ["_cycle"])
        is_start[:num_carried] = True
        frontier = np.flatnonzero(is_start)
        while frontier.size:
            frontier = np.unique(
                np.searchsorted(offsets, offsets[frontier] + window_us, side="right")
            )
            frontier = frontier[frontier < len(offsets)]
            frontier = frontier[~is_start[frontier]]
            is_start[frontier] = True

        starts = np.flatnonzero(is_start)
        window_index = np.arange(len(starts))
        key_start = np.maximum.accumulate(np.where(new_key[starts], window_index, 0))
        merged = dict(zip(spans.column_names, spans.take(starts).columns))
        merged["last"] = spans["last"].take(np.append(starts[1:], len(offsets)) - 1)
        merged["number"] = (
            merged["number"].to_numpy()[key_start] + window_index - key_start
        )
        merged |= {
            name: np.add.reduceat(spans[name].to_numpy(), starts) for name in measures
        }
        num_closed = np.searchsorted(offsets[starts], offsets[-1] - window_us)
        return pa.table(merged, schema=spans.schema), int(num_closed)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_windows: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            spans = pa.Table.from_batches([*open_windows, batch])
            merged, num_closed = merge_batch(spans, num_carried=len(spans) - len(batch))
            yield from merged[:num_closed].to_batches()
            open_windows = merged[num_closed:].to_batches()
        yield from open_windows

    return merge_partition
