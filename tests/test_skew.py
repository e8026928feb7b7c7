"""Skew-aware operators must match the naive result and spread hot keys across partitions."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from farelake.operators import ordered
from farelake.operators.asof import asof_join
from farelake.operators.quantiles import exact_percentiles
from farelake.operators.skew import (
    HotKeys,
    find_split_points,
    lookup_join,
    salted_join,
    slice_count,
)
from farelake.operators.spans import anchored_windows, events_as_spans, sessionize
from farelake.session import create_local_dataframe
from tests.compare import collect_sorted_rows
from tests.datasets import MONDAY


def generate_skewed_rows(count=1500, seed=3):
    """Generate (key, time, id, value) rows with two hot keys (one null) and mostly null values."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        key = rng.choice(["hot", None, f"k{rng.randrange(60)}"])
        time = rng.randrange(40)
        rows.append(
            (key, time, row_id, rng.randrange(-9, 9) if time % 13 == 5 else None)
        )
    return rows


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups


@pytest.fixture
def skewed(spark):
    return create_local_dataframe(
        spark, generate_skewed_rows(), "key string, time int, id int, value int"
    )


@pytest.fixture
def third_on_one_key(spark, settings):
    """Return 300,000 rows, a third of which share the same key and time."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(0, 300_000, 1, 64).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) key", "0 time"
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, forcing evaluation of every column."""
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(F.to_json(F.struct("*"))))
        .collect()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.mark.parametrize("split", [False, True])
def test_ordered_functions_match_sequential_reference(skewed, as_if_large, split):
    value = F.col("value")
    result = ordered.with_ordered(
        skewed,
        ["key"],
        ["time", "id"],
        small_groups=not split,
        before=ordered.previous(value),
        after=ordered.following(value),
        so_far=ordered.running_sum(value),
        least=ordered.running_min(value),
        total=ordered.group_sum(value),
    )
    expected = {}
    for group in group_by_key(generate_skewed_rows()).values():
        for index, row in enumerate(group):
            frames = group[:index], group[index + 1 :], group[: index + 1], group
            preceding, following, running, all_values = (
                [r[3] for r in frame if r[3] is not None] for frame in frames
            )
            expected[row[2]] = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
                sum(running) if running else None,
                min(running, default=None),
                sum(all_values) if all_values else None,
            )
    assert collect_sorted_rows(result.drop("key", "time", "value")) == [
        (i, *expected[i]) for i in range(1500)
    ]


def test_previous_row_is_found_across_split_points(skewed, as_if_large):
    assert find_split_points(skewed, ["key"], ["time", "id"]).count() == 2
    result = ordered.with_previous_row(
        skewed, ["key"], ["time", "id"], "before", ["id"]
    )
    expected = [
        (row[2], previous_row and previous_row[2])
        for group in group_by_key(generate_skewed_rows()).values()
        for previous_row, row in zip([None, *group], group)
    ]
    assert collect_sorted_rows(
        result.select("id", F.col("before.id").alias("before"))
    ) == sorted(expected)


def test_windows_spread_hot_key_across_partitions(third_on_one_key):
    df = third_on_one_key
    order_by = ["time", "id"]
    row_number = ordered.running_sum(F.lit(1))
    unsplit_df = ordered.with_ordered(
        df, ["key"], order_by, small_groups=True, n=row_number
    )
    assert max_partition_fraction(unsplit_df) > 0.4
    assert (
        max_partition_fraction(
            ordered.with_ordered(df, ["key"], order_by, n=row_number)
        )
        < 0.2
    )
    assert (
        max_partition_fraction(
            ordered.with_previous_row(df, ["key"], order_by, "before", ["id"])
        )
        < 0.2
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, third_on_one_key):
    lookup = spark.range(300_000).selectExpr("id AS key", "-id AS detail")
    assert max_partition_fraction(third_on_one_key.join(lookup, "key")) > 0.4
    assert (
        max_partition_fraction(
            salted_join(third_on_one_key.select("key"), lookup, ["key"])
        )
        < 0.2
    )


def test_split_point_count_is_bounded(spark):
    split_points = find_split_points(
        spark.range(5_000_000).withColumn("key", F.lit(1)), ["key"], ["id"]
    )
    assert len(split_points.first()["_cuts"]) <= slice_count(spark)


def test_uniform_keys_are_not_split(spark):
    df = spark.range(500_000).withColumn("key", F.col("id") % 1000)
    assert find_split_points(df, ["key"], ["id"]) is None
    assert not HotKeys.find(df, ["key"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    spark, skewed, as_if_large, how
):
    rows = [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)]
    lookup = create_local_dataframe(spark, rows, "key string, detail int")
    joined_df = lookup_join(skewed, lookup, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_asof_join_matches_latest_change_at_or_before_row_time(
    spark, skewed, as_if_large
):
    changes = [("hot", 10, "a"), ("hot", 30, "b"), ("k1", 0, "c")]
    changes += [(None, 0, "d"), ("k2", None, "e")]
    changes_df = create_local_dataframe(
        spark, changes, "key string, time int, state string"
    )

    def get_state_as_of(key, time):
        states = [
            state
            for change_key, valid_from, state in changes[:3]
            if change_key == key and valid_from <= time
        ]
        return states[-1] if states else None

    expected = [
        (row_id, get_state_as_of(key, time))
        for key, time, row_id, _ in generate_skewed_rows()
    ]
    assert (
        collect_sorted_rows(
            asof_join(skewed, changes_df, ["key"], "time").select("id", "state")
        )
        == expected
    )


def test_percentiles_are_exact(skewed, as_if_large):
    percents = {"low": 1, "median": 50, "high": 95, "top": 100}
    actual = exact_percentiles(skewed, ["key"], "id", percents).collect()
    for key, count, *percentiles in actual:
        ids = sorted(row[2] for row in generate_skewed_rows() if row[0] == key)
        assert count == len(ids)
        assert percentiles == [
            ids[(count * p + 99) // 100 - 1] for p in percents.values()
        ]
    assert len(actual) == len(group_by_key(generate_skewed_rows()))


def generate_dense_events(seed):
    """Generate events for one key with few gaps, one minute-aligned key and many sparse keys."""
    rng = random.Random(seed)
    short_gaps = [0, 0.000001, 0.4, 1, 7, 30]
    long_gaps = [599.999999, 600, 601]
    gaps = rng.choices(
        short_gaps + long_gaps, [9] * len(short_gaps) + [0.2] * len(long_gaps), k=2500
    )
    offsets = [("busy", seconds) for seconds in accumulate(gaps)]
    offsets += [("grid", 60 * rng.randrange(300)) for _ in range(800)]
    offsets += [(f"k{rng.randrange(50)}", 150 * rng.randrange(90)) for _ in range(700)]
    return sorted(
        (key, MONDAY + timedelta(seconds=seconds)) for key, seconds in offsets
    )


def walk(events, extends_span):
    spans = []
    for key, time in events:
        if spans and spans[-1][0] == key and extends_span(spans[-1], time):
            spans[-1] = (key, spans[-1][1], time, spans[-1][3] + 1)
        else:
            spans.append((key, time, time, 1))
    return spans


def as_spans(spark, events):
    events_df = create_local_dataframe(spark, events, "key string, time timestamp_ntz")
    return events_as_spans(events_df, "key", "time", events=F.lit(1))


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("seed, batch_rows", [(1, 50), (2, 50), (3, 3), (4, 1)])
def test_anchored_windows_match_sequential_reference(
    spark, as_if_large, settings, split, seed, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    events = generate_dense_events(seed)
    window_length = timedelta(minutes=10)
    spans = as_spans(spark, events)
    hot_keys = HotKeys.find(spans, ["key"]) if split else HotKeys()
    assert bool(hot_keys) == split
    windows = group_by_key(
        walk(events, lambda span, time: time - span[1] <= window_length)
    )
    expected = [
        (*span, n)
        for key_windows in windows.values()
        for n, span in enumerate(key_windows, 1)
    ]
    assert collect_sorted_rows(
        anchored_windows(spans, "key", window_length, hot_keys)
    ) == sorted(expected)


def test_sessions_can_be_extended_with_late_events(spark):
    events = generate_dense_events(3)
    gap = timedelta(minutes=10)
    initial_sessions = sessionize(as_spans(spark, events[::2]), "key", gap)
    merged_sessions = sessionize(
        initial_sessions.union(as_spans(spark, events[1::2])), "key", gap
    )
    assert collect_sorted_rows(merged_sessions) == walk(
        events, lambda span, time: time - span[2] <= gap
    )
