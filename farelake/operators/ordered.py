"""Skew-tolerant window functions.

A plain window sorts each group in one task, which a hot key such as a shared staff card or a hub
shelter would overload. :func:`with_ordered` splits hot groups into contiguous slices, evaluates the
window within each slice, and propagates one summary row per slice to the others. Without hot groups
the plan is a plain window. :func:`with_previous_row` is a cheaper variant for the most common case.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.operators.skew import find_split_points, slice_count, composite_key

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class OrderedFunction:
    """A window function decomposed into steps that can be evaluated per slice and combined."""

    value: Column
    within_slice: Callable[[str, WindowSpec], Column]
    slice_summary: Callable[[str, Column], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> OrderedFunction:
    """Return the previous non-null value."""
    return _nearest_non_null(value, "lag", F.max_by)


def following(value: Column) -> OrderedFunction:
    """Return the next non-null value. ``F.struct`` is never null, so it yields the next row."""
    return _nearest_non_null(value, "lead", F.min_by)


def running_sum(value: Column) -> OrderedFunction:
    """Return the sum from the group's first row through the current row."""
    return _running_aggregate(value, F.sum, _null_safe_add)


def running_min(value: Column) -> OrderedFunction:
    """Return the minimum from the group's first row through the current row."""
    return _running_aggregate(value, F.min, F.least)


def group_sum(value: Column) -> OrderedFunction:
    """Return the sum over the whole group."""

    def sum_partition(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window.rowsBetween(_START, _END))

    return OrderedFunction(
        value,
        within_slice=sum_partition,
        slice_summary=lambda name, sort_key: F.sum(name),
        from_other_slices=sum_partition,
        combine=lambda own, group_total: F.coalesce(group_total, own),
    )


def with_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    small_groups: bool = False,
    **functions: OrderedFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ascending by ``order_by``.

    The last ``order_by`` column should be unique within a group, such as an id. ``small_groups``
    skips hot key detection, for callers whose group sizes are bounded by construction.
    """
    split_points = None if small_groups else find_split_points(df, keys, order_by)
    inputs = df.withColumns(
        {f"_value_{name}": f.value for name, f in functions.items()}
    )
    if split_points is None:
        inputs = inputs.withColumn("_slice", F.lit(0))
        return _evaluate_within_slices(
            inputs, df.columns, keys, order_by, functions
        ).drop("_slice")

    sliced = _with_slice(inputs, split_points, keys, order_by)
    local = _evaluate_within_slices(sliced, df.columns, keys, order_by, functions)
    carried = _compute_slice_carryover(
        sliced.filter("_is_hot"), keys, order_by, functions
    )
    # Safe to broadcast: one row per slice, so at most twice the number of split points.
    joined = local.join(
        F.broadcast(carried), F.struct(*keys, "_slice") == F.col("_slice_id"), "left"
    )
    combined = [
        function.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, function in functions.items()
    ]
    return joined.select(*df.columns, *combined)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in the group, or null for the first row.

    ``order_by`` must be unique within a group. The row at each split point is copied to the start
    of the next slice, so the slices are independent and ``df`` is evaluated only once.
    """
    split_points = find_split_points(df, keys, order_by)
    prev_row = F.lag(F.struct(*columns))
    if split_points is None:
        return df.withColumn(
            name, prev_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    copy_index = F.expr("explode(IF(_is_cut, array(0, 1), array(0)))")
    return (
        _with_slice(df, split_points, keys, order_by)
        .withColumn("_copy", copy_index)
        .withColumn("_slice", F.expr("_slice + _copy"))
        .withColumn(
            name, prev_row.over(Window.partitionBy(*keys, "_slice").orderBy(*order_by))
        )
        .filter("_copy = 0")
        .select(*df.columns, name)
    )


def _with_slice(
    df: DataFrame, split_points: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (the number of split points before the row), ``_is_hot`` and ``_is_cut``.

    Uses a binary search with one projection per step, which stays within whole-stage codegen. Do
    not filter on the search result: predicate pushdown would inline the steps and blow up the plan.
    """
    sort_key = f"struct({', '.join(order_by)})"
    sliced = df.join(
        F.broadcast(split_points), composite_key(keys) == F.col("_key"), "left"
    )
    sliced = sliced.selectExpr("*", "_cuts IS NOT NULL AS _is_hot", "0 AS _slice")
    for bit in reversed(range(slice_count(df.sparkSession).bit_length())):
        is_after_split = f"get(_cuts, _slice + {2**bit - 1}) < {sort_key}"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + IF({is_after_split}, {2**bit}, 0)")
        )
    sliced = sliced.withColumn("_is_cut", F.expr(f"get(_cuts, _slice) = {sort_key}"))
    return sliced.drop("_key", "_cuts")


def _evaluate_within_slices(
    sliced: DataFrame,
    passthrough_cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, OrderedFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    exprs = [
        f.within_slice(f"_value_{name}", window).alias(name)
        for name, f in functions.items()
    ]
    return sliced.select(*passthrough_cols, "_slice", *exprs)


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: Mapping[str, OrderedFunction],
) -> DataFrame:
    sort_key = F.struct(*order_by)
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            f.slice_summary(f"_value_{name}", sort_key).alias(name)
            for name, f in functions.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carried = [
        function.from_other_slices(name, window).alias(f"_carried_{name}")
        for name, function in functions.items()
    ]
    return summaries.select(F.struct(*keys, "_slice").alias("_slice_id"), *carried)


def _nearest_non_null(
    value: Column, offset_function: str, boundary_agg: Callable
) -> OrderedFunction:
    def get_nearest(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(window)

    def get_boundary_value(name: str, sort_key: Column) -> Column:
        return boundary_agg(name, F.when(F.col(name).isNotNull(), sort_key))

    return OrderedFunction(
        value, get_nearest, get_boundary_value, get_nearest, F.coalesce
    )


def _running_aggregate(
    value: Column, aggregate: Callable, combine: Callable
) -> OrderedFunction:
    return OrderedFunction(
        value,
        within_slice=lambda name, window: aggregate(name).over(
            window.rowsBetween(_START, 0)
        ),
        slice_summary=lambda name, sort_key: aggregate(name),
        from_other_slices=lambda name, window: aggregate(name).over(
            window.rowsBetween(_START, -1)
        ),
        combine=combine,
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)
