"""Deduplication, upserts and changelog operations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Changelog column: how many times a row was inserted, or retracted if negative. Null counts as 1.
SIGN = "change_sign"


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    few_copies: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark applies a rank limit on both sides of the shuffle, so a hot key shuffles one row per task.
    Set ``few_copies`` when there can be no hot keys, to skip the sort before the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*order_by)
    if few_copies:
        is_first = F.lag(F.lit(False), default=True).over(window)
    else:
        is_first = F.row_number().over(window) == 1
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update: Collection[str] | None = None,
) -> DataFrame:
    """Insert incoming rows with new keys and update rows with matching keys. Nothing is deleted.

    Matched rows take the ``update`` columns (all by default) from the incoming row, including null
    values. Keys must be unique and non-null on both sides.
    """
    old = stored.withColumn("_present", F.lit(True)).alias("old")
    new = incoming.withColumn("_present", F.lit(True)).alias("new")

    def build_merge_expr(name: str) -> str:
        if name in key:
            return f"`{name}`"
        preferred, fallback = (
            ("new", "old") if update is None or name in update else ("old", "new")
        )
        return f"IF({preferred}._present, {preferred}.`{name}`, {fallback}.`{name}`) AS `{name}`"

    return old.join(new, list(key), "full").selectExpr(
        *map(build_merge_expr, stored.columns)
    )


def update_matched(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matched stored rows with the non-key columns of ``updates``, including null values."""
    values = F.struct(*updates.drop(*key).columns).alias("_update")
    joined = stored.join(updates.select(*key, values), list(key), "left")
    return _apply_updates(joined, updates.drop(*key).columns)


def upsert_stacked(
    df: DataFrame, key: Sequence[str], is_incoming: Column, update: Collection[str]
) -> DataFrame:
    """Like :func:`upsert`, for a union of stored and incoming rows with unique keys on each side.

    Unlike a join, this needs no shuffle if ``df`` is already partitioned by a subset of the key.
    """
    window = Window.partitionBy(*key).orderBy(is_incoming)
    is_first = F.lag(F.lit(False), default=True).over(window)
    paired = df.withColumns(
        {"_is_first": is_first, "_update": F.lead(F.struct(*update)).over(window)}
    )
    return _apply_updates(paired.filter("_is_first").drop("_is_first"), update)


def deduplicate_by_precedence(
    df: DataFrame, key: Sequence[str], precedence: str
) -> DataFrame:
    """Keep each key's first row by the SQL ordering ``precedence``, with deterministic ties."""
    order_by = ", ".join([precedence, *df.columns])
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the signed inserts and retractions that turn ``before`` into ``after``."""
    retractions = before.withColumn(SIGN, F.lit(-1))
    inserts = after.withColumn(SIGN, F.lit(1))
    return _sum_change_signs(retractions.unionByName(inserts)).filter(F.col(SIGN) != 0)


def collapse_changelog(changelog: DataFrame) -> DataFrame:
    """Return the distinct rows that have more inserts than retractions."""
    return _sum_change_signs(changelog).filter(F.col(SIGN) > 0).drop(SIGN)


def _apply_updates(df: DataFrame, columns: Collection[str]) -> DataFrame:
    updates = {
        name: F.expr(f"IF(_update IS NULL, `{name}`, _update.`{name}`)")
        for name in columns
    }
    return df.withColumns(updates).drop("_update")


def _sum_change_signs(changelog: DataFrame) -> DataFrame:
    net_count = F.sum(F.coalesce(SIGN, F.lit(1))).alias(SIGN)
    return changelog.groupBy(changelog.drop(SIGN).columns).agg(net_count)
