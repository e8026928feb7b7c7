"""As-of join: look up the value in effect at each row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.columns import union_all, filter_not_null
from farelake.operators.ordered import previous, with_ordered


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    small_groups: bool = False,
) -> DataFrame:
    """Join each row to the value columns of its key's latest change at or before ``time_col``.

    The values are null if there is no such change. ``changes`` must be unique by key and time.
    Both sides are unioned and sorted, and the latest change is forward-filled, so a row never
    matches more than one change.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, time_col)]
    packed_changes = filter_not_null(changes, *keys, time_col).select(
        *keys,
        time_col,
        F.struct(*value_cols).alias("_change"),
        F.lit(False).alias("_is_row"),
    )
    tagged_df = df.withColumns(
        {"_is_row": F.lit(True), "_row_id": F.xxhash64(*df.columns)}
    )
    timeline = with_ordered(
        union_all([tagged_df, packed_changes]),
        keys,
        [time_col, "_is_row", "_row_id"],
        small_groups=small_groups,
        in_force=previous(F.col("_change")),
    )
    return timeline.filter("_is_row").select(*df.columns, "in_force.*")
