"""Hot key detection and skew-tolerant joins.

A key is hot if it has at least half as many rows as an average shuffle partition. Its rows are then
split into *slices*, small enough that partitions stay balanced however the slices are assigned.
Hot keys are detected in a sample that scales with the shuffle partition count rather than the data
volume, so the list of hot keys is always small enough to collect and broadcast. The sample affects
only how work is distributed; results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.session import checkpoint_with_metrics

MIN_HOT_ROWS_SETTING = "spark.farelake.minHotKeyRows"
BROADCAST_SETTING = "spark.farelake.maxBroadcastBytes"

_DEFAULT_MIN_HOT_ROWS = 20_000
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_SLICES_PER_PARTITION = 16
_HOT_KEY_MIN_SLICES = _SLICES_PER_PARTITION // 2
_SAMPLES_PER_SLICE = 8
# Salts are assigned per input partition, so more of them are needed to balance the load.
_SALTS_PER_SLICE = 4


def slice_count(spark: SparkSession) -> int:
    """Return the target number of slices for an entire DataFrame."""
    fixed = int(spark.conf.get("spark.sql.shuffle.partitions"))
    adaptive = int(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") or 0
    )
    return _SLICES_PER_PARTITION * max(
        fixed, adaptive, spark.sparkContext.defaultParallelism
    )


def min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a key, regardless of its share of the data."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def composite_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe comparison."""
    return F.struct(*keys)


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return the points that split each hot key's sorted rows into slices, or None if none is hot.

    The result has ``_key`` and ``_cuts``, a sorted array of structs of the ``order_by`` columns.
    Rows are sampled by the last ``order_by`` column, which should be mostly unique within a key.
    """
    sort_key = F.struct(*order_by).alias("_position")
    sample, samples_per_slice = _bounded_sample(
        df, keys, F.xxhash64(order_by[-1]), sort_key
    )
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_position"))
    splits = sample.withColumn("_place", row_number).filter(
        f"_place % {samples_per_slice} = 0"
    )
    splits = splits.groupBy("_key").agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )
    return _materialize_hot_keys(splits.filter(f"size(_cuts) >= {_HOT_KEY_MIN_SLICES}"))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a DataFrame and the number of slices for each."""

    slices: DataFrame | None = None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_id: str | None = None
    ) -> HotKeys:
        """Sample ``df`` for hot keys. Sampling by ``row_id`` can be pushed below shuffles on it."""
        row_hash = F.xxhash64(row_id or F.monotonically_increasing_id())
        sample, per_slice = _bounded_sample(df, keys, row_hash)
        key_sizes = sample.groupBy("_key").agg(
            F.ceil(F.count("*") / per_slice).alias("_slices")
        )
        return cls(
            _materialize_hot_keys(key_sizes.filter(f"_slices >= {_HOT_KEY_MIN_SLICES}"))
        )

    def __bool__(self) -> bool:
        return self.slices is not None

    def with_slices(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each key's slice count as ``_slices``, which is 1 for keys that are not hot."""
        if self.slices is None:
            return df.withColumn("_slices", F.lit(1))
        joined = df.join(
            F.broadcast(self.slices), composite_key(keys) == F.col("_key"), "left"
        )
        return joined.select(
            *df.columns, F.coalesce("_slices", F.lit(1)).alias("_slices")
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``facts`` to spread them over tasks.

    Only lookup rows with hot keys are replicated. A fact row's salt is derived from its input
    partition id, which also spreads identical rows and is stable across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot = HotKeys.find(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(lookup, list(keys), how)
    num_salts = f"IF(_slices = 1, 1, _slices * {_SALTS_PER_SLICE})"
    fact_salt = F.expr(f"spark_partition_id() % {num_salts}")
    lookup_salts = F.expr(f"explode(sequence(0, {num_salts} - 1))")
    facts = hot.with_slices(facts, keys).withColumn("_salt", fact_salt).drop("_slices")
    lookup = (
        hot.with_slices(lookup, keys).withColumn("_salt", lookup_salts).drop("_slices")
    )
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is checkpointed and sized once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, df: DataFrame, row_bytes: int | None = None) -> Lookup:
        """Checkpoint ``df`` and compare its size with the broadcast threshold.

        Row size is estimated from the JSON encoding, unless ``row_bytes`` gives a fixed size.
        """
        size = (
            F.lit(row_bytes)
            if row_bytes
            else F.octet_length(F.to_json(F.struct(*df.columns)))
        )
        df, metrics = checkpoint_with_metrics(df, size=F.sum(size))
        return cls(df, (metrics["size"] or 0) <= max_broadcast_bytes(df.sparkSession))

    def side(self) -> DataFrame:
        """Return the table for a join without hot keys, with a broadcast hint if it is small."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``facts`` with a broadcast join if the table is small, else a salted join."""
        if self.is_small:
            return facts.join(self.side(), list(keys), how)
        return salted_join(facts, self.rows, keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small lookup table, using a salted join if it is too large to broadcast."""
    return Lookup.measure(lookup).join(facts, keys, how)


def _bounded_sample(
    df: DataFrame, keys: Sequence[str], row_hash: Column, *extra_cols: Column
) -> tuple[DataFrame, int]:
    """Return a uniform sample of bounded size and the number of sampled rows per slice.

    Rows are downsampled and hashed into a fixed number of buckets, and one row is kept per bucket.
    This takes a single pass and needs no row count.
    """
    min_slice_rows = max(min_hot_rows(df.sparkSession) // _HOT_KEY_MIN_SLICES, 1)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    buckets = samples_per_slice * slice_count(df.sparkSession)
    row = F.struct(composite_key(keys).alias("_key"), *extra_cols)
    hashed = df.select(row_hash.alias("_draw"), row.alias("_row"))
    subset = hashed.filter(f"_draw % {min_slice_rows // samples_per_slice} = 0")
    digest = F.xxhash64("_draw", "_row")
    sample = subset.groupBy(F.pmod(digest, F.lit(buckets))).agg(
        F.min_by("_row", digest).alias("_row")
    )
    return sample.select("_row.*"), samples_per_slice


def _materialize_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Collect the hot keys (at most :func:`slice_count`) so every later use sees the same set."""
    table = hot_keys.toArrow()
    return (
        hot_keys.sparkSession.createDataFrame(table, hot_keys.schema)
        if len(table)
        else None
    )
