"""Merge a single Bronze run into Silver."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.jobs.accounting import RunRefused, publish_stage
from farelake.operators.checks import length_limit_violations
from farelake.operators.columns import conform_to_schema, union_all
from farelake.operators.layout import (
    BUCKET_COLUMN,
    repartition_by_day_bucket,
    is_clustered_by_day,
)
from farelake.operators.merge import update_matched, upsert_stacked
from farelake.operators.skew import Lookup
from farelake.plans.run import Run
from farelake.plans.silver import (
    HASH_ROW_BYTES,
    UPDATABLE_COLUMNS,
    clean_taps_with_partial_shuffle,
    clean_taps,
    id_hash,
)
from farelake.schemas import BRONZE, SILVER
from farelake.session import checkpoint
from farelake.sources.warehouse import Warehouse, collect_day_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverValidationResult:
    """A run's incoming tap count and the number of length limit violations per column."""

    offered_rows: int
    too_long: Mapping[str, int]


def merge_silver(
    warehouse: Warehouse, run: Run, enforce: Collection[str] = ()
) -> SilverValidationResult:
    """Merge only this run's Bronze rows into Silver. See :func:`merge_landed` for the rules."""
    return merge_landed(warehouse, warehouse.read(BRONZE, [run.id]), run, enforce)


def merge_landed(
    warehouse: Warehouse, landed_df: DataFrame, run: Run, enforce: Collection[str] = ()
) -> SilverValidationResult:
    """Clean taps in the common schema and upsert them into Silver by tap id.

    The run is rejected before any write if a tap id is null or a column in ``enforce`` exceeds its
    length limit. Over-length values in other columns are stored untruncated and reported.

    An existing tap never changes day partition, so only partitions containing a resent tap are
    rewritten. New taps are appended to their partitions, and only ids are read from the rest.
    A single shuffle both partitions by day and co-locates existing rows with their updates. It is
    skipped when all taps are new and already clustered by day.
    """
    _validate_taps(landed_df, run.stamp(clean_taps(landed_df)), run, enforce)
    fast_path_df = clean_taps_with_partial_shuffle(landed_df)
    output_df = run.stamp(
        clean_taps(landed_df) if fast_path_df is None else fast_path_df
    )
    days = set()
    if warehouse.partitions(SILVER):
        output_df, days = _merge_affected_days(warehouse, landed_df, output_df)

    is_clustered = bool(days) or (
        fast_path_df is not None and is_clustered_by_day(landed_df, "tanggal")
    )
    stage = warehouse.stage_in_place if is_clustered else warehouse.stage
    staged = stage(
        SILVER, output_df, days, **_build_validation_metrics(run, SILVER.text_limits)
    )

    result = _to_validation_result(staged.measured)
    publish_stage(warehouse, run, [staged], {"silver": result.offered_rows})
    if result.too_long:
        log.warning("run %s: %s", run.id, _format_violations(result))
    return result


def _merge_affected_days(
    warehouse: Warehouse, landed_df: DataFrame, cleaned_df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the rows to write and the day partitions to overwrite.

    The rows are the new taps plus the merged contents of every partition with a resent tap.
    """
    existing_keys = warehouse.read(SILVER).select(id_hash().alias("id_hash"), "tanggal")
    incoming_keys = landed_df.select(
        id_hash().alias("id_hash"), F.col("tanggal").alias("sent_day")
    )
    resent_df = existing_keys.join(incoming_keys.distinct(), "id_hash").selectExpr(
        "tanggal", "IF(sent_day <=> tanggal, NULL, id_hash) AS redated"
    )
    resent_df = checkpoint(resent_df.distinct())
    days = collect_day_partitions(resent_df, "tanggal")
    if not days:
        return cleaned_df, days

    # A tap resent with a different date must be routed to its original partition.
    existing_df = warehouse.read(SILVER, days)
    redated = Lookup.measure(resent_df.select("redated").dropna(), HASH_ROW_BYTES)
    original_days = existing_df.select("uuid", "tanggal")
    original_days = Lookup.measure(
        original_days.join(redated.side(), id_hash() == F.col("redated"), "semi")
    )
    incoming_df = update_matched(
        conform_to_schema(cleaned_df, SILVER.types), original_days.side(), SILVER.key
    )

    union_df = union_all(
        [existing_df, incoming_df.withColumn("is_incoming", F.lit(True))]
    )
    bucketed_df = repartition_by_day_bucket(
        union_df, "tanggal", "uuid", sized_like=union_all([existing_df, landed_df])
    )
    merge_key = ["tanggal", BUCKET_COLUMN, *SILVER.key]
    is_incoming = F.col("is_incoming").isNotNull()
    return upsert_stacked(bucketed_df, merge_key, is_incoming, UPDATABLE_COLUMNS), days


def _validate_taps(
    landed_df: DataFrame, cleaned_df: DataFrame, run: Run, enforce: Collection[str]
) -> None:
    """Reject the run if it has null keys or violates an enforced length limit.

    Cleaning deduplicates by id, so the key needs no uniqueness check.
    """
    has_null_key = not landed_df.filter("uuid IS NULL").isEmpty()
    if not (has_null_key or enforce):
        return
    metrics = [
        metric.alias(name)
        for name, metric in _build_validation_metrics(run, enforce).items()
    ]
    result = _to_validation_result(cleaned_df.agg(*metrics).first().asDict())
    if has_null_key:
        raise RunRefused(
            f"Silver refuses run {run.id}: uuid is null in some rows", result
        )
    if result.too_long:
        raise RunRefused(
            f"Silver refuses run {run.id}: {_format_violations(result)}", result
        )


def _build_validation_metrics(run: Run, columns: Collection[str]) -> dict[str, Column]:
    is_current_run = run.stamped()
    violations = length_limit_violations(
        {name: SILVER.text_limits[name] for name in columns}
    )
    counts = {
        name: F.count_if(is_current_run & condition)
        for name, condition in violations.items()
    }
    return {"offered_rows": F.count_if(is_current_run), **counts}


def _to_validation_result(metrics: Mapping[str, int]) -> SilverValidationResult:
    violation_counts = {
        name: metrics[name] for name in SILVER.text_limits if metrics.get(name)
    }
    return SilverValidationResult(metrics["offered_rows"], violation_counts)


def _format_violations(result: SilverValidationResult) -> str:
    return "; ".join(
        f"{name} exceeds {SILVER.text_limits[name]} characters in {count} rows"
        for name, count in result.too_long.items()
    )
