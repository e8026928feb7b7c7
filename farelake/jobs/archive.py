"""Archive Bronze runs into an SCD Type 2 tap history so that old runs can expire.

Every run re-ingests most taps unchanged. The history stores each version of a tap once, with the
numbers of the first and last run that contained it. Archiving a run never reads or rewrites closed
versions. Taps are compared by digest, and unchanged taps are not shuffled as long as the set of
changes is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.accounting import RunRefused
from farelake.operators.columns import any_of, union_all, filter_not_null
from farelake.operators.digests import checksum, row_digest
from farelake.operators.merge import SIGN, compute_changelog
from farelake.operators.skew import Lookup, max_broadcast_bytes
from farelake.plans.bronze import COMMON_SCHEMA
from farelake.schemas import BRONZE, Table
from farelake.session import checkpoint, run_in_parallel
from farelake.sources.warehouse import (
    StagedWrite,
    Warehouse,
    combine_staged_writes,
    collect_day_partitions,
    in_day_partitions,
)

_TAP_KEY = ["sumber", "uuid"]
_VALUE_COLUMNS = [name for name in COMMON_SCHEMA if name not in _TAP_KEY]
_OPEN = "open"
_ARCHIVED_RUNS_KEY = "archived_runs"
_DIGEST_ROW_BYTES = 32

TAP_HISTORY = Table(
    "tap_history",
    {
        **BRONZE.only(*_TAP_KEY),
        "first_run": "int",
        "last_run": "int",
        "ended_by": "string",
        **BRONZE.only(*_VALUE_COLUMNS),
    },
    key=(*_TAP_KEY, "first_run"),
)


def archive_bronze(warehouse: Warehouse, keep_runs: int = 1) -> list[str]:
    """Archive new runs in ingestion order, then expire all but the latest ``keep_runs``.

    A run is removed from Bronze only if the taps restored from the history match its row count and
    checksum. Returns the ids of the expired runs.
    """
    run_ids = list(warehouse.partitions(BRONZE))
    for run_id in run_ids:
        archive_run(warehouse, run_id)

    def verify_restore(run_id: str) -> None:
        bronze_df = warehouse.read(BRONZE, [run_id]).select(*COMMON_SCHEMA)
        if checksum(bronze_df) != checksum(restore_run(warehouse, run_id)):
            raise RunRefused(
                f"the history does not give back run {run_id}; none expires", None
            )

    expired = run_ids[: max(len(run_ids) - keep_runs, 0)]
    run_in_parallel(warehouse.spark, verify_restore, expired)
    warehouse.publish(StagedWrite(BRONZE, replacing=expired))
    return expired


def archive_run(warehouse: Warehouse, run_id: str) -> None:
    """Extend, close and open tap versions to match a run. Skip runs that are already archived."""
    archived_runs = warehouse.notes(_ARCHIVED_RUNS_KEY)
    if run_id in archived_runs:
        return
    run_number = len(archived_runs) + 1
    digest = row_digest(COMMON_SCHEMA)
    previous_df = warehouse.read(TAP_HISTORY, [_OPEN]).withColumn("digest", digest)
    incoming_df = warehouse.read(BRONZE, [run_id]).withColumn("digest", digest)
    unchanged_df = previous_df.limit(0)
    if (diff_df := _diff_digests_if_small(previous_df, incoming_df)) is not None:
        unchanged_df, previous_df = _split_unchanged_taps(previous_df, diff_df)
        _, incoming_df = _split_unchanged_taps(incoming_df, diff_df)

    first_runs_df = filter_not_null(previous_df, *_TAP_KEY).select(
        "digest", "first_run"
    )
    current_df = incoming_df.join(first_runs_df, "digest", "left").fillna(
        run_number, "first_run"
    )
    versions_df = union_all([unchanged_df, current_df]).withColumn(
        "last_run", F.lit(run_number)
    )
    staged_open = warehouse.stage_run(TAP_HISTORY, versions_df, _OPEN)

    successors_df = (
        warehouse.preview(staged_open, [_OPEN]) if diff_df is None else current_df
    )
    staged_closed = warehouse.stage_run(
        TAP_HISTORY, _close_versions(previous_df, successors_df), str(run_number)
    )
    warehouse.publish(
        combine_staged_writes(TAP_HISTORY, [staged_open, staged_closed]),
        notes={_ARCHIVED_RUNS_KEY: {run_id: run_number}},
    )


def restore_run(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Reconstruct an archived run's taps from the history, in the common schema."""
    run_number = warehouse.notes(_ARCHIVED_RUNS_KEY)[run_id]
    partitions = [
        p
        for p in warehouse.partitions(TAP_HISTORY)
        if p == _OPEN or int(p) > run_number
    ]
    versions_df = warehouse.read(TAP_HISTORY, partitions)
    return versions_df.filter(F.col("first_run") <= run_number).select(*COMMON_SCHEMA)


def _close_versions(previous_df: DataFrame, open_df: DataFrame) -> DataFrame:
    """Return superseded or deleted versions. Days with no re-ingested taps are not shuffled."""
    tap_hash = F.xxhash64(*_TAP_KEY).alias("tap_hash")
    reingested_df = previous_df.select(tap_hash, "tanggal").join(
        open_df.select(tap_hash), "tap_hash", "semi"
    )
    may_have_successor = in_day_partitions(
        "tanggal", collect_day_partitions(reingested_df, "tanggal")
    )
    successors_df = open_df.selectExpr(*_TAP_KEY, "first_run AS successor")
    joined_df = previous_df.filter(may_have_successor).join(
        successors_df, _TAP_KEY, "left"
    )
    closed_df = union_all([joined_df, previous_df.filter(~may_have_successor)])
    closed_df = closed_df.filter("successor IS DISTINCT FROM first_run")
    return closed_df.withColumn(
        "ended_by", F.expr("IF(successor IS NULL, 'gone', 'changed')")
    )


def _diff_digests_if_small(
    previous_df: DataFrame, incoming_df: DataFrame
) -> DataFrame | None:
    """Return the digests whose counts differ, or None if a broadcast is not worthwhile."""
    previous_count = previous_df.count()
    max_bytes = max_broadcast_bytes(previous_df.sparkSession)
    if (
        not previous_count
        or abs(incoming_df.count() - previous_count) * _DIGEST_ROW_BYTES > max_bytes
    ):
        return None
    changes_df = compute_changelog(
        previous_df.select("digest"), incoming_df.select("digest")
    )
    diff_lookup = Lookup.measure(changes_df.drop(SIGN), _DIGEST_ROW_BYTES)
    return diff_lookup.side() if diff_lookup.is_small else None


def _split_unchanged_taps(
    taps_df: DataFrame, diff_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split taps into (unchanged, changed). Taps with a null key always count as changed."""
    flagged_df = taps_df.join(
        diff_df.withColumn("differs", F.lit(True)), "digest", "left"
    )
    is_changed = any_of(
        [F.col("differs").isNotNull(), *(F.col(name).isNull() for name in _TAP_KEY)]
    )
    return flagged_df.filter(~is_changed).drop("differs"), checkpoint(
        flagged_df.filter(is_changed).drop("differs")
    )
