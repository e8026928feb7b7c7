"""Streaming Bronze, Silver and card type report tables. The whole stream is treated as one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.jobs.summaries import stage_merged_summaries
from farelake.operators.columns import conform_to_schema, filter_not_null
from farelake.plans.bronze import COMMON_SCHEMA
from farelake.plans.run import Run
from farelake.schemas import AUDIT_COLUMNS, BRONZE, CARD_TYPE_REPORT, SILVER, Table
from farelake.sources.warehouse import StagedWrite, Warehouse
from farelake.streaming.live_table import LiveTable

# Keep each tap's insert timestamp to resolve duplicates that arrive in later batches.
LIVE_TAPS = Table(
    "live_taps",
    {**SILVER.columns, "insert_on_dtm": "timestamp_ntz"},
    SILVER.key,
    partition_day="tanggal",
    precedence="insert_on_dtm NULLS LAST, sumber",
)
# ``priced_taps`` counts non-null fares, so a group's total reverts to null once all are retracted.
LIVE_BY_CARD_TYPE = Table(
    "live_by_card_type",
    {**CARD_TYPE_REPORT.columns, "priced_taps": "bigint"},
    CARD_TYPE_REPORT.key,
    partition_day="trunc(tanggal, 'month')",
)


def _ingest_bronze(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    """Stage the micro-batch as a separate Bronze run."""
    return [warehouse.stage_run(BRONZE, run.stamp(batch), run.id)]


def _upsert_taps(warehouse: Warehouse, batch: DataFrame, run: Run) -> list[StagedWrite]:
    """Upsert full rows, keeping the earliest-inserted duplicate regardless of arrival order."""
    return [warehouse.stage_rivals(LIVE_TAPS, run.stamp(batch))]


def _to_tap_changelog(taps: DataFrame) -> DataFrame:
    """Emit each updated id's top-ranked version with ``sign`` 1 and its previous one with -1.

    The few versions of each id are held in Spark's keyed state, so a batch looks up only its own
    ids. In a streaming query ``current_timestamp`` is the batch timestamp, even on replay.
    """
    inserted_at = F.col("insert_on_dtm")
    precedence = inserted_at.isNull().alias("is_undated"), inserted_at, "sumber"
    report_cols = *LIVE_BY_CARD_TYPE.key, "is_pelanggan", "fare_int"
    timestamped_df = taps.withColumn("batch_time", F.current_timestamp())
    versions = F.collect_set(F.struct(*precedence, *report_cols, "batch_time")).alias(
        "copies"
    )
    state_df = (
        timestamped_df.groupBy("uuid")
        .agg(versions)
        .withColumn("now", F.current_timestamp())
    )

    def build_change(candidates: Column, sign: int) -> Column:
        return F.struct(F.array_min(candidates).alias("tap"), F.lit(sign).alias("sign"))

    prior_versions = F.filter(
        "copies", lambda version: version.batch_time != F.col("now")
    )
    changelog_df = state_df.select(
        F.inline(
            F.array(build_change(F.col("copies"), 1), build_change(prior_versions, -1))
        )
    )
    return filter_not_null(
        changelog_df.select("tap.*", "sign"), *LIVE_BY_CARD_TYPE.key
    ).filter("is_pelanggan")


def _update_report(
    warehouse: Warehouse, batch: DataFrame, run: Run
) -> list[StagedWrite]:
    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*LIVE_BY_CARD_TYPE.key).agg(
            *(F.sum(name).alias(name) for name in ("jumlah_pelanggan", "priced_taps")),
            F.when(F.sum("priced_taps") > 0, F.sum("total_amount")).alias(
                "total_amount"
            ),
            *(F.max_by(name, "etl_loaded_at").alias(name) for name in AUDIT_COLUMNS),
        )
        return totals_df.filter("jumlah_pelanggan > 0")

    deltas_df = batch.groupBy(*LIVE_BY_CARD_TYPE.key).agg(
        F.sum("sign").alias("jumlah_pelanggan"),
        F.expr("sum(IF(fare_int IS NULL, 0, sign)) AS priced_taps"),
        F.expr("sum(sign * bigint(fare_int)) AS total_amount"),
    )
    deltas_df = conform_to_schema(run.stamp(deltas_df), LIVE_BY_CARD_TYPE.types)
    return [
        stage_merged_summaries(
            warehouse, LIVE_BY_CARD_TYPE, deltas_df, aggregate_totals
        )
    ]


BRONZE_INGEST = LiveTable(
    BRONZE, lambda taps: taps.select(*COMMON_SCHEMA), _ingest_bronze
)
SILVER_UPSERT = LiveTable(
    LIVE_TAPS, lambda taps: conform_to_schema(taps, LIVE_TAPS.types), _upsert_taps
)
CARD_TYPE_TOTALS = LiveTable(LIVE_BY_CARD_TYPE, _to_tap_changelog, _update_report)
