"""Summary views of warehouse contents across multiple tables or runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.jobs.accounting import read_row_counts
from farelake.jobs.dimensions import read_stored_dimensions
from farelake.jobs.gold import REPORTS, Report
from farelake.jobs.seed import read_stored_feeds
from farelake.operators.columns import conform_to_schema, union_with_label, sum_or_zero
from farelake.plans.silver import is_success
from farelake.schemas import BRONZE, BUS_SOURCE, SHELTER_SOURCE, SILVER, Table
from farelake.session import create_local_dataframe
from farelake.sources.warehouse import Warehouse

_REPORT_ROW_SCHEMA = {
    "tanggal": "date",
    "group_value": "string",
    "gate_in_boo": "boolean",
    "route_name": "string",
    "jumlah_pelanggan": "bigint",
    "total_amount": "bigint",
    "etl_run_id": "string",
}


def union_sources(warehouse: Warehouse) -> DataFrame:
    """Union both source tables, filling columns missing from a feed with null."""
    feeds = {feed.name: df for feed, df in read_stored_feeds(warehouse).items()}
    columns = ["sumber", "uuid", "waktu_transaksi"]
    columns += [
        name for name in BUS_SOURCE.columns if name not in SHELTER_SOURCE.columns
    ]
    columns += [name for name in SHELTER_SOURCE.columns if name not in columns]
    return union_with_label("sumber", feeds).select(*columns)


def union_dimensions(warehouse: Warehouse) -> DataFrame:
    """Union the three dimensions into location, route code, route name and date columns."""
    dimensions = read_stored_dimensions(warehouse)
    renamed_dfs = {
        "shelter_corridors": dimensions.shelters.toDF(
            "lokasi_var", "route_code", "route_name"
        ),
        "bus_assignments": dimensions.assignments.toDF(
            "tanggal_realisasi", "lokasi_var", "route_code"
        ),
        "routes": dimensions.routes,
    }
    return union_with_label("dimension", renamed_dfs)


def union_reports(warehouse: Warehouse) -> DataFrame:
    """Union the three reports, with the card type, fare or route code as ``group_value``."""

    def read_report(report: Report) -> DataFrame:
        _, group_column, _ = report.table.key
        report_df = warehouse.read(report.table).withColumnRenamed(
            group_column, "group_value"
        )
        return conform_to_schema(report_df, _REPORT_ROW_SCHEMA)

    return union_with_label(
        "report", {report.name: read_report(report) for report in REPORTS}
    )


def bronze_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return Bronze row counts and fare totals per run, feed and day, regardless of tap status."""
    grouped = warehouse.read(BRONZE).groupBy("etl_run_id", "sumber", "tanggal")
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("fare_int").alias("fare_total")
    )


def layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, successful tap count and revenue per layer and run id."""

    def read_layer(table: Table, tap_count: Column, amount: Column) -> DataFrame:
        layer_df = warehouse.read(table).select(
            "etl_run_id", tap_count.cast("long"), amount
        )
        return layer_df.toDF("etl_run_id", "taps", "amount")

    success_flag = F.col("is_pelanggan")
    fare = F.col("fare_int")
    measures = F.col("jumlah_pelanggan"), F.col("total_amount")
    layers = {
        "bronze": read_layer(BRONZE, is_success(), F.when(is_success(), fare)),
        "silver": read_layer(SILVER, success_flag, F.when(success_flag, fare)),
        **{
            f"gold_{report.name}": read_layer(report.table, *measures)
            for report in REPORTS
        },
    }
    grouped = union_with_label("layer", layers).groupBy("layer", "etl_run_id")
    return grouped.agg(
        F.count("*").alias("row_count"),
        sum_or_zero("taps").alias("successful_taps"),
        sum_or_zero("amount").alias("amount"),
    )


def stage_counts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Return the row counts recorded by each stage of a run as a DataFrame."""
    counts = read_row_counts(warehouse, run_id).items()
    return create_local_dataframe(
        warehouse.spark, counts, "stage string, row_count bigint"
    )
