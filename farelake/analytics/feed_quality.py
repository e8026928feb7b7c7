"""Data quality checks on the source feeds: columns, duplicates, ingestion lag and corrections."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import interval, whole_seconds
from farelake.functions.parsing import is_beyond_int
from farelake.functions.text import empty_to_null
from farelake.operators.checks import key_violations, length_limit_violations
from farelake.operators.columns import union_with_label, sum_or_zero, filter_not_null
from farelake.operators.quantiles import exact_percentiles
from farelake.plans.bronze import BUS, SHELTER
from farelake.schemas import Table
from farelake.session import checkpoint, create_local_dataframe


def find_key_violations(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find null and duplicate values in named single-column keys. Empty strings count as null."""
    all_keys = union_with_label(
        "table_name", {name: df.toDF("key") for name, df in key_dfs.items()}
    )
    all_keys = all_keys.withColumn("key_value", empty_to_null(F.col("key")))
    return key_violations(all_keys, ["table_name", "key_value"])


def check_column_limits(records: DataFrame, table: Table) -> DataFrame:
    """Count a file's values that exceed the table's type limits, per string and integer column."""
    checks = length_limit_violations(table.text_limits)
    checks |= {
        name: is_beyond_int(F.col(name)) for name in table.columns_of_type("int")
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name) != "").alias("filled"),
            F.count_if(exceeds_limit).alias("violations"),
            F.coalesce(F.max(F.length(name)), F.lit(0)).alias("longest"),
        )
        for name, exceeds_limit in checks.items()
    ]
    return records.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and top value frequency.

    All columns share one scan and one large shuffle. Values are unpivoted into one slot column per
    data type, so nothing is cast to string.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    slots = [f"slot_{i}" for i in range(len(dtypes))]

    def build_stack_row(position: int, name: str, column_type: str) -> str:
        values = (
            f"`{name}`" if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in dtypes
        )
        return f"{position}, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(position, *column) for position, column in enumerate(df.dtypes)
    )
    stacked = df.selectExpr(f"stack({len(df.columns)}, {stack_args})").toDF(
        "position", *slots
    )
    frequencies = stacked.groupBy("position", *slots).count()
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slots))
    count = F.col("count")
    profile = frequencies.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(~is_null, count)).alias("top_count"),
    )
    schema = "position int, column_name string"
    column_names = create_local_dataframe(
        df.sparkSession, enumerate(df.columns), schema
    )
    return column_names.join(profile, "position", "left").drop("position").fillna(0)


def diff_source_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserted, deleted and updated taps of a source table, with the changed columns."""
    joined = before.alias("old").join(
        after.alias("new"), F.expr("old.uuid = new.uuid"), "full"
    )
    value_columns = [name for name in before.columns if name != "uuid"]
    changed_columns = F.concat_ws(
        ",", *(F.when(_is_distinct_from(name), name) for name in value_columns)
    )
    is_inserted = F.col("old.uuid").isNull()
    is_deleted = F.col("new.uuid").isNull()
    tap_time = F.when(is_deleted, F.col("old.waktu_transaksi")).otherwise(
        F.col("new.waktu_transaksi")
    )
    return joined.select(
        F.coalesce("new.uuid", "old.uuid").alias("uuid"),
        F.when(is_inserted, "new")
        .when(is_deleted, "gone")
        .otherwise("changed")
        .alias("change_type"),
        F.when(~is_inserted & ~is_deleted, changed_columns).alias("changed_columns"),
        F.to_date(tap_time).alias("tanggal"),
    ).filter("changed_columns IS DISTINCT FROM ''")


def find_ignored_corrections(stored: DataFrame, resent: DataFrame) -> DataFrame:
    """Count, per day, the changes in resent clean taps that the partial Silver merge ignores."""
    fare_change = F.expr("coalesce(new.fare_int, 0L) - coalesce(old.fare_int, 0L)")
    joined = stored.alias("old").join(resent.alias("new"), "uuid")
    return joined.groupBy("old.tanggal").agg(
        F.count("*").alias("resent_taps"),
        F.count_if(_is_distinct_from("fare_int")).alias("fare_changed"),
        F.count_if(_is_distinct_from("tanggal")).alias("day_changed"),
        F.count_if(_is_distinct_from("lokasi_var")).alias("location_changed"),
        F.count_if(_is_distinct_from("card_type_var")).alias("card_type_changed"),
        sum_or_zero(F.when(F.col("new.is_pelanggan"), fare_change)).alias(
            "amount_missed"
        ),
    )


def find_cross_feed_duplicates(
    bus_taps: DataFrame, shelter_taps: DataFrame
) -> DataFrame:
    """Report taps in both feeds: which record Silver keeps, why, and whether a success is lost."""
    bus_time = F.col("bus.insert_on_dtm")
    shelter_time = F.col("shelter.insert_on_dtm")
    keeps_bus = F.coalesce(bus_time <= shelter_time, shelter_time.isNull())
    decided_by = (
        F.when(bus_time.eqNullSafe(shelter_time), "tie")
        .when(bus_time != shelter_time, "earlier")
        .otherwise("only_time")
    )
    bus_succeeded = F.col("bus.is_pelanggan").eqNullSafe(True)
    shelter_succeeded = F.col("shelter.is_pelanggan").eqNullSafe(True)
    duplicates = bus_taps.alias("bus").join(shelter_taps.alias("shelter"), "uuid")
    return duplicates.select(
        "uuid",
        F.when(keeps_bus, BUS.name).otherwise(SHELTER.name).alias("kept_sumber"),
        decided_by.alias("decided_by"),
        _is_distinct_from("status_var", "bus", "shelter").alias("status_differs"),
        _is_distinct_from("fare_int", "bus", "shelter").alias("fare_differs"),
        ((bus_succeeded != shelter_succeeded) & (bus_succeeded != keeps_bus)).alias(
            "success_lost"
        ),
    )


def ingest_lag(landed_taps: DataFrame) -> DataFrame:
    """Summarise the lag from tap to source insert per feed and tap day, scanning the input once."""
    group_keys = ["sumber", "tanggal"]
    lag = whole_seconds(F.col("insert_on_dtm") - F.col("waktu_transaksi"))
    lags = filter_not_null(landed_taps, "waktu_transaksi").withColumn("lag", lag)
    late_arrivals = F.count_if(F.to_date("insert_on_dtm") > F.col("tanggal")).alias(
        "later_day"
    )
    histogram = checkpoint(
        lags.groupBy(*group_keys, "lag").agg(F.count("*").alias("taps"), late_arrivals)
    )
    counts = histogram.groupBy(*group_keys).agg(
        F.sum("taps").alias("taps"),
        F.expr("sum(IF(lag IS NULL, taps, 0)) AS unknown_lag"),
        F.expr("sum(IF(lag < 0, taps, 0)) AS negative_lag"),
        F.sum("later_day").alias("later_day"),
    )
    percentile_levels = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    percentiles = exact_percentiles(
        histogram, group_keys, "lag", percentile_levels, weight="taps"
    )
    return counts.join(percentiles, group_keys, "left").drop("value_count")


def has_reset_clock() -> Column:
    """Return true if a tap's timestamp is more than a year before its ingestion time."""
    return F.col("insert_on_dtm") - F.col("waktu_transaksi") > interval(
        timedelta(days=365)
    )


def find_clock_faults(landed_taps: DataFrame) -> DataFrame:
    """Find, per ingestion date, readers whose impossible timestamps put taps on the wrong day.

    A clock is *ahead* if a tap's timestamp is after its ingestion time, and was *reset* if it is
    more than a year earlier. The input must include ``terminal_name_var``.
    """
    clock_skew = F.col("waktu_transaksi") - F.col("insert_on_dtm")
    is_ahead = clock_skew > interval(timedelta(0))
    by_reader_day = filter_not_null(
        landed_taps, "waktu_transaksi", "insert_on_dtm"
    ).groupBy(
        "sumber",
        "lokasi_var",
        "terminal_name_var",
        F.to_date("insert_on_dtm").alias("arrival_day"),
    )
    return by_reader_day.agg(
        F.count("*").alias("taps"),
        F.count_if(is_ahead).alias("ahead_taps"),
        whole_seconds(F.max(F.when(is_ahead, clock_skew))).alias("max_ahead_seconds"),
        F.count_if(has_reset_clock()).alias("reset_taps"),
    ).filter("ahead_taps + reset_taps > 0")


def _is_distinct_from(
    name: str, left_alias: str = "old", right_alias: str = "new"
) -> Column:
    return F.expr(f"{left_alias}.{name} IS DISTINCT FROM {right_alias}.{name}")
