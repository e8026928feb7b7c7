"""Test partitioning and the number of full-row shuffles in a Silver merge."""

from datetime import timedelta

from farelake.jobs.silver import merge_landed
from farelake.operators import layout
from farelake.plans.bronze import union_feeds
from farelake.plans.run import Run
from farelake.schemas import SILVER
from tests.compare import recorded_plans, collect_sorted_rows, count_shuffles
from tests.datasets import MONDAY, tap

MINUTES_PER_DAY = 24 * 60


def test_merge_shuffles_existing_taps_once_regardless_of_resent_count(
    spark, warehouse, dataset, fixed_plans, as_if_large
):
    def merge(run_id, *taps):
        merge_landed(
            warehouse, union_feeds(dataset(bus_taps=taps).feeds()), Run(run_id)
        )

    merge("1", tap("a"), tap("b"), tap("c", waktu_transaksi=None), tap("d"))
    with recorded_plans(spark) as plans:
        merge(
            "2",
            tap("a"),
            tap("b", MINUTES_PER_DAY, status_var="F"),
            tap("c"),
            tap("e", MINUTES_PER_DAY),
        )

    monday = MONDAY.date()
    merged = warehouse.read(SILVER).select(
        "uuid", "tanggal", "is_pelanggan", "etl_run_id"
    )
    assert collect_sorted_rows(merged) == [
        ("a", monday, True, "2"),
        ("b", monday, False, "2"),
        ("c", None, True, "2"),
        ("d", monday, True, "1"),
        ("e", monday + timedelta(days=1), True, "2"),
    ]
    assert count_shuffles("is_incoming", plans) == 1
    assert not any("REBALANCE" in plan for plan in plans)


def test_new_taps_clustered_by_day_are_written_without_rebalance(
    spark, warehouse, dataset
):
    feeds = dataset(
        bus_taps=[tap("a"), tap("b", MINUTES_PER_DAY)], shelter_taps=[tap("b")]
    ).feeds()
    with recorded_plans(spark) as plans:
        merge_landed(warehouse, union_feeds(feeds), Run("1"))
    assert not any("REBALANCE" in plan for plan in plans)
    assert dict(
        collect_sorted_rows(warehouse.read(SILVER).select("uuid", "sumber"))
    ) == {
        "a": "BUS",
        "b": "HALTE",
    }


def test_layout_producing_many_small_files_is_not_clustered_by_day(spark):
    df = spark.range(0, 64, 1, 8).selectExpr(
        "id DIV 8 AS gathered", "id % 8 AS scattered"
    )
    assert layout.is_clustered_by_day(
        df, "gathered"
    ) and not layout.is_clustered_by_day(df, "scattered")


def test_only_large_day_partitions_are_split_into_buckets(spark):
    df = spark.range(600_000).selectExpr("id", "IF(id < 10, 1, NULL) AS day")
    bucketed_df = layout.repartition_by_day_bucket(
        df.filter("id < 100"), "day", "id", sized_like=df
    )
    day_buckets = collect_sorted_rows(
        bucketed_df.select("day", layout.BUCKET_COLUMN).distinct()
    )
    assert day_buckets == [(1, 0), (None, 0), (None, 1), (None, 2)]
