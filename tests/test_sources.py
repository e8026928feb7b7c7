"""Tests for the warehouse, CSV and JDBC sources. The edge-case strings are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.queries.dataset import Dataset
from farelake.schemas import BUS_SOURCE, ROUTES, WAREHOUSE_TABLES, Table
from farelake.session import create_local_dataframe
from farelake.sources import csv_files
from farelake.sources.jdbc import session_database
from farelake.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import write_csv_file

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", {"id": "bigint"})
BY_DAY = Table("by_day", {"day": "date", "label": "string"}, partition_day="day")
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)

EDGE_CASE_STRINGS = [
    " a ",
    "a,b",
    'a "b"',
    '"',
    "a\nb",
    "a\rb",
    "a\r\nb",
    "#a",
    "a\\",
    '\\"',
    "é😀",
    "\t",
]


def reopened(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_create_missing_creates_empty_typed_tables_idempotently(spark, warehouse):
    assert warehouse.create_missing(WAREHOUSE_TABLES) == list(WAREHOUSE_TABLES)
    for table in WAREHOUSE_TABLES:
        assert dict(warehouse.read(table).dtypes) == table.types
    warehouse.replace(ROUTES, create_local_dataframe(spark, [("1", "One")], ROUTES.ddl))
    assert reopened(warehouse).create_missing(WAREHOUSE_TABLES) == []
    assert collect_sorted_rows(reopened(warehouse).read(ROUTES)) == [("1", "One")]


def test_staged_rows_are_invisible_until_published(spark, warehouse):
    previous_snapshot = warehouse.replace(NUMBERS, spark.range(1))
    staged = warehouse.stage(NUMBERS, spark.range(5)), warehouse.stage(
        OTHERS, spark.range(3)
    )
    assert [reopened(warehouse).read(table).count() for table in (NUMBERS, OTHERS)] == [
        1,
        0,
    ]
    warehouse.publish(*staged)
    assert [reopened(warehouse).read(table).count() for table in (NUMBERS, OTHERS)] == [
        5,
        3,
    ]
    assert previous_snapshot.count() == 1
    assert len(warehouse.folders_in_use()) == 2


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            NUMBERS, spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert reopened(warehouse).read(NUMBERS).count() == 2


def test_only_specified_partitions_are_overwritten_and_read(spark, warehouse):
    rows = [(FIRST, "kept"), (SECOND, "emptied"), (None, "old")]
    warehouse.replace(BY_DAY, create_local_dataframe(spark, rows, BY_DAY.ddl))
    updates_df = create_local_dataframe(
        spark, [(FIRST, "added"), (None, "new")], BY_DAY.ddl
    )
    warehouse.publish(
        warehouse.stage(BY_DAY, updates_df, replacing=["2024-03-02", "unknown"])
    )
    assert collect_sorted_rows(warehouse.read(BY_DAY)) == [
        (FIRST, "added"),
        (FIRST, "kept"),
        (None, "new"),
    ]
    assert len(warehouse.read(BY_DAY, ["unknown"]).inputFiles()) == 1


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    second_writer = reopened(warehouse)
    third_writer = reopened(warehouse)
    warehouse.replace(NUMBERS, spark.range(1))
    second_writer.replace(OTHERS, spark.range(2))
    with pytest.raises(ConcurrentModificationError, match="numbers"):
        third_writer.replace(NUMBERS, spark.range(3))
    assert [reopened(warehouse).read(table).count() for table in (NUMBERS, OTHERS)] == [
        1,
        2,
    ]


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = ["note", "route_name", "route_code"]
    rows = [("x", 'A, "b"', "05"), ("", "", "")]
    path = write_csv_file(tmp_path / "routes.csv", header, rows)
    assert collect_sorted_rows(csv_files.read_csv(spark, path, ROUTES)) == [
        ("05", 'A, "b"'),
        (None, None),
    ]


def test_csv_header_ignores_byte_order_mark(spark, tmp_path):
    path = tmp_path / "routes.csv"
    path.write_text("route_code,route_name\n1,One\n", encoding="utf-8-sig")
    assert collect_sorted_rows(csv_files.read_csv(spark, str(path), ROUTES)) == [
        ("1", "One")
    ]


def test_missing_csv_columns_are_null_unless_required(spark, tmp_path):
    path = write_csv_file(tmp_path / "routes.csv", ["route_code"], [["1"]])
    assert collect_sorted_rows(csv_files.read_csv(spark, path, ROUTES)) == [("1", None)]
    with pytest.raises(csv_files.MissingColumns, match="route_name"):
        csv_files.read_csv(spark, path, ROUTES, required=("route_name",))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_edge_case_strings_round_trip_through_csv(spark, tmp_path, line_end):
    rows = sorted(zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS)))
    output_dir = str(tmp_path / "out")
    assert csv_files.write_csv(
        create_local_dataframe(spark, rows, ROUTES.ddl), output_dir, line_end
    ) == len(rows)
    assert collect_sorted_rows(csv_files.read_csv(spark, output_dir, ROUTES)) == rows


def test_csv_part_files_are_read_as_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 4)
    output_dir = str(tmp_path / "out")
    csv_files.write_csv(
        spark.range(0, 30, 1, 3).withColumn("text", F.lit("a\nb")), output_dir
    )
    assert len(list(Path(output_dir).glob("*.csv"))) == 9
    expected = ["id,text", *(f'{row_id},"a\nb"' for row_id in range(30))]
    assert collect_sorted_rows(csv_files.read_csv_records(spark, output_dir)) == list(
        enumerate(expected)
    )


def test_jdbc_reload_reads_back_without_duplicates_for_any_connection_count(
    spark, awkward_dir
):
    taps = Dataset(spark, awkward_dir).table("bus_taps")
    with session_database(spark) as database:
        database.replace_rows(BUS_SOURCE, taps)
        database.replace_rows(BUS_SOURCE, taps)
        for connections in (1, 3, 20):
            extracted_df = replace(database, connections=connections).read(
                spark, BUS_SOURCE
            )
            assert_matches_sql(extracted_df, "FROM bus_taps", awkward_dir)


def test_jdbc_partitions_are_balanced_for_ids_with_common_prefix(spark):
    ids = spark.range(256).selectExpr("format_string('TX-%02x0000', id) AS uuid")
    with session_database(spark) as database:
        database.replace_rows(BUS_SOURCE, ids)
        partition_counts = (
            database.read(spark, BUS_SOURCE).groupBy(F.spark_partition_id()).count()
        )
        assert collect_sorted_rows(partition_counts) == [
            (partition_id, 64) for partition_id in range(4)
        ]
