"""Test the batch jobs on hand-written rows. The corrupted fields are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from farelake.jobs import gold as gold_job
from farelake.jobs.daily import run_daily
from farelake.jobs.dimensions import (
    DimensionFiles,
    refresh_dimensions,
    read_stored_dimensions,
)
from farelake.jobs.gold import BY_CARD_TYPE, BY_ROUTE
from farelake.jobs.inventory import layer_totals, union_reports
from farelake.jobs.seed import SeedCounts, get_quarantine_table, seed_sources
from farelake.plans.bronze import BUS, SHELTER
from farelake.plans.run import Run
from farelake.queries import warehouse as queries
from farelake.schemas import (
    AUDIT_COLUMNS,
    BRONZE,
    BUS_SOURCE,
    ROUTE_REPORT,
    SILVER,
)
from farelake.sources.csv_files import MalformedFile, MissingColumns
from farelake.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import as_record, tap, write_csv_file, write_dimension_files

MINUTES_PER_DAY = 24 * 60
LOAD_TIME = datetime(2024, 3, 9, 0, 0, 7, 250_000)


@pytest.fixture
def files(tmp_path) -> DimensionFiles:
    return write_dimension_files(tmp_path)


def read_stored_rows(warehouse, table, *columns):
    return collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.root).read(table).select(*columns)
    )


def read_exported_lines(export_dir, file_name):
    (part_file,) = Path(export_dir, file_name).glob("*.csv")
    return part_file.read_text(encoding="utf-8").splitlines()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_seeding_overwrites_table_and_quarantines_invalid_rows(
    warehouse, tmp_path, settings, adaptive
):
    settings("spark.sql.adaptive.enabled", adaptive)

    def seed(*rows):
        header = sorted(BUS_SOURCE.columns)
        path = write_csv_file(
            tmp_path / f"{len(rows)}.csv", header, map(as_record, rows)
        )
        return seed_sources(warehouse, {BUS: path})[BUS]

    seed(tap("earlier load"))
    counts = seed(
        tap("a", fare_int="32e2", gate_in_boo=" f", card_type_var=" x "),
        tap("b", fare_int="unread", gate_in_boo=None, card_type_var=""),
        tap("twin"),
        tap("twin", waktu_transaksi="soon"),
        tap(None),
        tap("c", insert_on_dtm="soon", fare_int="1.5"),
        tap("d", fare_int="1.5"),
        tap("e", p_latitude_flo="no fix"),
        tap("f", status_var="SUCCESS"),
    )
    assert counts == SeedCounts(loaded=2, rejected=7)
    assert read_stored_rows(
        warehouse, BUS_SOURCE, "uuid", "fare_int", "gate_in_boo", "card_type_var"
    ) == [
        ("a", 3200, False, " x "),
        ("b", None, True, None),
    ]
    assert read_stored_rows(
        warehouse, get_quarantine_table(BUS), "uuid", "fare_int", "reason"
    ) == [
        ("c", "1.5", "bad_time"),
        ("d", "1.5", "bad_integer"),
        ("e", "3500", "bad_coordinate"),
        ("f", "3500", "too_long"),
        ("twin", "3500", "repeated_key"),
        ("twin", "3500", "repeated_key"),
        (None, "3500", "null_key"),
    ]


def test_one_invalid_file_leaves_source_tables_unchanged(warehouse, tmp_path):
    valid_path = write_csv_file(tmp_path / "bus.csv", ["uuid"], [["a"]])
    headerless_path = write_csv_file(
        tmp_path / "shelter.csv", ["a", "2024-03-04 08:00:00"], []
    )
    with pytest.raises(MissingColumns):
        seed_sources(warehouse, {BUS: valid_path, SHELTER: headerless_path})
    assert read_stored_rows(warehouse, BUS_SOURCE, "uuid") == []


@pytest.mark.parametrize("multiline", [True, False])
def test_wrong_field_count_is_quarantined_or_raises_in_strict_mode(
    warehouse, tmp_path, multiline
):
    path = tmp_path / "bus.csv"
    path.write_text(
        'uuid,fare_int,status_var\na,3500,S\nb,35\nc,3500,S,x\nd,"3,5",\ne,3"5,S\n'
    )
    with pytest.raises(MalformedFile, match="bus.csv has 2 records"):
        seed_sources(warehouse, {BUS: str(path)}, multiline, strict=True)
    assert read_stored_rows(warehouse, BUS_SOURCE, "uuid") == []

    assert seed_sources(warehouse, {BUS: str(path)}, multiline)[BUS] == SeedCounts(
        3, 2, 2
    )
    assert read_stored_rows(warehouse, BUS_SOURCE, "uuid") == [("a",), ("d",), ("e",)]
    assert read_stored_rows(
        warehouse, get_quarantine_table(BUS), "malformed_text", "reason"
    ) == [
        ("b,35", "malformed"),
        ("c,3500,S,x", "malformed"),
    ]


@pytest.mark.parametrize(
    "records", ['"b,S\nc,S\n', 'b,"S\nc,S\n', 'b,"S\nc,"S"\nd,S\n', '"b,S\nc,S\n"d,S\n']
)
def test_unclosed_quote_raises_and_leaves_table_unchanged(warehouse, tmp_path, records):
    seed_sources(
        warehouse, {BUS: write_csv_file(tmp_path / "good.csv", ["uuid"], [["old"]])}
    )
    path = tmp_path / "broken.csv"
    path.write_text(f"uuid,status_var\na,S\n{records}")
    with pytest.raises(
        MalformedFile, match="broken.csv has a quote that is never closed"
    ):
        seed_sources(warehouse, {BUS: str(path)})
    assert read_stored_rows(warehouse, BUS_SOURCE, "uuid") == [("old",)]


def test_malformed_dimension_file_aborts_refresh(warehouse, files):
    Path(files.routes).write_text("route_code,route_name\n1,One, express\n")
    with pytest.raises(MalformedFile, match="1 records"):
        refresh_dimensions(warehouse, files, Run("1"))
    assert not warehouse.tables()


def test_dimensions_are_cleaned_and_fully_overwritten(warehouse, files):
    refresh_dimensions(warehouse, files, Run("1"))
    counts = refresh_dimensions(warehouse, files, Run("2"))
    assert counts.pop("unreadable_dates") == 1
    assert counts == {"routes": 4, "shelter_corridors": 2, "bus_assignments": 4}
    assert collect_sorted_rows(read_stored_dimensions(warehouse).assignments) == [
        (date(2024, 3, 1), "ABC1234", "2"),
        (date(2024, 4, 1), "ABC1234", " 2"),
        (date(2024, 4, 2), "ABC1234", "11"),
        (None, "ABC1234", "2"),
    ]


def test_bronze_loads_all_rows_with_same_run_id_and_load_time(spark, awkward_dir):
    run_id = "manual__2024-04-15T09:30:00+00:00 {a/b}%41"
    bronze = queries.bronze_load_run(spark, awkward_dir, run_id)
    assert_matches_sql(
        bronze.drop(*AUDIT_COLUMNS), queries.LANDED_TAPS_SQL, awkward_dir
    )
    ((stored_run_id, load_time),) = collect_sorted_rows(
        bronze.select(*AUDIT_COLUMNS).distinct()
    )
    assert stored_run_id == run_id and load_time is not None


def test_initial_silver_load_writes_one_clean_row_per_tap(spark, awkward_dir):
    silver = queries.silver_first_run(spark, awkward_dir).filter(
        "etl_loaded_at IS NOT NULL"
    )
    assert_matches_sql(
        silver.drop("etl_loaded_at"), queries.CLEAN_TAPS_SQL, awkward_dir
    )


def test_daily_run_counts_and_exports_every_join_match(
    warehouse, dataset, files, tmp_path
):
    feeds = dataset(
        bus_taps=[tap("a"), tap("b", no_body_var="ABC1234 "), tap("c", status_var="s")],
        shelter_taps=[tap("a"), tap("d"), tap("e", gate_in_boo=False, fare_int=None)],
    ).feeds()
    export_dir = str(tmp_path / "exports")
    counts = run_daily(warehouse, Run("day 1", LOAD_TIME), files, export_dir, feeds)
    audit_fields = "day 1,2024-03-09 00:00:07.250000"
    assert read_exported_lines(export_dir, BY_ROUTE.file_name) == [
        ",".join(ROUTE_REPORT.columns),
        f"2024-03-04,11, Eleven,True,1,3500,{audit_fields}",
        f'2024-03-04,2,"Two, ""fast""",False,1,,{audit_fields}',
        f'2024-03-04,2,"Two, ""fast""",True,3,10500,{audit_fields}',
    ]
    assert counts == {
        **{"extract_bus": 3, "extract_shelter": 3, "bronze": 6, "silver": 5},
        **{"routes": 4, "shelter_corridors": 2, "bus_assignments": 4},
        **{"export_card_type": 2, "export_fare": 1, "export_route": 3},
    }


def test_run_can_be_retried_after_gold_failure(
    spark, warehouse, dataset, files, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "exports")

    def run_pipeline(run_id, *tap_ids):
        run_warehouse = Warehouse(spark, warehouse.root)
        feeds = dataset(shelter_taps=map(tap, tap_ids)).feeds()
        run_daily(run_warehouse, Run(run_id, LOAD_TIME), files, export_dir, feeds)

    def read_published_counts():
        reports = union_reports(Warehouse(spark, warehouse.root))
        counts = {
            count
            for (count,) in collect_sorted_rows(reports.select("jumlah_pelanggan"))
        }
        return (
            counts,
            read_exported_lines(export_dir, BY_CARD_TYPE.file_name)[1].split(",")[3],
        )

    def fail_route_upsert(table, incoming, key, upsert=gold_job.upsert):
        if "route_code" in key:
            raise OSError("lost the cluster")
        return upsert(table, incoming, key)

    run_pipeline("1", "a")
    with monkeypatch.context() as patched, pytest.raises(OSError, match="lost"):
        patched.setattr(gold_job, "upsert", fail_route_upsert)
        run_pipeline("2", "a", "b")
    assert read_published_counts() == ({1}, "1")

    run_pipeline("2", "a", "b")
    assert read_published_counts() == ({2}, "2")
    assert read_stored_rows(warehouse, BRONZE, "etl_run_id", "uuid") == [
        ("1", "a"),
        ("2", "a"),
        ("2", "b"),
    ]
    assert read_stored_rows(warehouse, SILVER, "etl_run_id", "uuid") == [
        ("2", "a"),
        ("2", "b"),
    ]
    layers = "bronze", "gold_card_type", "gold_fare", "gold_route", "silver"
    assert collect_sorted_rows(layer_totals(Warehouse(spark, warehouse.root))) == [
        ("bronze", "1", 1, 1, 3500),
        *((layer, "2", 1 if "gold" in layer else 2, 2, 7000) for layer in layers),
    ]
