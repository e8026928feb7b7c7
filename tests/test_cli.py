"""Test the CLI end to end, from input files to exported reports."""

from pathlib import Path

import pytest

from farelake import cli
from farelake.schemas import BUS_SOURCE, SHELTER_SOURCE
from farelake.sources.jdbc import session_database
from tests.compare import collect_sorted_rows
from tests.datasets import as_record, tap, write_csv_file, write_dimension_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_daily_run_exports_reports_unless_strict_validation_fails(spark, tmp_path):
    warehouse_dir, export_dir, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "exports", "result")
    )
    records = map(as_record, [tap("a"), tap("b", fare_int="unread")])
    taps_path = write_csv_file(
        tmp_path / "taps.csv", list(SHELTER_SOURCE.columns), records
    )
    dimension_args = [
        f"--{name}={path}"
        for name, path in vars(write_dimension_files(tmp_path)).items()
    ]
    daily_args = [
        "daily",
        "--warehouse",
        warehouse_dir,
        "--run-id",
        "1",
        "--export-dir",
        export_dir,
        *dimension_args,
    ]

    assert cli.main(["seed", "--warehouse", warehouse_dir, "--shelter", taps_path]) == 0
    assert cli.main([*daily_args, "--strict"]) == 1
    assert not Path(export_dir).exists()
    assert cli.main(daily_args) == 0
    assert len(list(Path(export_dir).glob("output_by_*.csv"))) == 3

    query = (
        "SELECT card_type_var, jumlah_pelanggan, total_amount FROM cube_by_card_type"
    )
    assert (
        cli.main(["sql", "--warehouse", warehouse_dir, query, "--output", output_dir])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [("Blue", 2, 3500)]


def test_stage_and_maintenance_commands_run_individually(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    run_args = [*warehouse_args, "--run-id", "1"]
    records = [as_record(tap("a"))]
    taps_path = write_csv_file(
        tmp_path / "taps.csv", list(SHELTER_SOURCE.columns), records
    )
    requests_path = write_csv_file(
        tmp_path / "requests.csv", ["card_number_var"], [["001"]]
    )
    dimension_args = [
        f"--{name}={path}"
        for name, path in vars(write_dimension_files(tmp_path)).items()
    ]
    assert cli.main(["seed", *warehouse_args, "--shelter", taps_path]) == 0
    assert cli.main(["silver", *run_args]) == 1
    for command in (
        ["bronze", *run_args, *dimension_args],
        ["silver", *run_args],
        ["gold", *run_args],
        ["dimensions", *run_args, *dimension_args],
        [
            "backfill",
            *warehouse_args,
            "--run-id=fix",
            "--first-day=2024-03-04",
            "--last-day=2024-03-04",
        ],
        ["archive", *warehouse_args, "--keep-runs=0"],
        ["erase", *warehouse_args, "--requests", requests_path],
    ):
        assert cli.main(command) == 0

    leftover_dirs = capsys.readouterr().out.split()
    assert leftover_dirs and all(
        Path(directory).is_dir() for directory in leftover_dirs
    )
    query = (
        "SELECT card_number_var, route_code, etl_run_id FROM tap_history, cube_by_route"
    )
    cli.main(["sql", *warehouse_args, query, "--output", str(tmp_path / "result")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (None, "2", "fix")
    ]


def test_reads_sources_and_writes_reports_over_jdbc(spark, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    records = [as_record(tap("a"))]
    taps_path = write_csv_file(
        tmp_path / "taps.csv", list(SHELTER_SOURCE.columns), records
    )
    dimension_args = [
        f"--{name}={path}"
        for name, path in vars(write_dimension_files(tmp_path)).items()
    ]
    cli.main(["init", *warehouse_args])
    cli.main(["seed", *warehouse_args, "--shelter", taps_path])
    with session_database(spark) as database:
        common_args = [*warehouse_args, "--jdbc-url", database.url]
        cli.main(
            ["copy", *common_args, "--tables", BUS_SOURCE.name, SHELTER_SOURCE.name]
        )
        cli.main(
            [
                "daily",
                *common_args,
                "--run-id=1",
                f"--export-dir={tmp_path}/exports",
                *dimension_args,
            ]
        )
        cli.main(["copy", *common_args])
        report_df = spark.read.jdbc(database.url, "cube_by_route")
        assert collect_sorted_rows(report_df.select("route_code", "total_amount")) == [
            ("2", 3500)
        ]


def test_queries_are_listed_and_run_by_name(dataset, capsys):
    cli.main(["list"])
    assert "double_charges" in capsys.readouterr().out
    data = dataset(bus_taps=[tap("paid"), tap("paid again", 0.5)])
    cli.main(["query", "double_charges", "--data", data.folder])
    assert "paid again" in capsys.readouterr().out


def test_export_fails_when_warehouse_does_not_exist(tmp_path):
    path_args = [
        "--warehouse",
        str(tmp_path / "typo"),
        "--export-dir",
        str(tmp_path / "exports"),
    ]
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["export", "--run-id", "1", *path_args])
