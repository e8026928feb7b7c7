"""Tests for live tables: late-arriving taps and exactly-once batch processing after a crash."""

from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelake import streaming
from farelake.jobs.compaction import compact
from farelake.jobs.erasure import erase_cards
from farelake.plans.bronze import BUS, SHELTER, SOURCE_TABLES
from farelake.schemas import SHELTERS
from farelake.session import create_local_dataframe
from farelake.sources.warehouse import Warehouse
from farelake.streaming.live_table import LiveTable
from tests.compare import collect_sorted_rows
from tests.datasets import MONDAY, tap, write_table

MINUTES_PER_DAY = 24 * 60
MINUTES_TO_MIDNIGHT = 16 * 60


def timestamp_at(minutes):
    return MONDAY + timedelta(minutes=minutes)


@pytest.fixture
def inboxes(tmp_path_factory):
    return {feed: str(tmp_path_factory.mktemp("inbox")) for feed in SOURCE_TABLES}


@pytest.fixture
def deliver(warehouse, inboxes):
    """Return a helper that writes input taps, runs a stream to completion and reads its table."""
    file_ids = count()

    def run_stream(live_table, bus=(), shelter=()):
        for feed, rows in ((BUS, bus), (SHELTER, shelter)):
            if rows:
                path = Path(inboxes[feed], f"{next(file_ids)}.parquet")
                write_table(path, SOURCE_TABLES[feed], rows)
        live_table.start(warehouse, inboxes).awaitTermination()
        warehouse.refresh()
        return warehouse.read(live_table.table)

    return run_stream


def test_each_batch_is_ingested_once_as_separate_bronze_run(
    warehouse, inboxes, deliver
):
    for uuid in "ab":
        write_table(
            Path(inboxes[BUS], f"{uuid}.parquet"), SOURCE_TABLES[BUS], [tap(uuid)]
        )
    streaming.BRONZE_INGEST.start(
        warehouse, inboxes, files_per_batch=1
    ).awaitTermination()
    bronze_df = deliver(
        streaming.BRONZE_INGEST, shelter=[tap("a", waktu_transaksi=None)]
    )
    assert collect_sorted_rows(bronze_df.select("sumber", "uuid")) == [
        ("BUS", "a"),
        ("BUS", "b"),
        ("HALTE", "a"),
    ]
    assert bronze_df.select("etl_run_id").distinct().count() == 3


def test_batch_that_crashed_before_publish_is_applied_on_restart(deliver):
    def update_and_crash(*args):
        streaming.CORRIDOR_HOURLY.update(*args)
        raise OSError("lost the cluster")

    with pytest.raises(StreamingQueryException):
        deliver(
            replace(streaming.CORRIDOR_HOURLY, update=update_and_crash),
            shelter=[tap("a")],
        )
    assert collect_sorted_rows(deliver(streaming.CORRIDOR_HOURLY).select("taps")) == [
        (1,)
    ]


def test_batch_that_crashed_after_publish_is_not_reapplied(deliver, monkeypatch):
    def publish_and_crash(*args, publish=Warehouse.publish, **kwargs):
        publish(*args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Warehouse, "publish", publish_and_crash)
        deliver(streaming.CORRIDOR_HOURLY, shelter=[tap("a")])
    assert collect_sorted_rows(
        deliver(streaming.CORRIDOR_HOURLY, shelter=[tap("b")]).select("taps")
    ) == [(2,)]


def test_keyed_state_includes_batch_published_before_crash(deliver, monkeypatch):
    def publish_and_crash(*args, publish=Warehouse.publish, **kwargs):
        publish(*args, **kwargs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Warehouse, "publish", publish_and_crash)
        deliver(streaming.CARD_TYPE_TOTALS, shelter=[tap("a")])
    report = deliver(streaming.CARD_TYPE_TOTALS, bus=[tap("a", fare_int=1)])
    assert collect_sorted_rows(report.select("jumlah_pelanggan", "total_amount")) == [
        (1, 1)
    ]


def test_mismatched_checkpoint_fails_instead_of_skipping_files(
    deliver, tmp_path, monkeypatch
):
    deliver(streaming.BRONZE_INGEST, bus=[tap("a")])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="match"
    ):
        patched.setattr(
            LiveTable, "_checkpoint", lambda *_: str(tmp_path / "new checkpoint")
        )
        deliver(streaming.BRONZE_INGEST, bus=[tap("b")])
    assert collect_sorted_rows(deliver(streaming.BRONZE_INGEST).select("uuid")) == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    "name, may_read, may_rewrite",
    [
        ("silver", set(), set()),
        ("card-balances", set(), set()),
        ("card-type-report", {"2024-03-01"}, {"2024-03-01"}),
        ("card-sessions", {"2024-03-19", ""}, {""}),
        ("transfers", {"2024-03-18", "2024-03-19"}, set()),
        ("terminal-alerts", {"2024-03-18", "2024-03-19", "2024-03-20", ""}, set()),
    ],
)
def test_late_tap_reads_and_rewrites_only_affected_partitions(
    warehouse, deliver, monkeypatch, name, may_read, may_rewrite
):
    """The report is partitioned by month; the empty partition label is a small date index."""

    def list_folders():
        return {
            item
            for table in warehouse.tables()
            for item in warehouse.folders(table).items()
        }

    def spy_update(*args):
        with monkeypatch.context() as patched:
            patched.setattr(Warehouse, "_scan", spy_scan)
            return live_table.update(*args)

    def spy_scan(self, table, folder_names, *args, scan=Warehouse._scan):
        scanned_folders.update(folder_names)
        return scan(self, table, folder_names, *args)

    live_table = streaming.LIVE_TABLES[name]
    scanned_folders = set()
    bus_taps = [tap(f"bus {day}", day * MINUTES_PER_DAY) for day in range(30)]
    shelter_taps = [
        tap(f"{day}/{minute}", day * MINUTES_PER_DAY + minute, status_var=status)
        for day in range(30)
        for minute, status in enumerate("SFFFS")
    ]
    deliver(live_table, bus=bus_taps, shelter=shelter_taps)
    folders_before = list_folders()
    deliver(
        replace(live_table, update=spy_update),
        shelter=[tap("late", 15 * MINUTES_PER_DAY + 2.5)],
    )
    assert {
        partition for folder, partition in folders_before if folder in scanned_folders
    } == may_read
    assert {
        partition for _, partition in folders_before - list_folders()
    } == may_rewrite

    rows_before_compaction = collect_sorted_rows(warehouse.read(live_table.table))
    compact(warehouse, max_folders=1)
    assert set(warehouse.partitions(live_table.table).values()) == {1}
    assert (
        collect_sorted_rows(warehouse.read(live_table.table)) == rows_before_compaction
    )


def test_compaction_rewrites_only_partitions_with_superseded_taps(warehouse, deliver):
    deliver(
        streaming.SILVER_UPSERT,
        shelter=[tap("a"), tap("b", MINUTES_PER_DAY), tap("c", MINUTES_PER_DAY)],
    )
    compact(warehouse)
    folders_before = warehouse.folders(streaming.SILVER_UPSERT.table).items()
    deliver(
        streaming.SILVER_UPSERT,
        bus=[tap("a", 3 * MINUTES_PER_DAY), tap("b", -MINUTES_PER_DAY)],
    )
    compact(warehouse)
    table = streaming.SILVER_UPSERT.table
    assert [day for _, day in folders_before & warehouse.folders(table).items()] == [
        "2024-03-04"
    ]
    compacted_df = warehouse.read(table).select("uuid", "sumber")
    assert collect_sorted_rows(compacted_df) == [
        ("a", "HALTE"),
        ("b", "BUS"),
        ("c", "HALTE"),
    ]


def test_stream_does_not_reinsert_erased_card(spark, warehouse, deliver):
    deliver(
        streaming.CARD_BALANCES, shelter=[tap("a"), tap("b", card_number_var="002")]
    )
    erase_cards(warehouse, spark.sql("SELECT '001' AS card_number_var"))
    balances = deliver(streaming.CARD_BALANCES, bus=[tap("c", MINUTES_PER_DAY)])
    assert collect_sorted_rows(balances.select("card_number_var")) == [("002",)]


def test_upsert_replaces_entire_row_with_higher_priority_duplicate(deliver):
    deliver(streaming.SILVER_UPSERT, shelter=[tap("a", MINUTES_PER_DAY), tap("b")])
    taps = deliver(
        streaming.SILVER_UPSERT, bus=[tap("a", fare_int=1), tap("b", MINUTES_PER_DAY)]
    )
    assert collect_sorted_rows(
        taps.select("uuid", "lokasi_standardized", "tanggal", "fare_int")
    ) == [
        ("a", "ABC-123", MONDAY.date(), 1),
        ("b", "Harbour", MONDAY.date(), 3500),
    ]


def test_superseded_tap_is_retracted_from_report(deliver):
    initial_taps = [tap("a", MINUTES_PER_DAY), tap("b"), tap("c", fare_int=None)]
    assert deliver(streaming.CARD_TYPE_TOTALS, shelter=initial_taps).count() == 2
    report = deliver(
        streaming.CARD_TYPE_TOTALS, bus=[tap(uuid, status_var="F") for uuid in "ab"]
    )
    totals = report.select("tanggal", "jumlah_pelanggan", "total_amount")
    assert collect_sorted_rows(totals) == [(MONDAY.date(), 1, None)]


def test_corridor_hourly_counts_late_and_unmatched_taps(spark, warehouse, deliver):
    shelter_rows = [
        ("Harbour", "1", None),
        ("Harbour", "1", None),
        ("Harbour", "2", None),
    ]
    warehouse.replace(
        SHELTERS, create_local_dataframe(spark, shelter_rows, SHELTERS.ddl)
    )
    deliver(
        streaming.CORRIDOR_HOURLY,
        shelter=[tap("a", 59, insert_on_dtm=timestamp_at(120))],
    )
    next_batch = [
        tap("b", insert_on_dtm=timestamp_at(121), gate_in_boo=None),
        tap("c", shelter_name_var="Mill"),
    ]
    assert collect_sorted_rows(
        deliver(streaming.CORRIDOR_HOURLY, shelter=next_batch)
    ) == [
        ("1", MONDAY, 2, 1, 7000, 1),
        ("2", MONDAY, 2, 1, 7000, 1),
        (None, MONDAY, 1, 1, 3500, 0),
    ]


def test_each_tap_counts_in_three_sliding_windows_across_midnight(deliver):
    deliver(streaming.SHELTER_LOAD, shelter=[tap("a", MINUTES_TO_MIDNIGHT - 1)])
    shelter_load = deliver(
        streaming.SHELTER_LOAD,
        shelter=[tap("b", MINUTES_TO_MIDNIGHT, gate_in_boo=False)],
    )
    assert collect_sorted_rows(shelter_load.drop("shelter_name_var")) == [
        (timestamp_at(MINUTES_TO_MIDNIGHT - 15), 1, 0),
        (timestamp_at(MINUTES_TO_MIDNIGHT - 10), 1, 1),
        (timestamp_at(MINUTES_TO_MIDNIGHT - 5), 1, 1),
        (timestamp_at(MINUTES_TO_MIDNIGHT), 0, 1),
    ]


def test_late_tap_merges_into_multi_day_session(deliver):
    end_minute = 45 * 80
    long_session_taps = [
        tap(str(minute), minute) for minute in range(0, end_minute + 1, 45)
    ]
    isolated_taps = [tap("next", end_minute + 90), tap("alone", end_minute + 136)]
    assert (
        deliver(
            streaming.CARD_SESSIONS, shelter=long_session_taps + isolated_taps
        ).count()
        == 3
    )
    sessions = deliver(
        streaming.CARD_SESSIONS, bus=[tap("bridge", end_minute + 45, status_var=None)]
    )
    assert collect_sorted_rows(sessions) == [
        ("001", MONDAY, timestamp_at(end_minute + 90), 83, 1, 82),
        (
            "001",
            timestamp_at(end_minute + 136),
            timestamp_at(end_minute + 136),
            1,
            0,
            1,
        ),
    ]


def test_older_tap_does_not_overwrite_latest_balance(deliver):
    other_card = {"card_number_var": "002"}
    deliver(
        streaming.CARD_BALANCES,
        shelter=[tap("a", MINUTES_PER_DAY), tap("b", **other_card)],
    )
    balances = deliver(
        streaming.CARD_BALANCES,
        bus=[tap("z"), tap("c", 2 * MINUTES_PER_DAY, **other_card)],
    )
    assert collect_sorted_rows(balances.select("card_number_var", "uuid")) == [
        ("001", "a"),
        ("002", "c"),
    ]


def test_late_bus_entry_updates_next_day_transfer(deliver):
    def run_transfer_stream(**taps):
        transfers = deliver(streaming.BUS_TO_SHELTER_TRANSFERS, **taps)
        return collect_sorted_rows(
            transfers.select("shelter_uuid", "bus_uuid", "gap_seconds")
        )

    entry = tap("s", MINUTES_TO_MIDNIGHT + 10)
    assert (
        run_transfer_stream(bus=[tap("early", MINUTES_TO_MIDNIGHT - 50), entry]) == []
    )
    assert run_transfer_stream(shelter=[entry]) == [("s", "early", 3600)]
    assert run_transfer_stream(
        bus=[tap(uuid, MINUTES_TO_MIDNIGHT - 5) for uuid in "yx"]
    ) == [("s", "x", 900)]


def test_alerts_span_days_and_are_corrected_by_late_taps(deliver):
    def run_alert_stream(*taps):
        alerts = deliver(streaming.TERMINAL_ALERTS, shelter=taps)
        return collect_sorted_rows(
            alerts.select("first_uuid", "raised_at", "failures", "cleared_at")
        )

    minutes = {
        "a": 0,
        "b": MINUTES_PER_DAY,
        "c": MINUTES_PER_DAY + 1,
        "d": 3 * MINUTES_PER_DAY,
    }
    failures = [tap(uuid, minute, status_var="E01") for uuid, minute in minutes.items()]
    assert run_alert_stream(*failures) == [
        ("a", timestamp_at(MINUTES_PER_DAY + 1), 4, None)
    ]
    assert run_alert_stream(tap("x", 5), tap("y", 4 * MINUTES_PER_DAY)) == [
        ("b", timestamp_at(3 * MINUTES_PER_DAY), 3, timestamp_at(4 * MINUTES_PER_DAY))
    ]
    assert run_alert_stream(tap("z", 2 * MINUTES_PER_DAY)) == []
