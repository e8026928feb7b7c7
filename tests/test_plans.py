"""Test scan and shuffle counts in the executed plans of the daily jobs and card analyses."""

import re

import pytest
from farelake.jobs.seed import seed_sources
from farelake.operators.skew import MIN_HOT_ROWS_SETTING
from farelake.plans.bronze import BUS
from farelake.queries.fares import declined_entry_recovery
from farelake.queries.quality import ingest_lag_daily
from tests.compare import recorded_plans
from tests.datasets import write_csv_file

MINUTES_PER_DAY = 24 * 60
SHUFFLE_BY_ID = r"Arguments: hashpartitioning\(uuid"


@pytest.fixture(autouse=True)
def plain_plans(settings):
    """Disable adaptive query execution, whose plans would list every operator twice."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.maxMetadataStringLength", 1000)


def count(pattern, plans):
    return len(re.findall(pattern, "".join(plans)))


def test_window_over_skewed_cards_shuffles_by_id_once(spark, awkward_dir, settings):
    settings(MIN_HOT_ROWS_SETTING, 32)
    with recorded_plans(spark) as plans:
        declined_entry_recovery(spark, awkward_dir).collect()
    assert "_cuts" in plans[-1] and count(SHUFFLE_BY_ID, plans) == 1


def test_ingest_lag_report_scans_each_feed_once(spark, awkward_dir, as_if_large):
    with recorded_plans(spark) as plans:
        ingest_lag_daily(spark, awkward_dir).collect()
    assert count("Location: .*_taps.parquet", plans) == 2


def test_tap_csv_is_scanned_once(spark, warehouse, tmp_path):
    with recorded_plans(spark) as plans:
        seed_sources(
            warehouse, {BUS: write_csv_file(tmp_path / "bus.csv", ["uuid"], [["a"]])}
        )
    assert count(r"\) Scan csv", plans) == 1
