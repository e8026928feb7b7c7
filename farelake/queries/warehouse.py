"""Queries that run each warehouse job against an empty warehouse and return its output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.accounting import RunRefused
from farelake.jobs.archive import TAP_HISTORY, archive_bronze
from farelake.jobs.backfill import backfill_route_report, compare_reports
from farelake.jobs.bronze import load_bronze
from farelake.jobs.database import database_feeds
from farelake.jobs.dimensions import store_dimensions
from farelake.jobs.export import export_reports, read_exported_records
from farelake.jobs.gold import (
    BY_CARD_TYPE,
    BY_FARE,
    BY_ROUTE,
    REPORTS,
    Report,
    merge_gold,
)
from farelake.jobs.incremental import CURRENT_BY_CARD_TYPE, refresh_card_type_report
from farelake.jobs.inventory import union_reports
from farelake.jobs.seed import validate_records
from farelake.jobs.silver import merge_landed, merge_silver
from farelake.operators.columns import union_all
from farelake.plans.bronze import BUS, SOURCE_TABLES, Feed, union_feeds
from farelake.plans.run import Run
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset, create_temp_warehouse
from farelake.schemas import (
    AUDIT_COLUMNS,
    BRONZE,
    CARD_TYPE_REPORT,
    ROUTE_REPORT,
    SILVER,
    WAREHOUSE_TABLES,
)
from farelake.session import run_in_parallel, new_scratch_path
from farelake.sources.jdbc import session_database
from farelake.sources.warehouse import Warehouse

FIRST_RUN, SECOND_RUN = "run_1", "run_2"
EXPORT_LOAD_TIME = datetime(2024, 4, 15, 0, 0, 7, 250001)


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ten tables, load both sources, rerun creation, and count columns and rows."""
    warehouse = create_temp_warehouse(spark)
    feeds = Dataset(spark, data_dir).feeds()
    warehouse.create_missing(WAREHOUSE_TABLES)
    warehouse.publish(
        *run_in_parallel(
            spark, lambda feed: warehouse.stage(SOURCE_TABLES[feed], feeds[feed]), feeds
        )
    )
    warehouse.create_missing(WAREHOUSE_TABLES)
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for table in warehouse.tables()
    )


WAREHOUSE_INIT_SQL = """
SELECT 'dummy_transaksi_bus' AS table_name, 16 AS column_count, count(*) AS row_count FROM bus_taps
UNION ALL SELECT 'dummy_transaksi_halte', 16, count(*) FROM shelter_taps
UNION ALL SELECT *, 0 FROM (VALUES ('ref_routes', 2), ('ref_shelter_corridor', 3),
    ('stg_realisasi_bus', 3), ('stg_transaksi_raw', 19), ('stg_transaksi_clean', 17),
    ('cube_by_card_type', 7), ('cube_by_route', 8), ('cube_by_tarif', 7))"""


def seed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each tap file that a load would accept or reject, by reason."""
    return validate_records(
        create_temp_warehouse(spark), Dataset(spark, data_dir).file_records()
    )


SEED_FILE_VALIDATION_SQL = f"""
WITH {sql.VALIDATED_RECORDS} SELECT sumber, outcome, count(*) AS row_count FROM judged GROUP BY ALL"""


def database_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rows of a database's two source tables and extract both feeds over JDBC.

    The connection URL comes from the session's ``spark.farelake.jdbc.url``.
    """
    warehouse = create_temp_warehouse(spark)
    feeds = Dataset(spark, data_dir).feeds()
    with session_database(spark) as database:
        run_in_parallel(
            spark,
            lambda feed: database.replace_rows(SOURCE_TABLES[feed], feeds[feed]),
            feeds,
        )
        load_bronze(warehouse, database_feeds(spark, database), Run(FIRST_RUN))
    return warehouse.read(BRONZE).drop("tanggal", *AUDIT_COLUMNS)


DATABASE_EXTRACT_SQL = f"WITH {sql.TAPS} SELECT * EXCLUDE (tanggal) FROM landed"


def bronze_load_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "scheduled__2024-04-14T17:00:00+00:00",
) -> DataFrame:
    """Load both feeds into Bronze as one run and return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    load_bronze(warehouse, Dataset(spark, data_dir).feeds(), Run(run_id))
    return warehouse.read(BRONZE)


LANDED_TAPS_SQL = f"WITH {sql.TAPS} SELECT * FROM landed"


def silver_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one run's cleaned taps into an empty Silver table and return the stored rows."""
    warehouse = create_temp_warehouse(spark)
    _load_bronze_and_silver(warehouse, Dataset(spark, data_dir).feeds(), Run(FIRST_RUN))
    return warehouse.read(SILVER)


CLEAN_TAPS_SQL = (
    f"WITH {sql.TAPS} SELECT {sql.SILVER_COLUMNS}, 'run_1' AS etl_run_id FROM taps"
)


def silver_merge_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after upserting two runs.

    New taps are inserted, existing taps are partially updated, and none are deleted.
    """
    warehouse = create_temp_warehouse(spark)
    data = Dataset(spark, data_dir)
    _load_bronze_and_silver(warehouse, data.feeds(), Run(FIRST_RUN))
    _load_bronze_and_silver(warehouse, data.next_feeds(), Run(SECOND_RUN))
    return warehouse.read(SILVER).drop("etl_loaded_at")


SILVER_MERGE_NEXT_RUN_SQL = f"""
WITH {sql.MERGED_TAPS} SELECT {sql.SILVER_COLUMNS}, etl_run_id FROM merged"""


def silver_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three Silver merges with the location length limit enforced; return each outcome.

    The first and third runs use only the bus feed; only the second can contain long shelter names.
    """
    warehouse = create_temp_warehouse(spark)
    data = Dataset(spark, data_dir)
    enforced_column = "lokasi_standardized"
    feeds_by_run = {
        FIRST_RUN: {BUS: data.table("bus_taps")},
        SECOND_RUN: data.next_feeds(),
        "run_3": {BUS: data.table("bus_taps_next")},
    }

    def try_merge(run: Run) -> DataFrame:
        incoming_df = union_feeds(feeds_by_run[run.id])
        try:
            findings, accepted = (
                merge_landed(warehouse, incoming_df, run, enforce=[enforced_column]),
                True,
            )
        except RunRefused as error:
            findings, accepted = error.findings, False
        return warehouse.read(SILVER).select(
            F.lit(run.id).alias("etl_run_id"),
            F.lit(findings.offered_rows).cast("long").alias("offered_rows"),
            F.lit(findings.too_long.get(enforced_column, 0))
            .cast("long")
            .alias("violations"),
            F.lit(accepted).alias("accepted"),
            F.count("*").alias("silver_rows"),
            F.count_if(F.col("etl_run_id") == run.id).alias("marked_rows"),
        )

    return union_all([try_merge(Run(run_id)) for run_id in feeds_by_run])


SILVER_ALL_OR_NOTHING_SQL = f"""
WITH {sql.NEXT_TAPS},
offered AS (
    SELECT 'run_1' AS etl_run_id, uuid, false AS too_long FROM bus_taps
    UNION ALL SELECT 'run_2', uuid, length(lokasi_standardized) > 20 FROM taps_next
    UNION ALL SELECT 'run_3', uuid, false FROM bus_taps_next),
runs AS (
    SELECT etl_run_id, count(uuid) AS offered_rows, count(*) FILTER (too_long) AS violations
    FROM (VALUES ('run_1'), ('run_2'), ('run_3')) ids(etl_run_id)
    LEFT JOIN offered USING (etl_run_id)
    GROUP BY ALL)
SELECT *, violations = 0 AS accepted,
    (SELECT count(DISTINCT uuid) FROM offered JOIN runs done USING (etl_run_id)
        WHERE done.violations = 0 AND done.etl_run_id <= runs.etl_run_id) AS silver_rows,
    if(violations = 0, offered_rows, 0) AS marked_rows
FROM runs"""


def gold_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return successful tap counts and revenue per day, card type and gate direction."""
    return _build_initial_report(Dataset(spark, data_dir), BY_CARD_TYPE)


GOLD_BY_CARD_TYPE_SQL = f"""
WITH {sql.FIRST_RUN_GOLD}
SELECT tanggal, group_value AS card_type_var, gate_in_boo, jumlah_pelanggan, total_amount,
    etl_run_id
FROM stored_run_1 WHERE report = 'card_type'"""


def gold_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return successful tap counts and revenue per day, fare and gate direction."""
    return _build_initial_report(Dataset(spark, data_dir), BY_FARE)


GOLD_BY_FARE_SQL = f"""
WITH {sql.TAPS}
SELECT tanggal, fare_int, gate_in_boo, count(*) AS jumlah_pelanggan,
    count(*) * fare_int AS total_amount, 'run_1' AS etl_run_id
FROM taps
WHERE is_pelanggan AND tanggal IS NOT NULL AND fare_int IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY tanggal, fare_int, gate_in_boo"""


def gold_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return successful tap counts and revenue per day, route and gate direction."""
    return _build_initial_report(Dataset(spark, data_dir), BY_ROUTE)


GOLD_BY_ROUTE_SQL = f"""
WITH {sql.FIRST_RUN_GOLD}
SELECT tanggal, group_value AS route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount,
    etl_run_id
FROM stored_run_1 WHERE report = 'route'"""


def gold_merge_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three reports after a second run, including stale groups with no taps left."""
    data = Dataset(spark, data_dir)
    second_run = Run(SECOND_RUN)
    warehouse = _run_pipeline_to_gold(data, Run(FIRST_RUN))
    merge_landed(warehouse, union_feeds(data.next_feeds()), second_run)
    merge_gold(warehouse, second_run)
    return union_reports(warehouse)


GOLD_MERGE_NEXT_RUN_SQL = f"WITH {sql.SECOND_RUN_GOLD} SELECT * FROM gold"


def gold_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a second Gold merge in strict mode; return key violations and final row counts."""
    data = Dataset(spark, data_dir)
    second_run = Run(SECOND_RUN)
    warehouse = _run_pipeline_to_gold(data, Run(FIRST_RUN))
    merge_landed(warehouse, union_feeds(data.next_feeds()), second_run)
    try:
        findings, published = merge_gold(warehouse, second_run, strict=True), True
    except RunRefused as error:
        findings, published = error.findings, False
    return union_all(
        warehouse.read(report.table).select(
            F.lit(report.name).alias("report"),
            *(
                F.lit(count).cast("long").alias(name)
                for name, count in vars(metrics).items()
            ),
            F.lit(published).alias("published"),
            F.count("*").alias("stored_rows"),
            F.count_if(F.col("etl_run_id") == second_run.id).alias("run_2_rows"),
        )
        for report, metrics in findings.items()
    )


GOLD_ALL_OR_NOTHING_SQL = f"""
WITH {sql.SECOND_RUN_GOLD},
offered_keys AS (
    SELECT report, count(*) AS copies,
        tanggal IS NULL OR group_value IS NULL OR gate_in_boo IS NULL AS has_null
    FROM offered_run_2 GROUP BY report, tanggal, group_value, gate_in_boo),
verdict AS (SELECT count(*) = 0 AS published FROM offered_keys WHERE has_null OR copies > 1),
kept AS (
    SELECT * FROM gold WHERE (SELECT published FROM verdict)
    UNION ALL SELECT * FROM stored_run_1 WHERE NOT (SELECT published FROM verdict))
SELECT r.report, coalesce(sum(copies), 0)::BIGINT AS offered_groups,
    coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_groups,
    count(*) FILTER (copies > 1 AND NOT has_null) AS repeated_keys,
    (SELECT published FROM verdict) AS published,
    (SELECT count(*) FROM kept WHERE kept.report = r.report) AS stored_rows,
    (SELECT count(*) FROM kept WHERE kept.report = r.report AND etl_run_id = 'run_2') AS run_2_rows
FROM (VALUES ('card_type'), ('fare'), ('route')) r(report) LEFT JOIN offered_keys USING (report)
GROUP BY r.report"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card type report after two runs, each refreshing only the changed groups."""
    warehouse = create_temp_warehouse(spark)
    data = Dataset(spark, data_dir)
    for run, feeds in (
        (Run(FIRST_RUN), data.feeds()),
        (Run(SECOND_RUN), data.next_feeds()),
    ):
        merge_landed(warehouse, union_feeds(feeds), run)
        refresh_card_type_report(warehouse, run)
    return warehouse.read(CURRENT_BY_CARD_TYPE).drop("etl_loaded_at")


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {sql.SECOND_RUN_GOLD}
SELECT tanggal, group_value AS card_type_var, gate_in_boo, n.jumlah_pelanggan, n.total_amount,
    if(n.jumlah_pelanggan = o.jumlah_pelanggan
        AND n.total_amount IS NOT DISTINCT FROM o.total_amount, 'run_1', 'run_2') AS etl_run_id
FROM stored_run_2 n LEFT JOIN stored_run_1 o USING (report, tanggal, group_value, gate_in_boo)
WHERE report = 'card_type'"""


def gold_backfill_after_dimension_fix(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 11),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill a date range of the route report with corrected dimensions and return the diff."""
    data = Dataset(spark, data_dir)
    warehouse = _run_pipeline_to_gold(data, Run(FIRST_RUN), [BY_ROUTE])
    before_df = warehouse.read(ROUTE_REPORT)
    store_dimensions(warehouse, data.fixed_dimensions())
    backfill_route_report(warehouse, Run("backfill_1"), first_day, last_day)
    return compare_reports(before_df, warehouse.read(ROUTE_REPORT))


GOLD_BACKFILL_AFTER_DIMENSION_FIX_SQL = f"""
WITH earlier AS ({GOLD_BY_ROUTE_SQL}),
fresh AS (
    WITH routes AS (FROM routes_fixed), shelter_corridors AS (FROM shelter_corridors_fixed),
        bus_assignments AS (FROM bus_assignments_fixed)
    SELECT * REPLACE ('backfill_1' AS etl_run_id) FROM ({GOLD_BY_ROUTE_SQL})),
later AS (
    FROM earlier WHERE tanggal NOT BETWEEN '2024-03-11' AND '2024-03-31'
    UNION ALL FROM fresh WHERE tanggal BETWEEN '2024-03-11' AND '2024-03-31')
SELECT tanggal, route_code, gate_in_boo,
    CASE WHEN o.etl_run_id IS NULL THEN 'added' WHEN n.etl_run_id IS NULL THEN 'removed'
        WHEN (o.route_name, o.jumlah_pelanggan, o.total_amount)
            IS DISTINCT FROM (n.route_name, n.jumlah_pelanggan, n.total_amount) THEN 'changed'
        ELSE 'same' END AS change_type,
    o.route_name AS old_route_name, n.route_name AS new_route_name,
    o.jumlah_pelanggan AS old_jumlah_pelanggan, n.jumlah_pelanggan AS new_jumlah_pelanggan,
    o.total_amount AS old_total_amount, n.total_amount AS new_total_amount, n.etl_run_id
FROM earlier o FULL JOIN later n USING (tanggal, route_code, gate_in_boo)"""


def bronze_run_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive three Bronze runs, expire two of them, and return the tap version history."""
    warehouse = create_temp_warehouse(spark)
    data = Dataset(spark, data_dir)
    for run_number, feeds in enumerate(
        [data.feeds(), data.feeds(), data.next_feeds()], 1
    ):
        load_bronze(warehouse, feeds, Run(f"run_{run_number}"))
    archive_bronze(warehouse)
    return warehouse.read(TAP_HISTORY)


BRONZE_RUN_ARCHIVE_SQL = f"""
WITH {sql.TAPS}, {sql.NEXT_TAPS},
versions AS (
    SELECT * EXCLUDE (run), min(run) AS first_run, max(run) AS last_run
    FROM (SELECT *, unnest([1, 2]) AS run FROM landed UNION ALL SELECT *, 3 FROM landed_next)
    GROUP BY ALL)
SELECT sumber, uuid, first_run, last_run,
    CASE WHEN last_run = 3 THEN NULL
        WHEN count(*) OVER (PARTITION BY sumber, uuid) = 2 THEN 'changed' ELSE 'gone' END ended_by,
    waktu_transaksi, tanggal, lokasi_var, {sql.TAP_DETAIL_COLUMNS}
FROM versions"""


def export_reports_csv(
    spark: SparkSession, data_dir: str, loaded_at: datetime = EXPORT_LOAD_TIME
) -> DataFrame:
    """Export the three reports as CSV, overwriting an empty export, and return their records."""
    run = Run(FIRST_RUN, loaded_at)
    export_dir = new_scratch_path(spark, "exports")
    for warehouse in (
        create_temp_warehouse(spark),
        _run_pipeline_to_gold(Dataset(spark, data_dir), run),
    ):
        export_reports(warehouse, export_dir, run)
    return read_exported_records(spark, export_dir)


def _csv_escape_sql(text: str) -> str:
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return (
        rf"""if(regexp_matches({text}, '[,"\r\n]'), {quoted}, coalesce({text}, ''))"""
    )


EXPORT_REPORTS_CSV_SQL = f"""
WITH {sql.FIRST_RUN_GOLD},
files(report, file_name, group_columns) AS (VALUES
    ('card_type', 'output_by_card_type.csv', 'card_type_var'),
    ('fare', 'output_by_tarif.csv', 'fare_int'),
    ('route', 'output_by_route.csv', 'route_code,route_name'))
SELECT file_name, 0::BIGINT AS line_no, 'tanggal,' || group_columns
    || ',gate_in_boo,jumlah_pelanggan,total_amount,etl_run_id,etl_loaded_at' AS line
FROM files
UNION ALL
SELECT file_name,
    row_number() OVER (PARTITION BY report ORDER BY tanggal,
        if(report = 'fare', try_cast(group_value AS INTEGER), 0), group_value, gate_in_boo),
    concat_ws(',', tanggal, {_csv_escape_sql("group_value")},
        if(report = 'route', {_csv_escape_sql("route_name")}, NULL), if(gate_in_boo, 'True', 'False'),
        jumlah_pelanggan, coalesce(total_amount::VARCHAR, ''), 'run_1,2024-04-15 00:00:07.250001')
FROM stored_run_1 JOIN files USING (report)"""


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card type report and query its first ten rows with ad hoc SQL."""
    warehouse = create_temp_warehouse(spark)
    merge_gold(
        warehouse, Run(FIRST_RUN), [BY_CARD_TYPE], taps=Dataset(spark, data_dir).taps()
    )
    warehouse.register_views([CARD_TYPE_REPORT])
    return spark.sql(
        """SELECT tanggal, card_type_var, gate_in_boo, jumlah_pelanggan, total_amount
        FROM cube_by_card_type ORDER BY tanggal, card_type_var, gate_in_boo LIMIT 10"""
    )


REPORT_PREVIEW_SQL = f"""
SELECT * EXCLUDE (etl_run_id) FROM ({GOLD_BY_CARD_TYPE_SQL}) ORDER BY 1, 2, 3 LIMIT 10"""


def _load_bronze_and_silver(
    warehouse: Warehouse, feeds: Mapping[Feed, DataFrame], run: Run
) -> None:
    load_bronze(warehouse, feeds, run)
    merge_silver(warehouse, run)


def _run_pipeline_to_gold(
    data: Dataset, run: Run, reports: Sequence[Report] = REPORTS
) -> Warehouse:
    warehouse = create_temp_warehouse(data.spark)
    merge_landed(warehouse, union_feeds(data.feeds()), run)
    if BY_ROUTE in reports:
        store_dimensions(warehouse, data.dimensions())
    merge_gold(warehouse, run, reports)
    return warehouse


def _build_initial_report(data: Dataset, report: Report) -> DataFrame:
    return (
        _run_pipeline_to_gold(data, Run(FIRST_RUN), [report])
        .read(report.table)
        .drop("etl_loaded_at")
    )
