"""Data quality checks for the feeds, including referential integrity against the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import feed_quality, locations
from farelake.operators.columns import union_with_label
from farelake.plans.bronze import SOURCE_TABLES, union_feeds
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset
from farelake.schemas import BUS_SOURCE, SHELTER_SOURCE, Table

_TAP_FILES = {"bus_tap_csv": BUS_SOURCE, "shelter_tap_csv": SHELTER_SOURCE}
_TAP_TABLES = {"bus_taps": BUS_SOURCE, "shelter_taps": SHELTER_SOURCE}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the tap files, combined feeds, routes and shelters."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.find_key_violations(
        {
            **{name: dataset.table(name).select("uuid") for name in _TAP_FILES},
            "both_feeds": union_feeds(dataset.feeds()).select("uuid"),
            "routes": dataset.dimensions().routes.select("route_code"),
            "shelter_corridors": dataset.shelters().select("shelter_name_var"),
        }
    )


PRIMARY_KEY_CHECK_SQL = f"""
SELECT table_name, nullif(key, '') AS key_value,
    if(key_value IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS row_count
FROM (
    SELECT 'bus_tap_csv' AS table_name, uuid AS key FROM bus_tap_csv
    UNION ALL SELECT 'shelter_tap_csv', uuid FROM shelter_tap_csv
    UNION ALL SELECT 'both_feeds', uuid FROM bus_taps
    UNION ALL SELECT 'both_feeds', uuid FROM shelter_taps
    UNION ALL SELECT 'routes', {sql.trimmed_or_null("route_code")} FROM routes
    UNION ALL SELECT 'shelter_corridors', {sql.trimmed_or_null("shelter_name_var")} FROM shelter_corridors)
GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1"""


def column_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each tap file column that exceed its declared length or range."""
    dataset = Dataset(spark, data_dir)
    checks = {
        name: feed_quality.check_column_limits(dataset.table(name), table)
        for name, table in _TAP_FILES.items()
    }
    return union_with_label("table_name", checks)


def _exceeds_limit_sql(table: Table, column: str) -> str:
    if column in table.text_limits:
        return f"length({column}) > {table.text_limits[column]}"
    return f"{sql.as_number(column)} NOT BETWEEN -2147483648 AND 2147483647"


COLUMN_LIMIT_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(nullif({column}, '')) AS filled,
        count(*) FILTER ({_exceeds_limit_sql(table, column)}) AS violations,
        coalesce(max(length({column})), 0)::INTEGER AS longest
    FROM {name}"""
    for name, table in _TAP_FILES.items()
    for column in (*table.text_limits, *table.columns_of_type("int"))
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality and skew for every column of both feeds."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        name: feed_quality.profile_columns(dataset.table(name)) for name in _TAP_TABLES
    }
    return union_with_label("table_name", profiles)


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {name} GROUP BY {column})) AS top_count
    FROM {name}""" for name, table in _TAP_TABLES.items() for column in table.columns)


def source_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps inserted, deleted or updated between the source snapshots of two runs."""
    dataset = Dataset(spark, data_dir)
    before = dataset.feeds()
    after = dataset.next_feeds()
    diffs = {
        feed.name: feed_quality.diff_source_snapshots(before[feed], after[feed])
        for feed in before
    }
    return union_with_label("sumber", diffs)


def _changed_columns_sql(table: Table) -> str:
    exprs = (
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in table.columns
    )
    return f"concat_ws(',', {', '.join(exprs)})"


SOURCE_RUN_DIFF_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS sumber, n.uuid, 'changed' AS change_type,
        {_changed_columns_sql(table)} AS changed_columns, n.waktu_transaksi::DATE AS tanggal
    FROM {name} o JOIN {name}_next n ON o.uuid = n.uuid WHERE changed_columns <> ''
    UNION ALL SELECT '{feed.name}', uuid, 'new', NULL, waktu_transaksi::DATE
    FROM {name}_next ANTI JOIN {name} USING (uuid)
    UNION ALL SELECT '{feed.name}', uuid, 'gone', NULL, waktu_transaksi::DATE
    FROM {name} ANTI JOIN {name}_next USING (uuid)"""
    for name, (feed, table) in zip(_TAP_TABLES, SOURCE_TABLES.items())
)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and revenue impact of second-run corrections that Silver ignores."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.find_ignored_corrections(dataset.taps(), dataset.next_taps())


IGNORED_CORRECTIONS_SQL = f"""
WITH {sql.TAPS}, {sql.NEXT_TAPS}
SELECT o.tanggal, count(*) AS resent_taps,
    count(*) FILTER (o.fare_int IS DISTINCT FROM n.fare_int) AS fare_changed,
    count(*) FILTER (o.tanggal IS DISTINCT FROM n.tanggal) AS day_changed,
    count(*) FILTER (o.lokasi_var IS DISTINCT FROM n.lokasi_var) AS location_changed,
    count(*) FILTER (o.card_type_var IS DISTINCT FROM n.card_type_var) AS card_type_changed,
    sum(if(n.status_var = 'S', coalesce(n.fare_int, 0)::BIGINT - coalesce(o.fare_int, 0), 0))
        ::BIGINT AS amount_missed
FROM taps o JOIN taps_next n USING (uuid) GROUP BY 1"""


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps present in both feeds, showing which record Silver keeps and why."""
    dataset = Dataset(spark, data_dir)
    return feed_quality.find_cross_feed_duplicates(
        dataset.bus_taps(), dataset.shelter_taps()
    )


CROSS_FEED_DUPLICATES_SQL = f"""
WITH {sql.TAPS}
SELECT k.uuid, k.sumber AS kept_sumber,
    CASE WHEN (k.insert_on_dtm IS NULL) <> (d.insert_on_dtm IS NULL) THEN 'only_time'
        WHEN k.insert_on_dtm < d.insert_on_dtm THEN 'earlier' ELSE 'tie' END AS decided_by,
    k.status_var IS DISTINCT FROM d.status_var AS status_differs,
    k.fare_int IS DISTINCT FROM d.fare_int AS fare_differs,
    d.status_var IS NOT DISTINCT FROM 'S' AND k.status_var IS DISTINCT FROM 'S' AS success_lost
FROM taps k JOIN landed d ON k.uuid = d.uuid AND k.sumber <> d.sumber"""


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source ingestion lag per feed and day to determine when a day's data is complete."""
    return feed_quality.ingest_lag(union_feeds(Dataset(spark, data_dir).feeds()))


INGEST_LAG_DAILY_SQL = f"""
WITH {sql.TAPS}
SELECT sumber, tanggal, count(*) AS taps, count(*) - count(delay) AS unknown_lag,
    count(*) FILTER (delay < 0) AS negative_lag,
    count(*) FILTER (insert_on_dtm::DATE > tanggal) AS later_day,
    {sql.nearest_rank("delay", 50)} AS p50_seconds, {sql.nearest_rank("delay", 95)} AS p95_seconds,
    max(delay) AS max_seconds
FROM (SELECT *, {sql.seconds_between("waktu_transaksi", "insert_on_dtm")} AS delay FROM landed)
WHERE tanggal IS NOT NULL GROUP BY 1, 2"""


def reader_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily maintenance report of buses and gates whose clocks ran ahead or were reset."""
    feeds = Dataset(spark, data_dir).feeds()
    return feed_quality.find_clock_faults(union_feeds(feeds, keep_terminal=True))


READER_CLOCK_FAULTS_SQL = f"""
SELECT sumber, lokasi_var, terminal_name_var, insert_on_dtm::DATE AS arrival_day,
    count(waktu_transaksi) AS taps, count(*) FILTER (waktu_transaksi > insert_on_dtm) AS ahead_taps,
    max({sql.seconds_between("insert_on_dtm", "waktu_transaksi")})
        FILTER (waktu_transaksi > insert_on_dtm) AS max_ahead_seconds,
    count(*) FILTER (waktu_transaksi < insert_on_dtm - INTERVAL 365 DAY) AS reset_taps
FROM (
    SELECT 'BUS' AS sumber, no_body_var AS lokasi_var, * FROM bus_taps
    UNION ALL BY NAME SELECT 'HALTE' AS sumber, shelter_name_var AS lokasi_var, * FROM shelter_taps)
GROUP BY 1, 2, 3, 4 HAVING ahead_taps > 0 OR reset_taps > 0"""


def tap_route_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned tap with its routes and match counts, using the route report's join."""
    dataset = Dataset(spark, data_dir)
    return locations.join_taps_to_routes(dataset.taps(), dataset.dimensions())


TAP_ROUTE_ENRICHMENT_SQL = f"""
WITH {sql.TAPS}, {sql.ROUTE_PAIRS}
SELECT uuid, route_code, sumber, tanggal, lokasi_var, fare_int, min(route_name) AS route_name,
    count(route_code) AS matches
FROM taps LEFT JOIN route_pairs USING (sumber, lokasi_var) GROUP BY ALL"""


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buses and shelters whose successful taps are dropped by the route report's join."""
    dataset = Dataset(spark, data_dir)
    return locations.find_unmatched_locations(dataset.taps(), dataset.dimensions())


UNMATCHED_LOCATIONS_SQL = f"""
WITH {sql.TAPS}, {sql.ROUTE_PAIRS},
lost AS (
    SELECT sumber, lokasi_var, count(*) AS taps, sum(fare_int)::BIGINT AS amount
    FROM taps ANTI JOIN route_pairs USING (sumber, lokasi_var) WHERE is_pelanggan GROUP BY ALL)
SELECT sumber, lokasi_var,
    CASE WHEN coalesce(lokasi_var, '') = '' THEN 'no_location'
        WHEN EXISTS (FROM listings l WHERE l.sumber = t.sumber AND l.lokasi_var = t.lokasi_var)
        THEN 'unknown_route' ELSE 'unknown_location' END AS reason,
    taps, amount
FROM lost t"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily totals of the card type, fare and route reports."""
    dataset = Dataset(spark, data_dir)
    return locations.reconcile_reports(dataset.taps(), dataset.dimensions())


REPORT_RECONCILIATION_SQL = f"""
WITH {sql.TAPS}, {sql.ROUTE_PAIRS},
counted AS (
    SELECT uuid, tanggal, card_type_var, fare_int, count(route_code) AS matches
    FROM taps LEFT JOIN route_pairs USING (sumber, lokasi_var)
    WHERE is_pelanggan AND tanggal IS NOT NULL AND gate_in_boo IS NOT NULL GROUP BY ALL)
SELECT tanggal, count(*) AS taps, count(card_type_var) AS card_type_taps,
    count(fare_int) AS fare_taps, count(*) FILTER (matches = 0) AS unmatched_taps,
    sum(greatest(matches - 1, 0))::BIGINT AS extra_matches, sum(matches)::BIGINT AS route_matches,
    coalesce(sum(fare_int), 0)::BIGINT AS amount,
    coalesce(sum(fare_int * matches), 0)::BIGINT AS route_amount
FROM counted GROUP BY 1"""

_KNOWN_BUSES = f"""
bus_rows AS (
    SELECT {sql.trimmed_or_null("bus_body_no")} AS bus, {sql.body_code("bus")} AS code,
        {sql.trimmed_or_null("rute_realisasi")} AS route_code
    FROM bus_assignments WHERE bus IS NOT NULL)"""


def body_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standardized body codes shared by multiple buses, with their route and tap counts."""
    dataset = Dataset(spark, data_dir)
    return locations.find_body_number_collisions(
        dataset.bus_taps(), dataset.assignments()
    )


BODY_NUMBER_COLLISIONS_SQL = f"""
WITH {_KNOWN_BUSES}
SELECT code AS lokasi_standardized, count(DISTINCT bus) AS bus_count, min(bus) AS first_body,
    max(bus) AS last_body, count(DISTINCT route_code) AS route_count,
    count(DISTINCT uuid) AS tap_count
FROM bus_rows LEFT JOIN bus_taps ON no_body_var = bus GROUP BY 1 HAVING bus_count > 1"""


def body_number_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unknown body numbers to assigned buses where the standardized code is unambiguous."""
    dataset = Dataset(spark, data_dir)
    return locations.match_unknown_body_numbers(
        dataset.bus_taps(), dataset.assignments()
    )


BODY_NUMBER_RECOVERY_SQL = f"""
WITH {_KNOWN_BUSES},
garbled AS (
    SELECT no_body_var, {sql.body_code("no_body_var")} AS lokasi_standardized, count(*) AS taps
    FROM bus_taps ANTI JOIN bus_rows ON no_body_var = bus WHERE no_body_var IS NOT NULL GROUP BY 1)
SELECT garbled.*, count(DISTINCT bus) AS candidates,
    if(count(DISTINCT bus) = 1, min(bus), NULL) AS matched_body
FROM garbled LEFT JOIN bus_rows ON lokasi_standardized = code GROUP BY 1, 2, 3"""


def shelter_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching known shelter for each unknown or misspelt name in the feed."""
    dataset = Dataset(spark, data_dir)
    return locations.suggest_shelter_names(dataset.shelter_taps(), dataset.shelters())
