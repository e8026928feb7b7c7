"""Individual steps of the daily run, evaluated without writing tables, for debugging metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import text
from farelake.operators import columns
from farelake.operators.skew import lookup_join
from farelake.plans import bronze, gold, silver
from farelake.plans.bronze import BUS, SHELTER, Feed
from farelake.plans.dimensions import LOCATION_KEY
from farelake.plans.run import Run
from farelake.queries import shared_sql as sql
from farelake.queries.dataset import Dataset
from farelake.queries.warehouse import FIRST_RUN, SECOND_RUN
from farelake.schemas import BUS_SOURCE, SILVER


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of the bus tap file with its fields parsed, before validation."""
    return columns.coerce_columns(
        Dataset(spark, data_dir).table("bus_tap_csv"), BUS_SOURCE.types
    )


_PARSED_FIELDS = ", ".join(
    f"{parse(name)} AS {name}"
    for data_type, parse in sql.PARSERS.items()
    for name in BUS_SOURCE.columns_of_type(data_type)
)
COERCE_COLUMNS_SQL = f"SELECT * REPLACE ({_PARSED_FIELDS}) FROM bus_tap_csv"


def extract_bus_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus feed conformed to the common tap schema."""
    return bronze.conform_feed(BUS, Dataset(spark, data_dir).table("bus_taps"))


EXTRACT_BUS_TAPS_SQL = f"WITH {sql.TAPS} SELECT * FROM landed WHERE sumber = 'BUS'"


def extract_shelter_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shelter feed conformed to the common tap schema."""
    return bronze.conform_feed(SHELTER, Dataset(spark, data_dir).table("shelter_taps"))


EXTRACT_SHELTER_TAPS_SQL = (
    f"WITH {sql.TAPS} SELECT * FROM landed WHERE sumber = 'HALTE'"
)


def extract_bus_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus assignments with normalized keys and dates, flagging unparseable dates."""
    return Dataset(spark, data_dir).assignments()


EXTRACT_BUS_ASSIGNMENTS_SQL = f"""
SELECT since AS tanggal_realisasi, {sql.trimmed_or_null("bus_body_no")} AS bus_body_no,
    nullif(rute_realisasi, '') AS rute_realisasi,
    since IS NULL AND coalesce(a.tanggal_realisasi, '') <> '' AS unreadable_date
FROM (SELECT *, {sql.month_first_date("tanggal_realisasi")} AS since FROM bus_assignments) a"""


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds, which is the input to Bronze."""
    return bronze.union_feeds(Dataset(spark, data_dir).feeds())


UNION_FEEDS_SQL = f"WITH {sql.TAPS} SELECT * FROM landed"


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate taps as Silver does, keeping all Bronze columns."""
    return silver.dedup_earliest(union_feeds(spark, data_dir))


DEDUP_EARLIEST_SQL = f"""
WITH {sql.TAPS} SELECT * EXCLUDE (lokasi_standardized, is_pelanggan) FROM taps"""


def normalize_body_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus tap's body number with its letter prefix, digits and normalized code."""
    body_number = F.col("no_body_var")
    return (
        Dataset(spark, data_dir)
        .table("bus_taps")
        .select(
            "uuid",
            body_number,
            text.letter_prefix(body_number).alias("letter_prefix"),
            text.digit_block(body_number).alias("digit_block"),
            text.normalize_body_number(body_number).alias("lokasi_standardized"),
        )
    )


NORMALIZE_BODY_NUMBER_SQL = f"""
SELECT uuid, no_body_var, {sql.body_code_letters("no_body_var")} AS letter_prefix,
    {sql.body_code_digits("no_body_var")} AS digit_block,
    {sql.body_code("no_body_var")} AS lokasi_standardized
FROM bus_taps"""


def project_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's taps in the Silver schema, without the audit columns."""
    conformed_df = columns.conform_to_schema(
        Dataset(spark, data_dir).taps(), SILVER.types
    )
    return conformed_df.drop("etl_run_id", "etl_loaded_at")


PROJECT_SILVER_SQL = f"WITH {sql.TAPS} SELECT {sql.SILVER_COLUMNS} FROM taps"


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter Silver rows to the successful taps counted in the reports."""
    return silver.successful_taps(project_silver(spark, data_dir))


FILTER_SUCCESSFUL_SQL = f"{PROJECT_SILVER_SQL} WHERE status_var = 'S'"


def upsert_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that the second run would upsert, with their post-merge values."""
    data = Dataset(spark, data_dir)
    existing_df = columns.conform_to_schema(
        Run(FIRST_RUN).stamp(data.taps()), SILVER.types
    )
    merged_df = silver.merge_taps(existing_df, Run(SECOND_RUN).stamp(data.next_taps()))
    return merged_df.filter(F.col("etl_run_id") == SECOND_RUN).drop("etl_loaded_at")


UPSERT_PARTIAL_SQL = f"""
WITH {sql.MERGED_TAPS}
SELECT {sql.SILVER_COLUMNS}, etl_run_id FROM merged WHERE etl_run_id = 'run_2'"""


def join_bus_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful bus taps to every route code assigned to their bus, on any date."""
    data = Dataset(spark, data_dir)
    return _join_taps_to_dimension(data, BUS, data.dimensions().location_codes())


def join_shelter_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful shelter taps to every corridor code mapped to their shelter."""
    data = Dataset(spark, data_dir)
    return _join_taps_to_dimension(data, SHELTER, data.dimensions().location_codes())


def join_assignment_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful bus taps to known routes through their assigned route codes."""
    data = Dataset(spark, data_dir)
    return _join_taps_to_dimension(data, BUS, data.dimensions().route_matches())


def join_corridor_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful shelter taps to known routes through their corridor codes."""
    data = Dataset(spark, data_dir)
    return _join_taps_to_dimension(data, SHELTER, data.dimensions().route_matches())


def _joined_taps_sql(feed: Feed, dimension: str, extra_columns: str) -> str:
    return f"""
    WITH {sql.TAPS}, {sql.ROUTE_PAIRS}
    SELECT sumber, lokasi_var, uuid, tanggal, route_code, {extra_columns}
    FROM taps JOIN {dimension} USING (sumber, lokasi_var)
    WHERE is_pelanggan AND sumber = '{feed.name}' GROUP BY ALL"""


JOIN_BUS_ASSIGNMENT_SQL = _joined_taps_sql(BUS, "listings", "count(*) AS listings")
JOIN_SHELTER_CORRIDOR_SQL = _joined_taps_sql(
    SHELTER, "listings", "count(*) AS listings"
)
JOIN_ASSIGNMENT_ROUTE_SQL = _joined_taps_sql(
    BUS, "route_pairs", "route_name, count(*) AS matches"
)
JOIN_CORRIDOR_ROUTE_SQL = _joined_taps_sql(
    SHELTER, "route_pairs", "route_name, count(*) AS matches"
)


def daily_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all groups of the card type report, including those that Gold would quarantine."""
    return gold.daily_by_card_type(Dataset(spark, data_dir).taps())


def daily_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all groups of the fare report, including those that Gold would quarantine."""
    return gold.daily_by_fare(Dataset(spark, data_dir).taps())


def daily_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all groups of the route report, including those that Gold would quarantine."""
    data = Dataset(spark, data_dir)
    return gold.daily_by_route(data.taps(), data.dimensions())


def daily_bus_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route report for bus taps only."""
    data = Dataset(spark, data_dir)
    return gold.daily_by_route(data.taps().filter(BUS.sent()), data.dimensions())


def daily_shelter_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route report for shelter taps only."""
    data = Dataset(spark, data_dir)
    return gold.daily_by_route(data.taps().filter(SHELTER.sent()), data.dimensions())


def _daily_totals_sql(
    group_columns: str, taps: str = "taps", condition: str = "true"
) -> str:
    return f"""
    WITH {sql.TAPS}, {sql.ROUTE_PAIRS},
    routed AS (FROM taps JOIN route_pairs USING (sumber, lokasi_var))
    SELECT tanggal, {group_columns}, gate_in_boo, count(*) AS jumlah_pelanggan,
        sum(fare_int)::BIGINT AS total_amount
    FROM {taps} WHERE is_pelanggan AND {condition} GROUP BY ALL"""


DAILY_BY_CARD_TYPE_SQL = _daily_totals_sql("card_type_var")
DAILY_BY_FARE_SQL = _daily_totals_sql("fare_int")
DAILY_BY_ROUTE_SQL = _daily_totals_sql("route_code, route_name", "routed")
DAILY_BUS_BY_ROUTE_SQL = _daily_totals_sql(
    "route_code, route_name", "routed", "sumber = 'BUS'"
)
DAILY_SHELTER_BY_ROUTE_SQL = _daily_totals_sql(
    "route_code, route_name", "routed", "sumber = 'HALTE'"
)


def _join_taps_to_dimension(
    data: Dataset, feed: Feed, dimension: DataFrame
) -> DataFrame:
    taps = (
        silver.successful_taps(data.taps())
        .filter(feed.sent())
        .select(*LOCATION_KEY, "uuid", "tanggal")
    )
    return lookup_join(taps, dimension.filter(feed.sent()), LOCATION_KEY)
