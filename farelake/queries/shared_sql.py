"""DuckDB SQL fragments shared by multiple queries.

Most constants are common table expressions (CTEs); most functions return scalar SQL expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

TAP_DETAIL_COLUMNS = """card_number_var, card_type_var, balance_before_int, fare_int, balance_after_int,
    transcode_txt, gate_in_boo, p_latitude_flo, p_longitude_flo, status_var, free_service_boo,
    insert_on_dtm"""

SILVER_COLUMNS = """uuid, sumber, waktu_transaksi, tanggal, lokasi_var, lokasi_standardized,
    card_number_var, card_type_var, balance_before_int, fare_int, balance_after_int, gate_in_boo,
    status_var, is_pelanggan, free_service_boo"""

VALID_POSITION = """(p_latitude_flo BETWEEN -90 AND 90 AND p_longitude_flo BETWEEN -180 AND 180
    AND NOT (p_latitude_flo = 0 AND p_longitude_flo = 0)
    AND isfinite(p_latitude_flo + p_longitude_flo))"""


def trimmed(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def trimmed_or_null(text: str) -> str:
    """Trim Unicode whitespace and convert empty strings to null."""
    return f"nullif({trimmed(text)}, '')"


BRAND = f"""coalesce(
    translate({trimmed_or_null("card_type_var")}, '{ascii_lowercase}', '{ascii_uppercase}'), 'UNKNOWN')"""


def body_code_letters(text: str) -> str:
    """Extract the first three letters of a body number, in uppercase."""
    return f"upper(left(regexp_replace({text}, '[^A-Za-z]', '', 'g'), 3))"


def body_code_digits(text: str) -> str:
    """Extract the first three digits of a body number, left-padded with zeros."""
    return f"right('000' || left(regexp_replace({text}, '[^0-9]', '', 'g'), 3), 3)"


def body_code(text: str) -> str:
    """Convert a body number to its standardized code."""
    return (
        f"coalesce({body_code_letters(text)} || '-' || {body_code_digits(text)}, '-')"
    )


def month_first_date(text: str) -> str:
    """Parse an ``M/d/yyyy`` date; invalid values become null."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}')
        THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def as_time(text: str) -> str:
    """Parse a timestamp; malformed or out-of-range values become null."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def as_number(text: str) -> str:
    """Parse a decimal number as a double; invalid values become null."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {text}::DOUBLE END"


def as_int(text: str) -> str:
    """Parse a 32-bit integer; malformed, fractional or out-of-range values become null."""
    number = as_number(text)
    return (
        f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS INTEGER) END"
    )


def as_bool(text: str) -> str:
    """Parse false/f/no/n/0 (case-insensitive) as false and all else, including null, as true."""
    return f"coalesce(lower(trim({text}, ' ')) NOT IN ('false', 'f', 'no', 'n', '0'), true)"


PARSERS = {
    "timestamp_ntz": as_time,
    "double": as_number,
    "int": as_int,
    "boolean": as_bool,
}


def seconds_between(start: str, end: str) -> str:
    """Compute the seconds between two timestamps, rounded towards negative infinity."""
    return (
        f"floor((epoch_us({end}) - epoch_us({start}))::DECIMAL(20) * 0.000001)::BIGINT"
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance between two positions in kilometres."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


def nearest_rank(expr: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate: the value at rank ``ceil(n * percent / 100)``."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percent} + 99) // 100]"


def _build_run_ctes(suffix: str) -> str:
    return f"""
landed{suffix} AS (
    SELECT uuid, 'BUS' AS sumber, waktu_transaksi, waktu_transaksi::DATE AS tanggal,
        no_body_var AS lokasi_var, {TAP_DETAIL_COLUMNS}
    FROM bus_taps{suffix}
    UNION ALL
    SELECT uuid, 'HALTE', waktu_transaksi, waktu_transaksi::DATE, shelter_name_var, {TAP_DETAIL_COLUMNS}
    FROM shelter_taps{suffix}),
taps{suffix} AS (
    SELECT *, if(sumber = 'BUS', {body_code("lokasi_var")}, lokasi_var) AS lokasi_standardized,
        status_var = 'S' AS is_pelanggan
    FROM landed{suffix}
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY insert_on_dtm NULLS LAST, sumber) = 1)"""


TAPS = _build_run_ctes("")
NEXT_TAPS = _build_run_ctes("_next")

CARD_TAPS = f"""{TAPS},
card_taps AS (
    SELECT * FROM taps
    WHERE is_pelanggan AND card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL)"""

MERGED_TAPS = f"""{TAPS}, {NEXT_TAPS},
merged AS (
    SELECT *, 'run_1' AS etl_run_id FROM taps ANTI JOIN taps_next USING (uuid)
    UNION ALL
    SELECT *, 'run_2' FROM taps_next ANTI JOIN taps USING (uuid)
    UNION ALL
    SELECT t.* REPLACE (n.lokasi_standardized AS lokasi_standardized,
        n.is_pelanggan AS is_pelanggan), 'run_2'
    FROM taps t JOIN taps_next n ON t.uuid = n.uuid)"""

ROUTE_PAIRS = f"""
listings AS (
    SELECT 'BUS' AS sumber, {trimmed_or_null("bus_body_no")} AS lokasi_var,
        nullif(rute_realisasi, '') AS route_code
    FROM bus_assignments
    UNION ALL
    SELECT 'HALTE', {trimmed_or_null("shelter_name_var")}, {trimmed_or_null("corridor_code")}
    FROM shelter_corridors),
route_rows AS (
    SELECT {trimmed_or_null("route_code")} AS route_code, nullif(route_name, '') AS route_name
    FROM routes),
route_pairs AS (SELECT * FROM listings JOIN route_rows USING (route_code))"""

LISTED_SHELTERS = f"""
listed AS (
    SELECT DISTINCT {trimmed_or_null("shelter_name_var")} AS shelter FROM shelter_corridors
    WHERE shelter IS NOT NULL)"""

CORRIDORS = f"""
corridors AS (
    SELECT DISTINCT * FROM (
        SELECT {trimmed_or_null("shelter_name_var")} AS shelter,
            {trimmed_or_null("corridor_code")} AS corridor_code
        FROM shelter_corridors)
    WHERE shelter IS NOT NULL AND corridor_code IS NOT NULL)"""

ASSIGNED = f"""
assigned AS (
    SELECT {trimmed_or_null("bus_body_no")} AS bus, {month_first_date("tanggal_realisasi")} AS since,
        {trimmed_or_null("rute_realisasi")} AS route_code
    FROM bus_assignments
    WHERE bus IS NOT NULL AND since IS NOT NULL AND route_code IS NOT NULL),
in_force AS (SELECT bus, since, min(route_code) AS route_code FROM assigned GROUP BY ALL)"""

TRIPS = f"""
gate_taps AS (
    SELECT *, row_number() OVER (PARTITION BY card_number_var ORDER BY waktu_transaksi, uuid) AS n
    FROM shelter_taps
    WHERE status_var = 'S' AND card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
        AND gate_in_boo IS NOT NULL AND shelter_name_var IS NOT NULL),
trips AS (
    SELECT i.uuid AS entry_uuid, o.uuid AS exit_uuid, i.card_number_var,
        i.waktu_transaksi AS entry_time, o.waktu_transaksi AS exit_time,
        i.shelter_name_var AS origin, o.shelter_name_var AS destination,
        coalesce(i.fare_int, 0)::BIGINT + coalesce(o.fare_int, 0) AS amount,
        {seconds_between("i.waktu_transaksi", "o.waktu_transaksi")} AS duration
    FROM gate_taps i JOIN gate_taps o ON i.card_number_var = o.card_number_var AND i.n + 1 = o.n
    WHERE i.gate_in_boo AND NOT o.gate_in_boo
        AND o.waktu_transaksi <= i.waktu_transaksi + INTERVAL 3 HOUR)"""


def build_report_ctes(taps_cte: str, run_id: str) -> str:
    """Build the three reports over cleaned taps as ``offered_<run_id>`` and ``stored_<run_id>``."""
    return f"""
offered_{run_id} AS (
    SELECT report, tanggal, group_value, gate_in_boo, route_name,
        count(*) AS jumlah_pelanggan, sum(fare_int)::BIGINT AS total_amount
    FROM (
        SELECT 'card_type' AS report, card_type_var AS group_value, NULL::VARCHAR AS route_name, t.*
        FROM {taps_cte} t
        UNION ALL
        SELECT 'fare', fare_int::VARCHAR, NULL, t.* FROM {taps_cte} t
        UNION ALL
        SELECT 'route', route_code, route_name, t.*
        FROM {taps_cte} t JOIN route_pairs p ON t.sumber = p.sumber AND t.lokasi_var = p.lokasi_var)
    WHERE is_pelanggan
    GROUP BY ALL),
stored_{run_id} AS (
    SELECT *, '{run_id}' AS etl_run_id FROM offered_{run_id}
    WHERE tanggal IS NOT NULL AND group_value IS NOT NULL AND gate_in_boo IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY report, tanggal, group_value, gate_in_boo) = 1)"""


FIRST_RUN_GOLD = f"{TAPS}, {ROUTE_PAIRS}, {build_report_ctes('taps', 'run_1')}"

SECOND_RUN_GOLD = f"""{MERGED_TAPS}, {ROUTE_PAIRS},
{build_report_ctes("taps", "run_1")}, {build_report_ctes("merged", "run_2")},
gold AS (
    SELECT * FROM stored_run_2
    UNION ALL
    SELECT * FROM stored_run_1
    ANTI JOIN stored_run_2 USING (report, tanggal, group_value, gate_in_boo))"""


def _any_unparseable(parser, *columns: str) -> str:
    return " OR ".join(
        f"(trim({name}, ' ') <> '' AND {parser(name)} IS NULL)" for name in columns
    )


_ANY_INVALID_INTEGER = " OR ".join(
    f"({as_number(name)} IS NOT NULL AND {as_int(name)} IS NULL)"
    for name in ("balance_before_int", "fare_int", "balance_after_int")
)

FILE_RECORDS = """
records AS (
    SELECT 'BUS' AS sumber, * FROM bus_tap_csv
    UNION ALL BY NAME
    SELECT 'HALTE' AS sumber, * FROM shelter_tap_csv)"""

VALIDATED_RECORDS = f"""{FILE_RECORDS},
judged AS (
    SELECT *, CASE
        WHEN coalesce(uuid, '') = '' THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY sumber, uuid) > 1 THEN 'repeated_key'
        WHEN {_any_unparseable(as_time, "waktu_transaksi", "insert_on_dtm")} THEN 'bad_time'
        WHEN {_ANY_INVALID_INTEGER} THEN 'bad_integer'
        WHEN {_any_unparseable(as_number, "p_latitude_flo", "p_longitude_flo")} THEN 'bad_coordinate'
        WHEN length(uuid) > 36 OR length(card_type_var) > 30 OR length(status_var) > 5
            OR greatest(length(shelter_name_var), length(terminal_name_var)) > 100
            OR greatest(length(armada_id_var), length(no_body_var), length(card_number_var),
                length(transcode_txt)) > 20 THEN 'too_long'
        ELSE 'accepted' END AS outcome
    FROM records)"""
