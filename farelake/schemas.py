"""Schema definitions for the warehouse tables.

Table and column names are Indonesian and form the contract with feeds and report consumers:
``waktu`` is time, ``tanggal`` date, ``sumber`` feed, ``lokasi`` location, ``halte`` shelter,
``realisasi`` deployment, ``tarif`` fare, ``pelanggan`` customer and ``jumlah`` count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, key and storage layout.

    A ``varchar(n)`` column is stored as a plain string; the jobs validate its length.
    ``partition_day`` is a SQL date or timestamp expression whose calendar day determines each
    row's partition. Summary tables use the first day of the week or month to avoid small files.

    Streaming writes are append-only and are merged on read in one of two ways. An
    ``is_change_log`` table holds inserts and retractions. A table with a ``precedence``, which is
    a SQL sort order, is deduplicated to the first row per key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_day: str | None = None
    is_change_log: bool = False
    precedence: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column, in order."""
        return {
            name: _VARCHAR.sub("string", dtype) for name, dtype in self.columns.items()
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length, in characters, of each ``varchar`` column."""
        matches = {
            name: _VARCHAR.fullmatch(dtype) for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def columns_of_type(self, dtype: str) -> list[str]:
        """Return the names of the columns with the given Spark type."""
        return [
            name for name, column_type in self.types.items() if column_type == dtype
        ]

    def only(self, *names: str) -> dict[str, str]:
        """Return the definitions of the named columns, for reuse in another table's schema."""
        return {name: self.columns[name] for name in names}

    def as_text(self) -> Table:
        """Return a table with the same columns typed as strings, for raw CSV data."""
        return Table(self.name, dict.fromkeys(self.columns, "string"))

    def quarantine(self) -> Table:
        """Return the quarantine table for this table's rejected rows and rejection reasons."""
        return Table(f"{self.name}_rejected", {**self.types, "reason": "string"})


AUDIT_COLUMNS = {"etl_run_id": "varchar(50)", "etl_loaded_at": "timestamp_ntz"}

_TAP_DETAILS = {
    "card_number_var": "varchar(20)",
    "card_type_var": "varchar(30)",
    "balance_before_int": "int",
    "fare_int": "int",
    "balance_after_int": "int",
    "transcode_txt": "varchar(20)",
    "gate_in_boo": "boolean",
    "p_latitude_flo": "double",
    "p_longitude_flo": "double",
    "status_var": "varchar(5)",
    "free_service_boo": "boolean",
    "insert_on_dtm": "timestamp_ntz",
}
_TAP_IDENTITY = {
    "uuid": "varchar(36)",
    "sumber": "varchar(10)",
    "waktu_transaksi": "timestamp_ntz",
    "tanggal": "date",
    "lokasi_var": "varchar(100)",
}


def _make_source_table(name: str, **feed_columns: str) -> Table:
    columns = {
        "uuid": "varchar(36)",
        "waktu_transaksi": "timestamp_ntz",
        **feed_columns,
    }
    return Table(name, {**columns, **_TAP_DETAILS}, key=("uuid",))


def _make_report_table(name: str, group_key: str, **group_columns: str) -> Table:
    columns = {"tanggal": "date", **group_columns, "gate_in_boo": "boolean"}
    measures = {"jumlah_pelanggan": "bigint", "total_amount": "bigint"}
    return Table(
        name,
        {**columns, **measures, **AUDIT_COLUMNS},
        ("tanggal", group_key, "gate_in_boo"),
    )


BUS_SOURCE = _make_source_table(
    "dummy_transaksi_bus", armada_id_var="varchar(20)", no_body_var="varchar(20)"
)
SHELTER_SOURCE = _make_source_table(
    "dummy_transaksi_halte",
    shelter_name_var="varchar(100)",
    terminal_name_var="varchar(100)",
)

ROUTES = Table(
    "ref_routes",
    {"route_code": "varchar(10)", "route_name": "varchar(100)"},
    key=("route_code",),
)
SHELTERS = Table(
    "ref_shelter_corridor",
    {
        "shelter_name_var": "varchar(100)",
        "corridor_code": "varchar(10)",
        "corridor_name": "varchar(100)",
    },
    key=("shelter_name_var",),
)
ASSIGNMENTS = Table(
    "stg_realisasi_bus",
    {
        "tanggal_realisasi": "date",
        "bus_body_no": "varchar(20)",
        "rute_realisasi": "varchar(20)",
    },
)

ROUTE_STOPS = Table(
    "ref_route_stops",
    {
        "route_code": "varchar(10)",
        "stop_no": "int",
        "shelter_name_var": "varchar(100)",
        "p_latitude_flo": "double",
        "p_longitude_flo": "double",
    },
)
ERASURE_REQUESTS = Table(
    "erasure_requests",
    {
        "request_id": "bigint",
        "card_number_var": "varchar(20)",
        "requested_at": "timestamp_ntz",
    },
    key=("request_id",),
)
ERASED_CARDS = Table("erased_cards", {"card_digest": "string"}, key=("card_digest",))

BRONZE = Table("stg_transaksi_raw", {**_TAP_IDENTITY, **_TAP_DETAILS, **AUDIT_COLUMNS})
SILVER = Table(
    "stg_transaksi_clean",
    {
        **_TAP_IDENTITY,
        "lokasi_standardized": "varchar(20)",
        "card_number_var": "varchar(20)",
        "card_type_var": "varchar(30)",
        "balance_before_int": "int",
        "fare_int": "int",
        "balance_after_int": "int",
        "gate_in_boo": "boolean",
        "status_var": "varchar(5)",
        "is_pelanggan": "boolean",
        "free_service_boo": "boolean",
        **AUDIT_COLUMNS,
    },
    key=("uuid",),
    partition_day="tanggal",
)

CARD_TYPE_REPORT = _make_report_table(
    "cube_by_card_type", "card_type_var", card_type_var="varchar(30)"
)
ROUTE_REPORT = _make_report_table(
    "cube_by_route", "route_code", route_code="varchar(20)", route_name="varchar(100)"
)
FARE_REPORT = _make_report_table("cube_by_tarif", "fare_int", fare_int="int")

WAREHOUSE_TABLES = (
    BUS_SOURCE,
    SHELTER_SOURCE,
    ROUTES,
    SHELTERS,
    ASSIGNMENTS,
    BRONZE,
    SILVER,
    CARD_TYPE_REPORT,
    ROUTE_REPORT,
    FARE_REPORT,
)
