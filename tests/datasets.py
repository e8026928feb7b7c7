"""Builders for small test datasets. All cards, names and corrupted fields are synthetic."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.jobs.dimensions import DimensionFiles
from farelake.queries.dataset import TABLE_SCHEMAS
from farelake.schemas import ASSIGNMENTS, ROUTES, SHELTERS, Table

MONDAY = datetime(2024, 3, 4, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def tap(uuid: str | None, minutes: float = 0, **changes: object) -> dict:
    """Build a successful, paid entry ``minutes`` after ``MONDAY``, with both feeds' columns."""
    event_time = MONDAY + timedelta(minutes=minutes)
    return {
        "uuid": uuid,
        "waktu_transaksi": event_time,
        "armada_id_var": "AR1",
        "no_body_var": "ABC1234",
        "shelter_name_var": "Harbour",
        "terminal_name_var": "Gate 1",
        "card_number_var": "001",
        "card_type_var": "Blue",
        "balance_before_int": 10_000,
        "fare_int": 3500,
        "balance_after_int": 6500,
        "transcode_txt": "TX1",
        "gate_in_boo": True,
        "p_latitude_flo": -14.2,
        "p_longitude_flo": 97.6,
        "status_var": "S",
        "free_service_boo": False,
        "insert_on_dtm": event_time + timedelta(minutes=1),
        **changes,
    }


def as_record(row: Mapping[str, object]) -> dict:
    """Convert a typed row to CSV string fields, preserving nulls."""
    return {name: None if value is None else str(value) for name, value in row.items()}


def write_table(path: Path, table: Table, rows: Iterable[Mapping | Sequence]) -> None:
    """Write dictionaries, or tuples in column order, as one Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_dataset(output_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(output_dir)


def write_csv_file(
    path: Path, header: Sequence[str], rows: Iterable[Mapping | Sequence]
) -> str:
    """Write a CSV file with the standard library writer, which uses CRLF line endings."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(header)
        writer.writerows(
            map(row.get, header) if isinstance(row, Mapping) else row for row in rows
        )
    return str(path)


def write_dimension_files(output_dir: Path) -> DimensionFiles:
    """Write dimension CSVs for :func:`tap`. Its bus has four assignments; route 9 has two names."""
    rows_by_table = {
        ROUTES: [("2\xa0", 'Two, "fast"'), ("11", " Eleven"), ("9", "Ring"), ("9", "")],
        SHELTERS: [("\tHarbour", " 2", "Old name"), ("Mill", "9", "Ring")],
        ASSIGNMENTS: [
            ("3/1/2024", " ABC1234 ", "2"),
            ("tbd", "ABC1234", "2"),
            ("04/01/2024", "ABC1234", " 2"),
            ("4/2/2024", "ABC1234", "11"),
        ],
    }
    paths = [
        write_csv_file(output_dir / f"{table.name}.csv", list(table.columns), rows)
        for table, rows in rows_by_table.items()
    ]
    return DimensionFiles(*paths)


_SHELTERS = [
    "Hub",
    "Quay",
    "Mill",
    'The "Old", Fort',
    "Zoé",
    "😀 Park",
    "￮ Lane",
    "Far Field",
]
_UNLISTED_SHELTERS = ["", "hub ", "Qauy", "Zoe", "A very long name indeed"]
_BUSES = ["HOT100", "ABC1234", "ABC1239", "abc123_x", "QX7", "LONE55"]
_CLOCK_RESET_TIMESTAMPS = [datetime(2000, 1, 1), datetime(1969, 12, 31, 23, 59, 1)]
_TIME_STEPS = [0, 0, 1, 5, 6, 60, 61, 300, 900, 2700, 3600, 10_800]
_INVALID_FIELD_VALUES = {
    "uuid": [None, "", " ", "twin", "twin", "x" * 37],
    "waktu_transaksi": [
        "",
        " ",
        "soon",
        "2024-02-30 08:00:00",
        " 2024-03-10 02:30:00.5 ",
    ],
    "insert_on_dtm": [
        "2024-03-09",
        "2024-03-09 24:00:00",
        "2024-03-09 08:00:00.1234567",
    ],
    "fare_int": [
        "3200.0",
        "32e2",
        " 800 ",
        "+5",
        "3200.5",
        "2147483648",
        "-2147483648",
        "8 cr",
    ],
    "balance_after_int": ["\t7", "1e400", ".0", "5.", "1_0", "٣"],
    "gate_in_boo": ["f", " NO ", "0", "t", "", "?", None, "false\t"],
    "p_latitude_flo": ["-14,2", "NaN", "1d", " 1e1 ", ""],
    "card_type_var": [
        "two\nlines",
        "cr\r\nlf",
        'a "b", c',
        "back\\",
        "é" * 30,
        "é" * 31,
        "#",
        "",
    ],
}


def generate_edge_case_tables(seed: int, n_taps: int = 900) -> dict[str, list]:
    """Generate skewed tables where one card, bus and shelter each have over a third of the taps."""
    rng = random.Random(seed)
    ids = [f"{rng.getrandbits(40):010x}" for _ in range(3 * n_taps)] + [
        "",
        " ",
        "A",
        "a",
        "é",
    ]
    tables = {}
    for feed in ("bus", "shelter"):
        taps = _generate_edge_case_taps(rng, rng.sample(ids, n_taps))
        next_batch = {
            row["uuid"]: row
            for row in _generate_edge_case_taps(rng, rng.sample(ids, n_taps // 5))
        }
        for row in rng.sample(taps, n_taps // 4):
            next_batch[row["uuid"]] = row | rng.choice(
                [{}, {"status_var": "VOID"}, {"fare_int": None}]
            )
        records = [
            as_record(row)
            for row in _generate_edge_case_taps(rng, rng.sample(ids, n_taps // 2))
        ]
        invalid_fields = [
            {name: value}
            for name, values in _INVALID_FIELD_VALUES.items()
            for value in values
        ]
        for record, fields in zip(records, 2 * invalid_fields):
            record.update(fields)
        tables |= {
            f"{feed}_taps": taps,
            f"{feed}_taps_next": list(next_batch.values()),
            f"{feed}_tap_csv": records,
        }

    dates = [
        "3/8/2024",
        "03/09/2024",
        "3/10/2024",
        "3/11/2024",
        "2/30/2024",
        "tbd",
        "",
        None,
    ]
    route_codes = ["1", "2", "11", "05", "F7", " F7", "two", "lost", "", None]
    tables |= {
        "routes": [
            ("1", "One"),
            ("1\xa0", "One"),
            ("\t2", 'Two, "express"\nnights'),
            ("11", ""),
            ("05", " padded "),
            ("F7", None),
            ("two", "Named"),
            ("two", None),
            ("", "Blank"),
            (None, None),
        ],
        "shelter_corridors": [
            *(
                (name, rng.choice(route_codes[:5]), "Line")
                for name in 2 * _SHELTERS[:-1]
            ),
            ("\u2003Hub ", " two", ""),
            ("Far Field", "lost", None),
            ("Unused", "1", "Line"),
            (" ", "1", "Line"),
            (None, None, None),
        ],
        "bus_assignments": [
            *(
                (rng.choice(dates), bus, rng.choice(route_codes))
                for bus in 8 * _BUSES[:-1]
            ),
            ("3/8/2024", " HOT100\t", "1"),
            ("3/8/2024", "", "1"),
            (None, None, None),
        ],
    }
    stops = [
        (
            rng.choice([*route_codes, "1\t"]),
            rng.choice([*range(9), None]),
            rng.choice([*_SHELTERS, " Hub", "", None, None, None, None, None, None]),
            rng.choice([*(-14.2 + step / 3000 for step in range(0, 12, 5)), 0.0, None]),
            rng.choice(
                [*(97.6 + step / 150 for step in (0, 0, 0, 1, 2, 3)), 0.0, math.nan]
            ),
        )
        for _ in range(60)
    ]
    cards_to_erase = ["000", "000", " c1\xa0", "00", "", None, "unknown"]
    return tables | {
        "routes_fixed": [*tables["routes"][1:7], ("11", "Eleven"), ("lost", "Found")],
        "shelter_corridors_fixed": tables["shelter_corridors"][5:],
        "bus_assignments_fixed": tables["bus_assignments"][::2],
        "route_stops": stops + stops[:9],
        "erasure_requests": [
            (request_id, card, MONDAY) for request_id, card in enumerate(cards_to_erase)
        ],
    }


def _generate_edge_case_taps(rng: random.Random, ids: Sequence[str]) -> list[dict]:
    def sample_skewed(hot_value: object, *other_values: object) -> object:
        return hot_value if rng.random() < 0.45 else rng.choice(other_values)

    def maybe_replace(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    rows, event_time = [], datetime(2024, 3, 10, 2)
    for uuid in ids:
        if rng.random() < 0.15:
            event_time = datetime(2024, 3, 8) + timedelta(
                minutes=15 * rng.randrange(4 * 96)
            )
            event_time += timedelta(days=maybe_replace(0, -9, 7, 21, 27))
        event_time += timedelta(
            seconds=rng.choice(_TIME_STEPS),
            microseconds=maybe_replace(0, -1, 1, 500_000),
        )
        shelter = sample_skewed(*_SHELTERS)
        balance = rng.choice([0, 3200, 6400, 9600])
        fare = sample_skewed(3200, 0, 800, -3200)
        row = {
            "waktu_transaksi": maybe_replace(event_time, *_CLOCK_RESET_TIMESTAMPS),
            "armada_id_var": "AR1",
            "no_body_var": maybe_replace(
                sample_skewed(*_BUSES), "", "qx 7", "ABC-123", " HOT100"
            ),
            "shelter_name_var": maybe_replace(shelter, *_UNLISTED_SHELTERS),
            "terminal_name_var": sample_skewed("Gate 1", "Gate 1", "Gate 2", ""),
            "card_number_var": sample_skewed(
                "000", "", "0", *(f"c{i}" for i in range(12))
            ),
            "card_type_var": sample_skewed(
                "Blue", "blue\xa0", "", "Náv", 'a,"b"', "x\ny", "😀", "￮"
            ),
            "balance_before_int": maybe_replace(balance, 2**31 - 1, -(2**31)),
            "fare_int": maybe_replace(fare, 2**31 - 1, -(2**31)),
            "balance_after_int": maybe_replace(balance - fare, 2**31 - 1, 1),
            "transcode_txt": rng.choice(["TX1", "TX2 ", ""]),
            "gate_in_boo": rng.random() < 0.6,
            "p_latitude_flo": maybe_replace(
                -14.2 + rng.randrange(12) / 3000, 0.0, -0.0, 91.0, math.inf
            ),
            "p_longitude_flo": maybe_replace(
                97.6 + _SHELTERS.index(shelter) / 150, 0.0, -180.0, math.nan
            ),
            "status_var": maybe_replace(
                sample_skewed("S", "S", "S", "F", "E01"), "s", "S ", ""
            ),
            "free_service_boo": rng.random() < 0.2,
            "insert_on_dtm": event_time
            + timedelta(seconds=rng.choice([-90.5, -0.25, 0, 7, 86_400])),
        }
        with_nulls = {
            name: maybe_replace(value, value, None) for name, value in row.items()
        }
        rows.append({"uuid": uuid, **with_nulls})
    return rows
