"""Test column expressions. The corrupted fields are synthetic test data."""

import random
import re
import sys
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, geo, parsing, text
from farelake.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def apply(column_fn, inputs, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        results = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
        return dict(zip(inputs, results, strict=True))

    return apply


def test_normalize_body_number_keeps_three_letters_and_three_digits(evaluate):
    expected = {
        "HQW4821": "HQW-482",
        "qx 7_c": "QXC-007",
        "é٣ab12": "AB-012",
        "123": "-123",
        "XYZ": "XYZ-000",
        "": "-000",
        None: "-",
    }
    assert evaluate(text.normalize_body_number, expected) == expected


def test_strip_key_trims_only_unicode_whitespace(evaluate):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    expected = {f"{space}0 5{space}": "0 5" for space in spaces}
    expected |= {
        "\u200b05": "\u200b05",
        "\x1c5": "\x1c5",
        " \t": None,
        "": None,
        None: None,
    }
    assert evaluate(text.strip_key, expected) == expected


def test_ascii_case_conversion_preserves_non_ascii_letters(evaluate):
    assert evaluate(text.ascii_upper, ["náß"]) == {"náß": "Náß"}
    assert evaluate(text.ascii_lower, ["NÁİ"]) == {"NÁİ": "nÁİ"}


def test_integer_parsing_matches_exact_arithmetic(evaluate):
    rng = random.Random(1)
    tiny_fraction = "0" * 30 + "1"
    inputs = {
        "".join(rng.choices("0012 .e+-", k=rng.randint(0, 6))) for _ in range(4000)
    }
    inputs |= {
        "1e400",
        "1e-400",
        "7\n",
        "\t7",
        "٣",
        "1d",
        "NaN",
        "0x10",
        "3,200",
        f"1.{tiny_fraction}",
    }
    inputs |= {
        "1.234567891e9",
        "1.2345678911e9",
        "1234567891.1",
        "1000000000.00001",
        "0e-999",
    }
    for bound in (
        "2147483646",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ):
        inputs |= {
            bound,
            f"{bound}.0",
            f"{bound}.{tiny_fraction}",
            f"{bound}.{'9' * 30}",
            f"{bound}0e-1",
        }

    number_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    parsed = evaluate(parsing.parse_int, inputs)
    unrepresentable = evaluate(parsing.is_unfit_for_int, inputs)
    out_of_range = evaluate(parsing.is_beyond_int, inputs)
    for field in inputs:
        number = Fraction(field) if number_pattern.fullmatch(field) else None
        overflows = number is not None and not -(2**31) <= number <= 2**31 - 1
        is_valid_int = number is not None and not overflows and number.denominator == 1
        assert parsed[field] == (number if is_valid_int else None), field
        assert unrepresentable[field] == (
            number is not None and not is_valid_int
        ), field
        assert bool(out_of_range[field]) == overflows, field


def test_parse_timestamp_rejects_incomplete_and_invalid_values(evaluate):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29 23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2024-03-10 02:30:00.1234567": None,
        "2024-02-30 08:00:00": None,
        "2024-03-10 24:00:00": None,
        "2024-03-10 23:59:60": None,
        "2024-03-10T02:30:00": None,
        "2024-03-10 02:30:00\n": None,
        "2024-03-10": None,
        "now": None,
    }
    assert evaluate(parsing.parse_timestamp, expected) == expected


def test_assignment_dates_are_parsed_month_first(evaluate):
    expected = {"7/3/2025": date(2025, 7, 3), "03/09/2024": date(2024, 3, 9)}
    expected |= dict.fromkeys(
        ["25/3/2024", "2/30/2024", "7/3/25", "7/3/2025 x", "tbd", "", None]
    )
    assert evaluate(parsing.parse_month_first_date, expected) == expected


def test_parse_bool_uses_default_for_missing_and_unknown_values(evaluate):
    known = dict.fromkeys(["False", " f ", "NO", "n", "0"], False) | {
        "True": True,
        "1": True,
    }
    unknown = ["", "junk", None]
    assert evaluate(parsing.parse_bool, [*known, *unknown]) == known | dict.fromkeys(
        unknown, True
    )
    strict_results = evaluate(
        lambda col: parsing.parse_bool(col, None), [*known, *unknown]
    )
    assert strict_results == known | dict.fromkeys(unknown)


def test_floor_time_ignores_session_time_zone(evaluate):
    times = [
        datetime(2024, 3, 10, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    times += [datetime(1, 1, 1, 0, 30), datetime(9999, 12, 31, 23, 30)]
    floored = evaluate(
        lambda t: clock.floor_time(t, timedelta(hours=1)), times, "timestamp_ntz"
    )
    assert floored == {
        time: time.replace(minute=0, second=0, microsecond=0) for time in times
    }


def test_whole_seconds_rounds_toward_negative_infinity(evaluate):
    expected = {
        timedelta(seconds=s): s // 1
        for s in (-2, -1.5, -0.000001, 0, 0.999999, 86_400.5)
    }
    assert evaluate(clock.whole_seconds, expected, "interval day to second") == expected


def test_equatorial_degree_is_111_km_including_across_antimeridian(evaluate):
    lat = F.lit(0.0)
    start_lon = F.lit(179.5)
    end_lons = [178.5, -179.5, None]
    distances = evaluate(
        lambda end_lon: geo.distance_km(lat, start_lon, lat, end_lon),
        end_lons,
        "double",
    )
    km_per_degree = pytest.approx(111.19493)
    assert distances == {178.5: km_per_degree, -179.5: km_per_degree, None: None}
