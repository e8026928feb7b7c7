"""Tests for distinct card counts in subtotals, using synthetic card numbers."""

import re
from itertools import product

from pyspark.sql import functions as F

from farelake.analytics.ridership import SUBTOTAL_COLUMNS, subtotals
from farelake.session import create_local_dataframe
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.datasets import MONDAY


def test_subtotals_match_cube_without_grouping_by_card_after_expansion(
    spark, fixed_plans
):
    dimension_values = (
        [MONDAY.date(), None],
        ["BUS", "HALTE"],
        ["Blue", "blue", None],
        [True, False, None],
    )
    groups = enumerate(product(["001", "002", None], *dimension_values))
    taps = create_local_dataframe(
        spark,
        2
        * [
            (*group, index % 4 or None, True)
            for index, group in groups
            if index % 5 < 2
        ],
        "card_number_var string, tanggal date, sumber string, card_type_var string,"
        " gate_in_boo boolean, fare_int int, is_pelanggan boolean",
    )
    measures = F.count("*"), F.count_distinct("card_number_var"), F.sum("fare_int")
    cube = taps.cube(*SUBTOTAL_COLUMNS).agg(*measures, F.grouping_id())
    result = subtotals(taps).select(
        *SUBTOTAL_COLUMNS, "taps", "cards", "amount", "rolled_up"
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(cube)

    plan_after_last_generate = get_physical_plan(result).partition("Generate")[0]
    assert not re.search(r"Aggregate\(keys=\[card_number_var", plan_after_last_generate)
