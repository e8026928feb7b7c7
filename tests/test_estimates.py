"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farelake.analytics import estimates as analytics
from farelake.analytics.ridership import sample_taps_for_audit
from farelake.queries import estimates
from farelake.queries.dataset import Dataset
from farelake.queries.ridership import AUDIT_POPULATION_SQL
from farelake.session import create_local_dataframe
from tests.compare import collect_sorted_rows, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_last_column_is_close(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], 0.05, 1
    )


def test_approx_route_riders_are_close_to_exact_counts(spark, data_dir):
    exact_sql = estimates.EXACT_ROUTE_RIDERS_SQL
    estimated = collect_sorted_rows(estimates.approx_route_riders(spark, data_dir))
    assert_last_column_is_close(estimated, sql_rows(exact_sql, data_dir))


def test_rollup_of_sketches_from_two_runs_is_close_to_exact_counts(spark, data_dir):
    exact_sql = estimates.EXACT_SHELTER_RIDERS_SQL
    estimated = collect_sorted_rows(estimates.approx_riders_rollup(spark, data_dir))
    assert_last_column_is_close(estimated, sql_rows(exact_sql, data_dir))


def test_balance_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = estimates.SORTED_BALANCES_SQL
    groups = {
        (card_type, week): values
        for card_type, week, values in sql_rows(exact_sql, data_dir)
    }
    estimated = collect_sorted_rows(estimates.approx_balance_quantiles(spark, data_dir))
    assert len(estimated) == 6 * len(groups)
    for card_type, week, percentile, tap_count, balance in estimated:
        values, tolerance = groups[card_type, week], tap_count / 100 + 1
        min_rank = bisect_left(values, balance) + 1
        max_rank = bisect_right(values, balance)
        assert tap_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= tap_count * percentile / 100 <= max_rank + tolerance
        )


def test_corridor_overlap_lists_every_pair(spark, data_dir):
    exact_sql = estimates.CORRIDOR_CARDS_SQL
    cards = {
        corridor: set(card_numbers)
        for corridor, card_numbers in sql_rows(exact_sql, data_dir)
    }
    assert collect_sorted_rows(estimates.approx_corridor_overlap(spark, data_dir)) == [
        (a, b, len(cards[a] | cards[b]), len(cards[a] & cards[b]))
        for a, b in combinations(cards, 2)
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    def make_taps(shelter, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS card_number_var",
            f"'{shelter}' AS lokasi_var",
            "DATE '2024-03-04' AS tanggal",
            "true AS is_pelanggan",
        )

    taps = make_taps("A", 0, 300_000).union(make_taps("B", 200_000, 500_000))
    sketches = analytics.build_rider_sketches(taps)
    assert sketches.agg(F.max(F.length("cards"))).first()[0] < 10_000
    rider_counts = [
        row.approx_cards
        for row in analytics.estimate_riders_by_period(sketches).collect()
    ]
    assert rider_counts == pytest.approx(6 * [300_000], rel=0.05)

    shelters = create_local_dataframe(
        spark, ["A1", "B2"], "shelter_name_var string, corridor_code string"
    )
    (overlap,) = analytics.estimate_corridor_overlap(taps, shelters).collect()
    assert (overlap.either_cards, overlap.shared_cards) == pytest.approx(
        (500_000, 100_000), abs=20_000
    )


def test_audit_sample_draws_unbiased_one_percent_per_stratum(
    spark, data_dir, as_if_large
):
    population = {
        uuid: details for uuid, *details in sql_rows(AUDIT_POPULATION_SQL, data_dir)
    }
    taps = Dataset(spark, data_dir).taps()
    sample = collect_sorted_rows(sample_taps_for_audit(taps))
    draws = defaultdict(list)
    for day, feed, draw_no, uuid, fare, size, weight in sample:
        assert [day, feed, fare, size] == population[uuid][:4]
        assert weight == size / math.ceil(size / 100)
        draws[day, feed].append(draw_no)
    sample_sizes = {
        (day, feed): math.ceil(size / 100)
        for day, feed, _, size, _ in population.values()
    }
    assert draws == {
        stratum: list(range(1, num_draws + 1))
        for stratum, num_draws in sample_sizes.items()
    }

    mean_position = sum(population[row[3]][4] for row in sample) / len(sample)
    assert mean_position == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))
    assert collect_sorted_rows(sample_taps_for_audit(taps.repartition(5))) == sample
    assert collect_sorted_rows(sample_taps_for_audit(taps, seed=1)) != sample
