"""Test model accuracy on held-out taps and check for data leakage."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from farelake.analytics.bus_runs import reconstruct_runs
from farelake.analytics.locations import POSITION_COLUMNS
from farelake.models import (
    bus_routes,
    churn,
    demand,
    exits,
    misuse,
    segments,
    tap_failure,
)
from farelake.queries import models as queries
from farelake.queries.dataset import Dataset
from farelake.queries.models import DEFAULT_CHURN_CUTOFF, DEFAULT_CUTOFF
from tests.brute_force import area_under_roc
from tests.compare import assert_matches_sql, collect_sorted_rows, sql_rows
from tests.datasets import MONDAY, tap

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def modify_from_cutoff(cutoff, df, date_col="tanggal", **overrides):
    """Override the given columns in rows dated on or after the cutoff."""
    is_holdout = F.to_date(date_col) >= cutoff
    return df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def assert_columns_close(left_df, right_df, *columns):
    left, right = (
        {r[:-1]: r[-1] for r in collect_sorted_rows(df.select(*columns))}
        for df in (left_df, right_df)
    )
    assert left == pytest.approx(right, abs=1e-6)


def test_demand_forecast_beats_previous_week_baseline(sample):
    taps = sample.shelter_taps()
    shelters = sample.shelters()
    forecast = demand.forecast_entries(taps, shelters, DEFAULT_CUTOFF)
    assert_matches_sql(
        forecast.drop("predicted"), queries.ACTUAL_ENTRIES_SQL, sample.folder
    )
    rows = collect_sorted_rows(forecast)
    last_week = sql_rows(queries.WEEK_BEFORE_ENTRIES_SQL, sample.folder)
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    assert squared_error < 0.7 * sum(
        (row[2] - baseline[2]) ** 2 for row, baseline in zip(rows, last_week)
    )

    masked_taps = modify_from_cutoff(DEFAULT_CUTOFF, taps, is_pelanggan=False)
    masked_result = demand.forecast_entries(masked_taps, shelters, DEFAULT_CUTOFF)
    assert_columns_close(
        forecast, masked_result, "shelter_name_var", "tanggal", "predicted"
    )


def test_failed_taps_score_higher(sample):
    taps = sample.taps(keep_terminal=True)
    scored = tap_failure.score_taps(taps, DEFAULT_CUTOFF)
    assert_matches_sql(
        scored.drop("probability"), queries.TAP_OUTCOMES_SQL, sample.folder
    )
    scores = scored.toPandas()
    assert scores.probability.between(0, 1).all()
    assert scores.probability.mean() == pytest.approx(scores.failed.mean(), abs=0.02)
    assert area_under_roc(scores.failed, scores.probability) > 0.78

    masked_taps = modify_from_cutoff(
        DEFAULT_CUTOFF, taps, is_pelanggan=False, balance_after_int=0
    )
    masked_result = tap_failure.score_taps(masked_taps, DEFAULT_CUTOFF)
    assert_columns_close(scored, masked_result, "uuid", "probability")


def test_churned_cards_score_higher(sample):
    cutoff = DEFAULT_CHURN_CUTOFF
    scored = churn.score_cards(sample.taps(), cutoff)
    assert_matches_sql(
        scored.drop("probability"), queries.CHURN_OUTCOMES_SQL, sample.folder
    )
    scores = scored.toPandas()
    assert scores.probability.between(0, 1).all()
    assert area_under_roc(scores.churned, scores.probability) > 0.7

    masked_result = churn.score_cards(
        modify_from_cutoff(cutoff, sample.taps(), is_pelanggan=False), cutoff
    )
    assert_columns_close(scored, masked_result, "card_number_var", "probability")


def test_five_segments_explain_most_of_the_variance(sample):
    segmented = segments.segment_riders(sample.taps())
    assert_matches_sql(
        segmented.drop("segment"), queries.ENTRY_SHARES_SQL, sample.folder
    )
    features = segmented.drop("card_number_var").toPandas().set_index("segment")
    assert set(features.index) == set(range(5))
    squared_residuals = (features - features.groupby("segment").transform("mean")) ** 2
    assert (
        squared_residuals.sum().sum()
        < 0.4 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_exit_predictions_beat_most_frequent_destination_baseline(sample):
    predicted = exits.predict_exits(sample.trips(), DEFAULT_CUTOFF)
    assert_matches_sql(
        predicted.drop("predicted"), queries.LATER_TRIPS_SQL, sample.folder
    )
    rows = collect_sorted_rows(predicted)
    baseline_hits = sql_rows(queries.HABITUAL_LATER_TRIPS_SQL, sample.folder)
    training_destinations = sql_rows(queries.EARLIER_DESTINATIONS_SQL, sample.folder)
    assert sum(row[2] == row[3] for row in rows) > len(baseline_hits)
    assert {row[3:] for row in rows} <= set(training_destinations)

    masked_trips = modify_from_cutoff(
        DEFAULT_CUTOFF, sample.trips(), "entry_time", destination="Nowhere"
    )
    masked_result = collect_sorted_rows(
        exits.predict_exits(masked_trips, DEFAULT_CUTOFF)
    )
    assert [row[3] for row in masked_result] == [row[3] for row in rows]


def test_inferred_routes_mostly_agree_with_assignments(sample):
    inferred = bus_routes.infer_routes(
        sample.bus_taps(), sample.assignments(), DEFAULT_CUTOFF
    )
    assert_matches_sql(
        inferred.drop("predicted_route"), queries.LATER_BUS_DAYS_SQL, sample.folder
    )
    bus_days = inferred.toPandas()
    assigned = bus_days[bus_days.assigned_route.notna()]
    assert bus_days.predicted_route.notna().all()
    assert (assigned.assigned_route == assigned.predicted_route).mean() > 0.8

    masked_assignments = modify_from_cutoff(
        DEFAULT_CUTOFF, sample.assignments(), "tanggal_realisasi", rute_realisasi="X"
    )
    masked_result = bus_routes.infer_routes(
        sample.bus_taps(), masked_assignments, DEFAULT_CUTOFF
    )
    assert collect_sorted_rows(
        masked_result.drop("assigned_route")
    ) == collect_sorted_rows(inferred.drop("assigned_route"))


def test_models_handle_insufficient_training_data(dataset):
    taps = [tap("a"), tap("b", 10, gate_in_boo=False)]
    data = dataset(bus_taps=taps, shelter_taps=taps)
    cutoff = MONDAY.date()
    assert (
        tap_failure.score_taps(data.taps(keep_terminal=True), cutoff)
        .first()
        .probability
        == 0.5
    )
    assert (
        churn.score_cards(data.taps(), cutoff + timedelta(days=1)).first().probability
        == 0.5
    )
    assert segments.segment_riders(data.taps()).first().segment == 0
    assert exits.predict_exits(data.trips(), cutoff).first().predicted is None
    inferred = bus_routes.infer_routes(data.bus_taps(), data.assignments(), cutoff)
    assert inferred.first().predicted_route is None


def test_injected_misuse_gets_highest_scores(dataset):
    def make_commute_taps(card, minutes_apart=600, **second_tap_fields):
        for day in range(10):
            card_fields = {"card_number_var": card, "free_service_boo": "pass" in card}
            yield tap(f"{card}/{day}/1", day * MINUTES_PER_DAY, **card_fields)
            yield tap(
                f"{card}/{day}/2",
                day * MINUTES_PER_DAY + minutes_apart,
                **card_fields,
                **second_tap_fields,
            )

    taps = [
        row
        for n in range(40)
        for row in make_commute_taps(f"pass {n}" if n % 2 else f"card {n}")
    ]
    taps += make_commute_taps("copy", 2, p_latitude_flo=-14.3)
    taps += make_commute_taps("lent pass", 1)
    taps += make_commute_taps("hacked", balance_after_int=10_000)
    taps += make_commute_taps("far copy", 2, p_latitude_flo=-15.3)
    taps += make_commute_taps("lost sign", 2, p_latitude_flo=14.2)
    for index, row in enumerate(make_commute_taps("swapped axes", 2)):
        taps.append(
            row | dict(zip(POSITION_COLUMNS[:: 1 if index % 2 else -1], (-14.2, 47.6)))
        )
    taps += [tap(f"sold/{n}", 10 * n, card_number_var="sold rides") for n in range(60)]
    scores = misuse.score_cards(dataset(bus_taps=taps).taps())
    assert collect_sorted_rows(
        scores.where("score > 7").select("card_number_var", "likeliest")
    ) == [
        ("copy", "cloned"),
        ("far copy", "cloned"),
        ("hacked", "tampered"),
        ("lent pass", "shared_pass"),
        ("sold rides", "overused"),
    ]
    card_scores = dict(collect_sorted_rows(scores.select("card_number_var", "score")))
    assert (
        card_scores["far copy"] >= card_scores["copy"]
        and card_scores["lost sign"] == card_scores["swapped axes"] == 0
    )


def test_runs_split_on_direction_changes_and_time_gaps(dataset):
    def make_run_taps(bus, start_minute, stops):
        for step, stop in enumerate(stops):
            position = {
                "p_longitude_flo": 97.6 + stop / 100,
                "p_latitude_flo": -14.2 + stop / 400,
            }
            minute = start_minute + 5 * step
            yield tap(
                f"{bus}/{minute}",
                minute,
                no_body_var=bus,
                gate_in_boo=step < 2,
                **position,
            )

    taps = [
        *make_run_taps("A", 0, [0, 1, 2, 4]),
        *make_run_taps("A", 20, [3, 2, 1]),
        *make_run_taps("A", 200, [3, 0]),
    ]
    taps += [
        *make_run_taps("B", 12, [0, 2, 4]),
        tap("far off", 14, no_body_var="B", p_latitude_flo=50.0),
    ]
    data = dataset(
        bus_taps=taps, bus_assignments=[("3/1/2024", bus, "F1") for bus in "AB"]
    )
    runs = reconstruct_runs(data.bus_taps(), data.assignments())
    columns = (
        "no_body_var",
        "run_no",
        "direction",
        "boardings",
        "peak_load",
        "headway_seconds",
    )
    # Stop 2 is the midpoint. The runs' linear fits cross it at minutes 8 3/7, 25, 201 2/3 and 17.
    assert collect_sorted_rows(runs.select(*columns, "wrong_fixes", "is_reliable")) == [
        ("A", 1, 1, 2, 2, None, 0, True),
        ("A", 2, -1, 2, 2, None, 0, True),
        ("A", 3, -1, 2, 2, 12_100 - 1500, 0, False),
        ("B", 1, 1, 3, 3, 1020 - 506, 1, True),
    ]


def make_tap_at_km(bus, minute, km, copy=0):
    latitude = -14.2 + km / 111.195
    return tap(
        f"{bus}/{minute}/{copy}", minute, no_body_var=bus, p_latitude_flo=latitude
    )


def test_runs_are_independent_of_tap_frequency(dataset):
    def make_round_trip_taps(bus, interval):
        return [
            make_tap_at_km(bus, minute, 10 - abs(minute % 100 - 50) / 5)
            for minute in range(0, 401, interval)
        ]

    conflicting_taps = [
        make_tap_at_km("dense", 20, 4, copy=1),
        make_tap_at_km("dense", 20, 9, copy=2),
    ]
    data = dataset(
        bus_taps=make_round_trip_taps("dense", 1)
        + conflicting_taps
        + make_round_trip_taps("sparse", 10)
    )
    runs = reconstruct_runs(data.bus_taps(), data.assignments())
    assert collect_sorted_rows(
        runs.select("no_body_var", "run_no", "direction", "ended_at")
    ) == [
        (bus, run_no, 1 if run_no % 2 else -1, MONDAY + timedelta(minutes=50 * run_no))
        for bus in ("dense", "sparse")
        for run_no in range(1, 9)
    ]


def test_sparse_taps_on_long_route_are_not_treated_as_outliers(dataset):
    urban_taps = [make_tap_at_km("A", minute, minute / 20) for minute in range(40)]
    data = dataset(
        bus_taps=urban_taps
        + [make_tap_at_km("A", 40 + km, km) for km in (20, 40, 60, 80)]
    )
    runs = reconstruct_runs(data.bus_taps(), data.assignments())
    assert collect_sorted_rows(runs.select("length_km", "fixes", "wrong_fixes")) == [
        (80.0, 44, 0)
    ]


def test_forecast_excludes_outages_by_default(dataset):
    daily_counts = enumerate([10, 1, 10])
    taps = [
        tap(f"{day}/{n}", day * MINUTES_PER_DAY)
        for day, count in daily_counts
        for n in range(count)
    ]
    data = dataset(shelter_taps=taps, shelter_corridors=[("Harbour", "1", None)])
    inputs = data.shelter_taps(), data.shelters(), MONDAY.date() + timedelta(days=3), 1
    assert demand.forecast_entries(*inputs).first().predicted == pytest.approx(10)
    with_outage = demand.forecast_entries(*inputs, outage_share=0)
    assert with_outage.first().predicted == pytest.approx(7, abs=0.01)


def test_every_bus_tap_belongs_to_one_run(spark, awkward_dir, as_if_large):
    data = Dataset(spark, awkward_dir)
    runs = reconstruct_runs(data.bus_taps(), data.assignments())
    totals = runs.groupBy("no_body_var", "tanggal").agg(
        F.sum("boardings"), F.sum("alightings")
    )
    expected_sql = """SELECT no_body_var, waktu_transaksi::DATE, count(*) FILTER (gate_in_boo),
            count(*) FILTER (NOT gate_in_boo)
        FROM bus_taps
        WHERE status_var = 'S' AND no_body_var IS NOT NULL AND waktu_transaksi IS NOT NULL
        GROUP BY 1, 2"""
    assert collect_sorted_rows(totals) == sql_rows(expected_sql, awkward_dir)
