"""Test analytics boundary conditions, ties and nulls with hand-written inputs and results."""

from datetime import date, datetime, timedelta

from farelake.analytics import (
    card_audit,
    customers,
    fares,
    feed_quality,
    fleet,
    shelters,
    stops,
    trips,
)
from farelake.plans.bronze import union_feeds
from tests.compare import collect_sorted_rows
from tests.datasets import MONDAY, tap

MINUTES_PER_DAY = 24 * 60
MICROSECOND_IN_MINUTES = 1 / 60e6
MON, TUE, THU = (date(2024, 3, day) for day in (4, 5, 7))


def timestamp_at(minutes):
    return MONDAY + timedelta(minutes=minutes)


def make_card_tap(card, uuid, minutes=0, **overrides):
    return tap(uuid, minutes, card_number_var=card, **overrides)


def make_ride_taps(card, origin, destination, entry_minute, exit_minute):
    yield make_card_tap(card, f"{card} in", entry_minute, shelter_name_var=origin)
    yield make_card_tap(
        card,
        f"{card} out",
        exit_minute,
        shelter_name_var=destination,
        gate_in_boo=False,
    )


def test_stored_value_is_forward_filled_across_service_days(dataset):
    clock_reset = {"waktu_transaksi": datetime(2000, 1, 1), "balance_after_int": 7}
    taps = [
        make_card_tap("1", "a", balance_after_int=100),
        make_card_tap("1", "b", balance_after_int=50),
        make_card_tap(
            "2", "c", MINUTES_PER_DAY, card_type_var=" red", balance_after_int=30
        ),
        make_card_tap("1", "d", 3 * MINUTES_PER_DAY, **clock_reset),
        make_card_tap("3", "e", insert_on_dtm=None, **clock_reset),
        make_card_tap("2", "f", 3 * MINUTES_PER_DAY, balance_after_int=2**31 - 1),
    ]
    stored_value_df = fares.stored_value(dataset(bus_taps=taps).taps())
    assert collect_sorted_rows(
        stored_value_df.select("brand", "tanggal", "cards", "change", "stored_value")
    ) == [
        ("BLUE", MON, 1, 50, 50),
        ("BLUE", TUE, 1, 0, 50),
        ("BLUE", THU, 1, -43, 7),
        ("RED", TUE, 1, 30, 30),
        ("RED", THU, 1, 0, 30),
    ]


def test_decline_recovery_hour_and_day_bounds_are_inclusive(dataset):
    delays = {
        "1": 60,
        "2": 60 + MICROSECOND_IN_MINUTES,
        "3": MINUTES_PER_DAY,
        "4": MINUTES_PER_DAY + MICROSECOND_IN_MINUTES,
        "5": -1,
    }
    taps = [
        make_card_tap(card, f"declined {card}", status_var="F")
        for card in (*delays, None)
    ]
    taps += [
        make_card_tap(card, f"back {card}", delay) for card, delay in delays.items()
    ]
    assert collect_sorted_rows(
        fares.decline_recovery(dataset(bus_taps=taps).taps())
    ) == [(MON, 5, 1, 2, 1, 1)]


def test_spend_equal_to_fare_cap_is_not_capped(dataset):
    taps = [
        make_card_tap("1", "a"),
        make_card_tap("1", "b"),
        make_card_tap("2", "c"),
        make_card_tap("2", "d", fare_int=None),
    ]
    impact_df = fares.fare_cap_impact(dataset(bus_taps=taps).taps(), [3500])
    assert collect_sorted_rows(impact_df) == [
        (date(2024, 3, 1), 3500, 2, 1, 10_500, 3500)
    ]


def test_double_charge_one_minute_window_is_inclusive(dataset):
    taps = [
        tap("a"),
        tap("b", 1),
        tap("c", 2 + MICROSECOND_IN_MINUTES),
        tap("d", 2 + MICROSECOND_IN_MINUTES),
    ]
    taps += [
        tap("free", 2.5, fare_int=0),
        tap("away", 2.5, no_body_var="X"),
        make_card_tap(None, "e", 2.5),
    ]
    result_df = card_audit.double_charges(dataset(bus_taps=taps).taps())
    pairs_df = result_df.select("uuid", "previous_uuid", "gap_seconds")
    assert collect_sorted_rows(pairs_df) == [("b", "a", 60), ("d", "c", 0)]


def test_balance_mismatches_skip_null_balances(dataset):
    balances = dict(
        a=(7000, 3500), b=(None, 0), c=(9000, 5500), d=(4000, 500), e=(500, 0)
    )
    taps = [
        tap(uuid, balance_before_int=before, balance_after_int=after)
        for uuid, (before, after) in balances.items()
    ]
    result_df = card_audit.find_balance_mismatches(dataset(bus_taps=taps).taps())
    assert collect_sorted_rows(
        result_df.select("uuid", "previous_uuid", "kind", "carry_gap")
    ) == [
        ("c", "a", "top_up", 5500),
        ("d", "c", "unseen_spend", -1500),
        ("e", "d", "wrong_deduction", 0),
    ]


def test_impossible_travel_must_exceed_distance_margin_and_max_speed(dataset):
    movements = {"near": (0, 0.017), "slow": (9, 0.1), "fast": (8, 0.1)}
    taps = [make_card_tap(card, f"{card} 1") for card in movements]
    taps += [
        make_card_tap(card, f"{card} 2", delay, p_latitude_flo=-14.2 + lat_delta)
        for card, (delay, lat_delta) in movements.items()
    ]
    result_df = card_audit.find_impossible_travel(dataset(bus_taps=taps).taps())
    assert collect_sorted_rows(
        result_df.selectExpr("uuid", "round(distance_km, 2)")
    ) == [("fast 2", 11.12)]


def test_three_hour_trip_limit_is_inclusive(dataset):
    taps = [
        *make_ride_taps("1", "A", "B", 0, 180),
        *make_ride_taps("2", "A", "B", 0, 180 + MICROSECOND_IN_MINUTES),
    ]
    taps += [
        *make_ride_taps("3", "A", "A", 0, 0),
        make_card_tap("1", "unknown direction", 5, gate_in_boo=None),
    ]
    paired_df = trips.pair_taps(dataset(shelter_taps=taps).shelter_taps())
    assert collect_sorted_rows(
        paired_df.select("trip_id", "kind", "destination", "amount")
    ) == [
        ("1 in", "trip", "B", 7000),
        ("2 in", "no_exit", None, 3500),
        ("2 out", "no_entry", "B", 3500),
        ("3 in", "trip", "A", 7000),
    ]


def test_occupancy_includes_entry_time_and_excludes_exit_time(dataset):
    data = dataset(
        shelter_taps=[
            *make_ride_taps("1", "B", "C", 0, 30),
            *make_ride_taps("2", "A", "C", 1, 16),
        ]
    )
    occupancy_df = trips.network_occupancy(data.trips())
    assert collect_sorted_rows(occupancy_df) == [
        (timestamp_at(0), 1, "B", 1),
        (timestamp_at(15), 2, "A", 1),
    ]


def test_peak_hour_is_end_exclusive_and_breaks_ties_by_earliest_start(dataset):
    taps = [tap(str(minute), minute) for minute in (0, 30, 60, 200, 259)]
    peaks_df = shelters.peak_hours(dataset(shelter_taps=taps).taps())
    assert collect_sorted_rows(peaks_df) == [("Harbour", MON, 5, 2, timestamp_at(0))]


def test_shelter_outages_are_measured_in_service_days(dataset):
    day_offsets = {"Harbour": 0, "Unlisted": 1, "Mill": 3}
    data = dataset(
        shelter_taps=[
            tap(name, day * MINUTES_PER_DAY, shelter_name_var=name)
            for name, day in day_offsets.items()
        ],
        shelter_corridors=[(name, "1", None) for name in ("Harbour", "Mill", "Shut")],
    )
    assert collect_sorted_rows(
        shelters.find_shelter_outages(data.shelter_taps(), data.shelters())
    ) == [
        ("Harbour", TUE, THU, 2),
        ("Mill", MON, TUE, 2),
        ("Shut", MON, THU, 3),
    ]


def test_single_terminal_has_null_peer_rate_and_breaks_status_ties_alphabetically(
    dataset,
):
    taps = [
        tap(str(n), status_var=status)
        for n, status in enumerate(["F", "E01", "S", "S", None])
    ]
    rates_df = shelters.terminal_failure_rates(
        dataset(shelter_taps=taps).shelter_taps()
    )
    assert collect_sorted_rows(rates_df) == [
        ("Harbour", "Gate 1", 4, 2, 0.5, None, "E01")
    ]


def test_weekly_active_window_is_exactly_seven_days(dataset):
    taps = [
        make_card_tap("1", "a"),
        make_card_tap("2", "b", 6 * MINUTES_PER_DAY),
        make_card_tap("2", "c", 7 * MINUTES_PER_DAY),
        make_card_tap(None, "d"),
    ]
    assert collect_sorted_rows(
        customers.rolling_active_cards(dataset(bus_taps=taps).taps())
    ) == [
        (MON, 1, 1, 1, 1),
        (date(2024, 3, 10), 1, 2, 2, 1),
        (date(2024, 3, 11), 1, 1, 2, 0),
    ]


def test_profile_uses_last_non_null_balance_and_breaks_home_ties_alphabetically(
    dataset,
):
    taps = [
        tap("a", shelter_name_var="Mill"),
        tap("b", MINUTES_PER_DAY, balance_after_int=9),
        tap("c", 3 * MINUTES_PER_DAY, shelter_name_var=None, balance_after_int=None),
    ]
    profiles_df = customers.build_card_profiles(dataset(shelter_taps=taps).taps())
    columns = "active_days", "longest_streak", "last_balance", "home_shelter"
    assert collect_sorted_rows(profiles_df.select(*columns)) == [(3, 2, 9, "Harbour")]


def test_ingest_lag_rounds_down_and_counts_nulls_separately(dataset):
    insert_times = [
        None,
        timestamp_at(-MICROSECOND_IN_MINUTES),
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(16 * 60),
    ]
    data = dataset(
        bus_taps=[
            tap(str(n), insert_on_dtm=time) for n, time in enumerate(insert_times)
        ]
    )
    lag_df = feed_quality.ingest_lag(union_feeds(data.feeds()))
    assert collect_sorted_rows(lag_df) == [("BUS", MON, 6, 1, 1, 1, 0, 57_600, 57_600)]


def test_cross_feed_duplicates_report_resolution_reason_and_dropped_successes(dataset):
    data = dataset(
        bus_taps=[tap("a", status_var=None), tap("b", insert_on_dtm=None), tap("c", 1)],
        shelter_taps=map(tap, "abc"),
    )
    result_df = feed_quality.find_cross_feed_duplicates(
        data.bus_taps(), data.shelter_taps()
    )
    assert collect_sorted_rows(
        result_df.select("uuid", "kept_sumber", "decided_by", "success_lost")
    ) == [
        ("a", "BUS", "tie", True),
        ("b", "HALTE", "only_time", False),
        ("c", "HALTE", "earlier", False),
    ]


def test_assignment_applies_from_effective_date_and_breaks_ties_by_min_route_code(
    dataset,
):
    assignments = [
        ("3/5/2024", "2"),
        ("3/5/2024", "11"),
        ("3/6/2024", " 11"),
        ("3/7/2024", "2"),
    ]
    data = dataset(
        bus_taps=[
            tap("before", 16 * 60 - MICROSECOND_IN_MINUTES),
            tap("midnight", 16 * 60, fare_int=None),
        ],
        bus_assignments=[(day, "ABC1234", route) for day, route in assignments],
    )
    assert collect_sorted_rows(
        fleet.build_assignment_periods(data.assignments()).drop("bus_body_no")
    ) == [
        (TUE, "11", THU, 2),
        (THU, "2", None, 1),
    ]
    assert collect_sorted_rows(
        fleet.point_in_time_route_report(data.taps(), data.assignments())
    ) == [
        (MON, None, True, 1, 3500),
        (TUE, "11", True, 1, None),
    ]


def test_taps_match_nearest_stop_on_assigned_route(dataset):
    def offset_latitude(metres):
        return -14.2 + metres / 111_194.93

    data = dataset(
        bus_taps=[
            tap("near", p_latitude_flo=offset_latitude(149.9)),
            tap("exit", gate_in_boo=False, fare_int=None),
            tap("beyond", p_latitude_flo=offset_latitude(150.1)),
            tap("no fix", p_latitude_flo=None),
            tap("unassigned", no_body_var="X", p_latitude_flo=None),
        ],
        bus_assignments=[("3/4/2024", "ABC1234", "F1")],
        route_stops=[
            *(
                (" F1", stop_seq, None, offset_latitude(0), 97.6)
                for stop_seq in (20, 10, 10, None)
            ),
            ("F2", 1, None, offset_latitude(150), 97.6),
        ],
    )
    result_df = stops.stop_ridership(
        data.taps(), data.assignments(), data.table("route_stops")
    )
    assert collect_sorted_rows(result_df.drop("tanggal")) == [
        ("F1", "at_stop", 10, 1, 1, 3500),
        ("F1", "no_position", None, 1, 0, 3500),
        ("F1", "off_route", None, 1, 0, 3500),
        (None, "no_route", None, 1, 0, 3500),
    ]


def test_segment_load_counts_trip_in_entry_hour_of_each_segment(dataset):
    routes = {"2": "ABD", "11": "AB", "1": "ACDE", "9": "XY"}
    route_stops = [
        (code, n, name, None, None)
        for code in routes
        for n, name in enumerate(routes[code])
    ]
    unroutable_taps = [
        *make_ride_taps("2", "A", "X", 0, 9),
        *make_ride_taps("3", "A", "A", 0, 9),
    ]
    data = dataset(
        shelter_taps=[*make_ride_taps("1", "A", "E", 40, 70), *unroutable_taps],
        route_stops=route_stops * 2,
    )
    assert collect_sorted_rows(
        stops.segment_load(data.trips(), data.table("route_stops"))
    ) == [
        ("1", "D", "E", timestamp_at(60), 1, 0, 1),
        ("11", "A", "B", timestamp_at(0), 1, 1, 0),
        ("2", "B", "D", timestamp_at(0), 1, 0, 0),
    ]
