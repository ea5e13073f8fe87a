"""Tests for flight-level and schedule position features against hand-calculated values."""

from dataclasses import replace

import pytest

from rampwatch.operators.features import build_labelled_flights, build_master_features
from rampwatch.operators.flights import add_flight_features, parse_times
from rampwatch.operators.schedule import add_schedule_positions
from rampwatch.schema import DAY
from tests.support import assert_same_rows, collect_column, collect_single_row
from tests.tables import (
    make_airport,
    make_bag,
    make_booking,
    day,
    feeds,
    make_flight,
    make_remark,
    table,
)


def build_flight_features(spark, *flights):
    numbered_flights = [
        row | {"flight_number": number} for number, row in enumerate(flights)
    ]
    return add_flight_features(table(spark, "flight_level", numbered_flights))


def build_schedule_positions(spark, flights):
    return add_schedule_positions(parse_times(table(spark, "flight_level", flights)))


def at(time_of_day: str) -> str:
    return f"2024-03-01T{time_of_day}:00Z"


def test_delays_are_signed_fractional_and_null_for_invalid_timestamps(spark):
    flights_df = build_flight_features(
        spark,
        make_flight(left="2024-03-01T08:01:30Z"),
        make_flight(left=at("07:55")),
        make_flight(left="CANCELLED"),
    )
    assert collect_column(flights_df, "departure_delay_minutes") == [1.5, -5, None]
    assert collect_column(flights_df, "positive_departure_delay") == [1.5, 0, None]


def test_turnaround_features(spark):
    flights_df = build_flight_features(
        spark, *(make_flight(ground=minutes) for minutes in (40, 35, 0, -10, None))
    )
    assert collect_column(flights_df, "scheduled_vs_min_turn_buffer") == [
        10,
        5,
        -30,
        -40,
        None,
    ]
    assert collect_column(flights_df, "turn_shortfall_flag") == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert collect_column(flights_df, "actual_ground_to_scheduled_ratio") == [
        1.5,
        60 / 35,
        None,
        None,
        None,
    ]


def test_daypart_boundaries(spark):
    departure_times = [
        at(time_of_day)
        for time_of_day in (
            "04:59",
            "05:00",
            "10:59",
            "11:00",
            "16:59",
            "17:00",
            "20:59",
            "21:00",
        )
    ]
    flights_df = build_flight_features(
        spark,
        *(
            make_flight(due=departure_time)
            for departure_time in [*departure_times, None]
        ),
    )
    assert collect_column(flights_df, "departure_daypart_code") == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        0,
        -1,
    ]
    assert collect_column(flights_df, "red_eye_flag") == [1, 0, 0, 0, 0, 0, 0, 1, 0]


def test_time_features_use_utc_timestamp_not_date_column(spark):
    row = collect_single_row(
        build_flight_features(spark, make_flight(due="2024-03-01T23:00:00-07:00"))
    )
    assert (row["day_of_week"], row["is_weekend"], row["departure_hour_local"]) == (
        5,
        True,
        6,
    )
    assert row["departure_hour_sin"] == pytest.approx(1)
    assert row["flight_identifier"] == "TT-0-2024-03-01"


def test_flight_identifier_is_null_if_any_component_is_null(spark):
    assert collect_column(
        build_flight_features(
            spark, make_flight(day=None), make_flight(company_id=None)
        ),
        "flight_identifier",
    ) == [None, None]


def test_waves_are_terciles_of_non_null_departure_times(spark, many_slices):
    departure_times = [at("06:00"), at("07:00"), at("09:00"), at("09:30"), None]
    flights_df = build_schedule_positions(
        spark,
        [
            make_flight(number=number, due=departure_time)
            for number, departure_time in enumerate(departure_times)
        ],
    )
    columns = [
        "flight_number",
        "departure_wave_bucket",
        "minutes_since_first_departure",
        "minutes_since_bank_start",
    ]
    assert_same_rows(
        flights_df.select(
            *columns, "station_departure_rank", "station_departure_rank_pct"
        ),
        [
            (0, "early", 0, 0, 1, 0.25),
            (1, "mid", 60, 0, 2, 0.5),
            (2, "late", 180, 0, 3, 0.75),
            (3, "late", 210, 30, 4, 1.0),
            (4, "mid", 0, 0, None, 0.5),
        ],
    )


def test_first_departure_flag_allows_ties_per_day_but_not_per_station(spark):
    flights_df = build_schedule_positions(
        spark,
        [
            make_flight(number=2),
            make_flight(number=1),
            make_flight(number=3, origin="CCC", due=at("12:00")),
        ],
    )
    flag_columns = [
        "is_first_departure_of_day",
        "is_station_first_departure",
        "is_station_last_departure",
    ]
    expected = [(1, True, True, False), (2, True, False, True), (3, False, True, True)]
    assert_same_rows(flights_df.select("flight_number", *flag_columns), expected)


def test_post_departure_columns_do_not_affect_rank_of_duplicate_flights(spark):
    flights = [
        make_flight(total_seats=seats, left=at(f"{23 - seats:02}:00"))
        for seats in range(1, 9)
    ]
    assert collect_column(
        build_schedule_positions(spark, flights),
        "station_departure_rank",
        "total_seats",
    ) == list(range(1, 9))


def test_flight_without_loads_has_zero_counts_and_null_shares(spark):
    row = collect_single_row(build_labelled_flights(feeds(spark, [make_flight()])))
    zero_columns = [
        "total_pax",
        "total_bags",
        "load_factor",
        "ssr_per_pnr",
        "transfer_ratio",
        "is_international",
    ]
    null_columns = [
        "share_short_lead_pnr",
        "avg_pnr_size",
        "pnr_pressure_index",
        "bags_per_pax",
        "arrival_country_code",
    ]
    assert [row[name] for name in zero_columns] == [0] * 6
    assert [row[name] for name in null_columns] == [None] * 5


def test_joins_fan_out_on_duplicate_flights_and_airports_and_match_null_keys(spark):
    null_keys = {"company_id": None, "destination": None}
    airports = [make_airport(None, "US"), make_airport(None, "NA")]
    inputs = feeds(
        spark,
        [make_flight(**null_keys)] * 2,
        [make_booking(**null_keys, total_pax=4)],
        [make_remark()],
        [make_bag(**null_keys)],
        airports,
    )
    result_df = build_labelled_flights(inputs).select(
        "is_international", "total_pax", "ssr_per_pnr", "bags_per_pax"
    )
    assert_same_rows(result_df, [(0, 4, 1.0, 0.25), (1, 4, 1.0, 0.25)] * 2)


def test_index_percentile_uses_mean_rank_per_day(spark, many_slices):
    actual_departures = [at("08:01"), at("08:02"), at("08:02"), at("08:03"), None]
    flights = [
        make_flight(number=number, left=actual_departure)
        for number, actual_departure in enumerate(actual_departures)
    ]
    flights += [make_flight(number=5, day=day(1)), make_flight(number=6, day=None)]
    ranks = collect_column(
        build_master_features(feeds(spark, flights)), "difficulty_index_rank"
    )
    assert ranks == [0.25, 0.625, 0.625, 1.0, None, 1.0, None]


def test_extra_columns_pass_through_regardless_of_name_or_type(spark):
    inputs = feeds(spark, [make_flight()])
    extended_df = inputs.flights.selectExpr(
        "*", "'B7' AS `gate no.`", "map('crew', 5) AS extras", f"{DAY} AS value"
    )
    row = collect_single_row(
        build_master_features(replace(inputs, flights=extended_df))
    )
    assert (row["gate no."], row["extras"], row["value"]) == ("B7", {"crew": 5}, day(0))
