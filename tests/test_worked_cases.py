"""Test jobs on small synthetic datasets against results calculated by hand from each job's definition."""

import math

import pytest

from rampwatch.operators import monitoring, scoring, stations
from rampwatch.operators.features import build_labelled_flights
from rampwatch.operators.rules import DifficultyRules
from rampwatch.plans import evaluation, features, ingest
from rampwatch.plans import scoring as scoring_jobs
from rampwatch.schema import (
    BLENDED,
    DAY,
    DEPARTURE,
    DESTINATION,
    FEED_SCHEMAS,
    FORECAST,
    INDEX,
    LABEL,
    ORIGIN,
)
from tests.support import assert_same_rows, collect_column, collect_rows
from tests.tables import (
    make_airport,
    make_bag,
    make_booking,
    make_csv_lines,
    day,
    feeds,
    make_flight,
    create_df,
    make_remark,
    write_tables,
)


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes the given tables to a data directory, with all other feeds empty."""
    return lambda **tables: write_tables(
        tmp_path / "data", **dict.fromkeys(FEED_SCHEMAS, []) | tables
    )


def bags(num_origin: int, num_transfer: int, **flight_key) -> list[dict]:
    bag_types = ["Origin"] * num_origin + ["Transfer"] * num_transfer
    return [
        make_bag(tag=str(tag), bag_type=bag_type, **flight_key)
        for tag, bag_type in enumerate(bag_types)
    ]


def bookings(count: int, **overrides) -> list[dict]:
    return [make_booking(locator=f"LOC{i}", **overrides) for i in range(1, count + 1)]


def test_feed_coverage_audit_reports_daily_counts(spark, folder_of):
    data_dir = folder_of(
        flight_level=[
            make_flight(),
            make_flight(ground=None),
            make_flight(number=2, destination="ZZZ"),
            make_flight(day=None),
        ],
        pnr_flight_level=[
            make_booking(),
            make_booking(day=None),
            make_booking(destination="bbb"),
            make_booking(destination="bbb"),
        ],
        bag_level=[make_bag(number=2, destination="ZZZ"), make_bag(day=day(1))],
        airports=[make_airport("BBB", "US"), make_airport("BBB", None)],
    )
    expected = [
        (day(0), 3, 1, 1, 2, 1, 1, 2, 0),
        (day(1), 0, 0, 0, 0, 0, 0, 0, 1),
        (None, 1, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(ingest.feed_coverage_audit(spark, data_dir), expected)


def test_rolling_metrics_use_seven_calendar_day_window(spark):
    rows = [
        (day(0), 0.9, 1),
        (day(0), 0.2, 0),
        (day(6), 0.1, 1),
        (day(7), 0.3, 0),
        (day(20), 0.5, 1),
        (None, 0.0, 1),
    ]
    scored_df = create_df(spark, f"{DAY} date, {BLENDED} double, {LABEL} int", rows)
    assert_same_rows(
        monitoring.compute_rolling_metrics(scored_df, 0.25),
        [
            (day(0), 2, 1, 0, 1.0, 1.0, False, False, False),
            (day(6), 3, 2, 1, 0.5, (1 + 2 / 3) / 2, True, False, True),
            (day(7), 2, 1, 1, 0.0, 0.5, True, True, True),
            (day(20), 1, 1, 0, None, 1.0, False, False, False),
        ],
    )


def test_daypart_workload_counts_each_flight_once_per_daypart(spark):
    flights = [
        make_flight(),
        make_flight(),
        make_flight(due="2024-03-01T17:00:00Z"),
        make_flight(number=2),
        make_flight(number=3, due=None),
    ]
    remarks = [
        make_remark(request=request_type)
        for request_type in (
            "Manual Wheelchair",
            "Airport Wheelchair",
            "Unaccompanied Minor",
        )
    ]
    booking_rows = [make_booking(total_pax=3), make_booking(number=2, total_pax=4)]
    scans = [make_bag(bag_type="Hot Transfer"), *bags(2, 0, number=2)]
    assert_same_rows(
        stations.compute_daypart_workload(
            build_labelled_flights(feeds(spark, flights, booking_rows, remarks, scans))
        ),
        [
            ("AAA", day(0), "morning", 2, 1, 7, 3, 1, 1, 2),
            ("AAA", day(0), "evening", 1, 1, 3, 1, 1, 1, 2),
            ("AAA", day(0), "unknown", 1, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_extra_ground_time_clears_one_label_and_triggers_another_via_points(
    spark, folder_of
):
    # Flight 1 meets the acute turn rule with a 5-minute buffer. Flight 2 has three points and gains two at 15 minutes.
    flights = [
        make_flight(ground=35),
        make_flight(number=2, ground=30, fleet_type="B777"),
        make_flight(origin=None, ground=None),
    ]
    data_dir = folder_of(
        flight_level=flights, bag_level=bags(0, 1) + bags(1, 1, number=2)
    )
    assert_same_rows(
        scoring_jobs.turn_buffer_what_if(spark, data_dir),
        [("AAA", 2, 1, 1, 1, 1), (None, 1, 0, 0, 0, 0)],
    )


def test_zero_extra_ground_time_leaves_labels_unchanged_with_custom_rules(
    spark, folder_of
):
    data_dir = folder_of(
        flight_level=[make_flight()],
        pnr_flight_level=bookings(12),
        pnr_remarks=[make_remark()],
    )
    strict_rules = DifficultyRules(heavy_service=(0.02, 0.05))
    assert collect_rows(
        scoring_jobs.turn_buffer_what_if(spark, data_dir, 0, strict_rules)
    ) == [("AAA", 1, 1, 1, 0, 0)]


def test_daily_ranking_breaks_ties_and_excludes_null_dates_and_indexes(spark):
    rows = [
        (day(0), 0.5, "a", 1),
        (day(0), 0.5, None, 1),
        (day(0), 0.5, "Z", 2),
        (day(0), 0.9, "b", 3),
    ]
    rows += [
        (day(0), None, "A", 4),
        (None, 1.0, "A", 5),
        (day(1), 0.1, "A", 6),
        (day(1), 0.1, "A", 6),
    ]
    placeholder_exprs = (
        f"'' AS {name}" for name in (ORIGIN, DESTINATION, "difficulty_trigger_reason")
    )
    flights_df = create_df(
        spark,
        f"{DAY} date, {INDEX} double, company_id string, flight_number long",
        rows,
    )
    assert_same_rows(
        scoring.get_hardest_flights_per_day(
            flights_df.selectExpr("*", *placeholder_exprs), 3
        ).select(DAY, "daily_rank", "company_id"),
        [
            (day(0), 1, "b"),
            (day(0), 2, "Z"),
            (day(0), 3, "a"),
            (day(1), 1, "A"),
            (day(1), 2, "A"),
        ],
    )


def test_flight_extracts_are_parsed_and_profiled(spark, folder_of):
    # The malformed values are intentional.
    header = f"flight_number,carrier,{DEPARTURE},{FORECAST}"
    file_a_lines = header, "7, Mainline,2024-03-01T06:05:00-06:00,1.5", '+7,"",soon,NaN'
    file_b_lines = '"carrier",extra,flight_number,carrier', 'NA,x,"007",other', "cut"
    data_dir = folder_of(
        extract_lines=make_csv_lines("flight_level/a.csv", *file_a_lines)
        + make_csv_lines("flight_level/b.csv", *file_b_lines)
    )
    select_exprs = (
        "line_no",
        "flight_number",
        "carrier",
        f"unix_seconds({DEPARTURE}) % 86400",
        FORECAST,
        "has_forecast_column",
    )
    assert_same_rows(
        ingest.load_flight_extracts(spark, data_dir).selectExpr(*select_exprs),
        [
            (2, 7, " Mainline", 43_500, 1.5, True),
            (3, None, None, None, None, True),
            (2, 7, "NA", None, None, False),
        ],
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(ingest.load_raw_extracts(spark, data_dir))
    }
    assert len(profile) == 40 and profile["airports", "iso_country_code"] == (
        0,
        0,
        0,
        0,
    )
    column_stats = [
        profile["flight_level", name]
        for name in ("flight_number", "carrier", FORECAST, "total_seats")
    ]
    assert column_stats == [(3, 1, 1, 1), (3, 1, 0, 2), (3, 2, 1, 1), (3, 3, 0, 0)]


def test_precision_tie_selects_highest_threshold(spark):
    rows = [(5.0, 0), (4.0, 1), (3.0, 0), (2.0, 1), (None, 0), (math.nan, 0)]
    holdout_df = create_df(spark, f"guess double, {LABEL} int", rows)
    assert collect_rows(evaluation.compare_scorers(holdout_df, ("guess",), 0.5)) == [
        ("guess", 5 / 8, 4.0, 0.5, 0.5)
    ]
    assert collect_rows(evaluation.compare_scorers(holdout_df, ("guess",), 0.97)) == [
        ("guess", 5 / 8, 2.0, 0.5, 1.0)
    ]


def test_carrier_fleet_and_pressure_columns(spark):
    carrier_fleet_pairs = [
        ("MAINLINE", "B787-9"),
        ("Express", "b777"),
        (" Express", "A380"),
        (None, None),
    ]
    flights = [
        make_flight(number=n, carrier=carrier, fleet_type=fleet)
        for n, (carrier, fleet) in enumerate(carrier_fleet_pairs, 1)
    ]
    booking_rows = [make_booking(total_pax=50, created=day(0), basic_economy_ind=1)]
    booking_rows += [
        make_booking(number=2, created=day(-2)),
        make_booking(number=2, locator="LOC2"),
        make_booking(number=3, total_pax=5),
    ]
    scans = bags(3, 7) + bags(9, 1, number=2) + bags(1, 2, number=3)
    labelled_df = build_labelled_flights(
        feeds(spark, flights, booking_rows, bags=scans)
    ).orderBy("flight_number")
    flag_cols = (
        "carrier_mainline_flag",
        "carrier_express_flag",
        "is_wide_body",
        "transfer_pressure_flag",
    )
    assert collect_rows(
        labelled_df.select(*flag_cols, "wide_body_load_factor", "pnr_pressure_index")
    ) == [
        (1, 0, 1, 1, 0.5, 0.6 + 1.2 + 0.3),
        (0, 1, 0, 1, 0, 0.3),
        (0, 0, 1, 0, 0.05, 0),
        (0, 0, 0, 0, 0, None),
    ]


def test_extend_request_types_adds_one_column_per_type(spark, folder_of, outputs):
    remarks = [make_remark(request="service ANIMAL\t")] * 2 + [
        make_remark(locator="LOC2", request="Dr. `O` Kit"),
        make_remark(),
    ]
    data_dir = folder_of(
        flight_level=[make_flight(), make_flight(number=2)],
        pnr_flight_level=bookings(2),
        pnr_remarks=remarks,
    )
    request_types = [
        " Service Animal",
        "service animal",
        "dr. `o` kit",
        "Manual Wheelchair",
        "stretcher",
    ]
    counts_df = features.extend_request_types(
        spark, data_dir, outputs.root, request_types
    )
    assert counts_df.columns[11:] == [
        "ssr_service_animal",
        "ssr_dr._`o`_kit",
        "ssr_stretcher",
        LABEL,
    ]
    assert_same_rows(
        [row[5:] for row in collect_rows(counts_df)],
        [(4, 3, 0, 1, 0, 0, 1, 1, 0, 1), (0,) * 10],
    )
    with pytest.raises(ValueError, match="ssr_per_pnr, which is taken"):
        features.extend_request_types(spark, data_dir, outputs.root, ["Per PNR"])


def test_missing_feeds_are_imputed_from_earlier_days_on_same_route(spark, folder_of):
    flight_dates = [day(0), day(0), day(1), day(2), None, day(2)]
    flights = [
        make_flight(number=number, day=flight_date)
        for number, flight_date in enumerate(flight_dates, 1)
    ]
    flights[5][DESTINATION] = "CCC"
    data_dir = folder_of(
        flight_level=[flights[0], *flights],
        bag_level=bags(1, 1)
        + bags(0, 6, number=3, day=day(1))
        + bags(9, 0, number=5, day=None),
        pnr_flight_level=bookings(4),
        pnr_remarks=[make_remark()],
    )
    assert_same_rows(
        features.fill_missing_feeds(spark, data_dir).drop(
            "company_id", DAY, ORIGIN, DESTINATION
        ),
        [
            *[(1, False, 0.5, False, 0.25, 2, 1, 1)] * 2,
            (2, False, 0.0, False, 0.0, 0, 0, 0),
            (3, False, 1.0, True, 0.25, 0, 1, 0),
            (4, True, 7 / 8, True, 0.25, 0, 1, 0),
            (5, False, 0.0, False, 0.0, 0, 0, 0),
            (6, False, 0.0, False, 0.0, 0, 0, 0),
        ],
    )


def test_bundled_sql_scripts_return_difficult_flights(spark, folder_of):
    data_dir = folder_of(
        flight_level=[
            make_flight(),
            make_flight(),
            make_flight(number=2),
            make_flight(origin=None),
        ],
        pnr_flight_level=[make_booking(total_pax=3), make_booking(origin=None)],
        pnr_remarks=[make_remark()],
    )
    result_df = features.run_sql_scripts(spark, data_dir)
    assert collect_column(result_df, "cells", "name") == [
        ["TT-1-2024-03-01", "3", "3"]
    ] * 2 + [["AAA", "hard; review", "2"]]
