"""Boundary tests for the difficulty rules and class assignment."""

import math

import pytest

from rampwatch.operators import rules, scoring
from rampwatch.operators.frames import with_columns
from rampwatch.schema import BOOST, BUFFER, CLASS, FORECAST, LABEL, POINTS, PROBABILITY
from tests.support import collect_column, collect_single_row
from tests.tables import create_df

# Inputs: (buffer, transfer ratio, SSRs per PNR, PNR pressure, international flag). Expected: (points, label, boost).
BOUNDARY_CASES = [
    ((9, 0.61, 0.0, 0.0, 0), (0, 1, 0.2)),
    ((9, 0.60, 0.0, 0.0, 0), (0, 0, 0.2)),
    ((30, 0.0, 0.15, 0.0, 0), (0, 0, 0.2)),
    ((30, 0.0, 0.16, 0.0, 0), (0, 1, 0.2)),
    ((30, 0.0, 0.12, 0.0, 0), (2, 0, 0.0704)),
    ((20, 0.45, 0.0, 0.5, 1), (3, 0, 0.0)),
    ((15, 0.525, 0.0, 0.0, 0), (4, 0, 0.1)),
    ((10, 0.45, 0.0, 0.0, 1), (5, 1, 0.2)),
    ((19, 0.59, 0.14, 0.51, 1), (8, 1, 0.2)),
    ((None, 0.0, 0.0, None, 0), (0, 0, 0.0)),
]

NO_RULE_MET = {"acute_turn": "false", "acute_service": "false", POINTS: "0"}


def make_numbered_flights(spark, schema: str, rows):
    return create_df(
        spark,
        f"flight_number int, {schema}",
        [(number, *row) for number, row in enumerate(rows)],
    )


def make_stress_inputs(spark, *rows):
    ratio_fields = (
        "transfer_ratio double, ssr_per_pnr double, pnr_pressure_index double"
    )
    schema = f"{BUFFER} long, {ratio_fields}, is_international int"
    return with_columns(
        make_numbered_flights(spark, schema, rows),
        is_wide_body="0",
        positive_departure_delay="0D",
    )


def test_points_label_and_boost_at_boundaries(spark):
    inputs, expected = zip(*BOUNDARY_CASES)
    points, labels, boosts = map(list, zip(*expected))
    result_df = rules.add_rule_boost(
        rules.add_label(make_stress_inputs(spark, *inputs))
    )
    assert collect_column(result_df, POINTS) == points
    assert collect_column(result_df, LABEL) == labels
    assert collect_column(result_df, BOOST) == pytest.approx(boosts, abs=1e-9)


def test_rule_boost_does_not_require_points_column(spark):
    assert collect_single_row(
        rules.add_rule_boost(make_stress_inputs(spark, (15, 0.525, 0.0, 0.0, 0)))
    )[BOOST] == pytest.approx(0.05)


def test_reasons_are_listed_in_order(spark):
    flights_df = make_stress_inputs(
        spark,
        (5, 0.7, 0.2, 0.0, 0),
        (10, 0.45, 0.0, 0.0, 1),
        (10, 0.0, 0.0, 0.0, 1),
        (30, 0.0, 0.0, 0.0, 1),
    )
    delayed_df = with_columns(
        flights_df, positive_departure_delay="IF(flight_number = 0, 26D, 25D)"
    )
    assert collect_column(
        rules.add_reasons(rules.add_label(delayed_df)), "difficulty_trigger_reason"
    ) == [
        "Acute turn stress (<10m buffer & transfer >0.6), Acute service stress (SSR >0.15),"
        " Delay risk >25m (secondary)",
        "Compounded risk (points=5)",
        "Difficulty points score 3",
        "None",
    ]


def test_custom_thresholds_change_label_and_reason(spark):
    strict_rules = rules.DifficultyRules(heavy_service=(0.02, 0.05))
    row = collect_single_row(
        rules.add_reasons(
            rules.add_label(
                make_stress_inputs(spark, (30, 0.0, 0.06, 0.0, 0)), strict_rules
            ),
            strict_rules,
        )
    )
    assert (row[LABEL], row["difficulty_trigger_reason"]) == (
        1,
        "Acute service stress (SSR >0.05)",
    )


def test_forecast_overrides_actual_delay_even_when_null_or_nan(spark):
    forecasts_df = make_numbered_flights(
        spark, f"{FORECAST} double", [(None,), (math.nan,), (25.0,), (25.5,)]
    )
    flights_df = with_columns(
        forecasts_df, positive_departure_delay="99D", **NO_RULE_MET
    )
    assert collect_column(
        rules.add_reasons(flights_df), "delay_risk_secondary_flag"
    ) == [0, 0, 0, 1]
    assert collect_column(
        rules.add_reasons(flights_df.drop(FORECAST)), "delay_risk_secondary_flag"
    ) == [1, 1, 1, 1]


def test_delay_severity_lower_bounds_are_inclusive(spark):
    delays_df = make_numbered_flights(
        spark,
        "positive_departure_delay double",
        [(delay,) for delay in (None, 14.9, 15.0, 30.0, 90.0)],
    )
    flights_df = with_columns(delays_df, **NO_RULE_MET)
    assert collect_column(rules.add_reasons(flights_df), "delay_severity") == [
        "on_time",
        "on_time",
        "minor",
        "moderate",
        "major",
    ]


def test_difficulty_index_weights_five_components(spark):
    schema = (
        f"positive_departure_delay double, ssr_per_pnr double, transfer_bags_per_pax double, {BUFFER} long,"
        " actual_ground_to_scheduled_ratio double, turn_shortfall_flag boolean"
    )
    rows = [
        (15.0, 0.1, 0.3, 30, 0.8, False),
        (None, 0.1, 0.3, 30, 0.8, False),
        (15.0, 0.1, 0.3, None, 0.8, False),
        (0.0, 0.0, None, 5, None, True),
        (999.0, 9.0, 9.0, -9, -9.0, True),
    ]
    index_values = collect_column(
        rules.add_difficulty_index(make_numbered_flights(spark, schema, rows)),
        "difficulty_index",
    )
    assert index_values == [
        pytest.approx(0.47),
        None,
        None,
        pytest.approx(0.1),
        pytest.approx(1),
    ]


def test_difficult_class_depends_only_on_label(spark):
    cases = [(1, 0.0, 0), (0, 0.99, 0), (0, 0.5, 0), (0, 0.1, 3), (0, 0.49, 2)]
    flights_df = make_numbered_flights(
        spark, f"{LABEL} int, {PROBABILITY} double, {POINTS} int", cases
    )
    low_stress_df = with_columns(
        flights_df,
        transfer_ratio="0D",
        ssr_per_pnr="0D",
        pnr_pressure_index="0D",
        **{BUFFER: "60"},
    )
    scored_df = scoring.add_predictions(scoring.blend_with_rules(low_stress_df), 0.49)
    assert collect_column(scored_df, CLASS) == [
        "Difficult",
        "Medium",
        "Medium",
        "Medium",
        "Easy",
    ]
    assert collect_column(scored_df, "difficulty_prediction") == [0, 1, 1, 0, 1]
