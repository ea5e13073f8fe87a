"""Tests for the SQL expression helpers, focusing on cases where they differ from Spark built-ins."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from rampwatch.functions import literals, logic, numeric, statistics, strings, times
from rampwatch.functions.literals import double, text
from rampwatch.operators.frames import aggregate_by
from tests import brute_force
from tests.support import collect_single_row, collect_rows
from tests.tables import create_df

NULL = double(None)


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*exprs: str) -> list:
        return list(
            collect_rows(
                spark.range(1).selectExpr(
                    *(f"{expr} AS c{i}" for i, expr in enumerate(exprs))
                )
            )[0]
        )

    return evaluate_expressions


def test_literals_round_trip(evaluate):
    numeric_values = [0.1, -1e-100, 1 / 3, math.inf, None]
    string_values = ["it's", "back\\slash", "", "↑"]
    assert (
        evaluate(*map(double, numeric_values), *map(text, string_values))
        == numeric_values + string_values
    )
    assert evaluate(literals.date_literal(date(1, 1, 1))) == [date(1, 1, 1)]


def test_safe_divide_returns_default_unless_divisor_is_positive(evaluate):
    divisors = ["4", "0", "-4", "NULL"]
    assert evaluate(*(numeric.safe_divide("1", divisor) for divisor in divisors)) == [
        0.25,
        None,
        None,
        None,
    ]
    assert evaluate(
        *(numeric.safe_divide("3 - 2", divisor, 0) for divisor in divisors)
    ) == [0.25, 0, 0, 0]


def test_clip_preserves_null_while_unit_and_smoothstep_map_it_to_zero(evaluate):
    values = ["-1D", "0.5D", "2D", NULL]
    assert evaluate(*(numeric.clip(value, 0, 1) for value in values)) == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(*map(numeric.unit, values)) == [0, 0.5, 1, 0]
    assert evaluate(*map(numeric.smoothstep, ["0.25D", *values])) == [
        0.15625,
        0,
        0.5,
        1,
        0,
    ]


def test_fill_missing_replaces_null_and_nan(evaluate):
    assert evaluate(
        *(
            numeric.fill_missing(value, -1)
            for value in [NULL, double(math.nan), "true", "3"]
        )
    ) == [-1, -1, 1, 3]


@pytest.mark.parametrize("size", [1, 2, 7, 8, 9])
def test_search_sorted_right_counts_elements_at_or_below_value(evaluate, size):
    counts = evaluate(
        *(
            numeric.search_sorted_right(f"sequence(1, {size})", str(value))
            for value in range(size + 2)
        )
    )
    assert counts == [*range(size + 1), size]


def test_null_comparison_is_treated_as_false(evaluate):
    assert evaluate(
        logic.is_true("NULL < 1"),
        logic.as_int_flag("NULL < 1"),
        logic.as_int_flag("0 < 1"),
    ) == [False, 0, 1]


def test_bands_include_lower_bound(evaluate):
    band_exprs = (
        logic.band(value, {1: "low", 5: "high"}, "none")
        for value in ["NULL", "0.9", "1", "4.9", "5"]
    )
    assert evaluate(*band_exprs) == ["none", "none", "low", "low", "high"]


def test_supported_timestamp_formats_parse_to_utc(evaluate):
    timestamps = ["2024-03-10T02:30:00Z", "2024-03-10 02:30:00"]
    timestamps += ["2024-03-09T20:30:00-06:00", "2024-03-10 08:00:00+05:30"]
    exprs = [
        times.parse_timestamp(text(timestamp), StringType()) for timestamp in timestamps
    ]
    exprs.append(
        times.parse_timestamp("TIMESTAMP_NTZ'2024-03-10 02:30:00'", TimestampNTZType())
    )
    assert evaluate(*exprs) == [datetime(2024, 3, 10, 2, 30)] * 5


def test_unsupported_or_invalid_timestamps_parse_to_null(evaluate):
    unsupported = [
        "2024-03-10",
        "2024-03-10T02:30",
        "2024-03-10T02:30:00.5Z",
        "2024-03-10T02:30:00Z\n",
        "now",
    ]
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T23:59:60Z",
        "2024-03-10T02:30:00+25:00",
    ]
    assert (
        evaluate(
            *(
                times.parse_timestamp(text(value), StringType())
                for value in unsupported + out_of_range
            )
        )
        == [None] * 9
    )


def test_extracts_time_components_from_pre_epoch_timestamp(evaluate):
    timestamp = "TIMESTAMP'1969-12-28 23:59:30Z'"
    assert evaluate(times.minute_of_day(timestamp), times.day_of_week(timestamp)) == [
        1439,
        6,
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    padded = "\t\N{NO-BREAK SPACE} a \t b\N{IDEOGRAPHIC SPACE}\n"
    assert evaluate(strings.strip(text(padded)), strings.strip("'  '")) == [
        "a \t b",
        "",
    ]
    assert evaluate(f"length({strings.strip('concat(1, space(1000000), 1)')})") == [
        1_000_002
    ]


def test_csv_fields_follow_standard_quoting(evaluate):
    line = text('a,"b,""c""",,"", d ')
    fields_expr = f"transform({strings.split_csv_fields(line)}, field -> {strings.unquote('field')})"
    assert evaluate(strings.is_well_quoted(line), fields_expr) == [
        True,
        ["a", 'b,"c"', "", "", " d "],
    ]
    assert (
        evaluate(
            *(
                strings.is_well_quoted(text(malformed))
                for malformed in ['"a', 'a"b', '"a"b', ' "a"']
            )
        )
        == [False] * 4
    )


@pytest.mark.parametrize(
    ("kind", "parsed"),
    [
        (
            IntegerType(),
            {
                "007": 7,
                "-3": -3,
                "+3": None,
                " 3": None,
                "3.0": None,
                "2147483648": None,
            },
        ),
        (
            DoubleType(),
            {
                "-1.50": -1.5,
                "2": 2.0,
                "1e3": None,
                ".5": None,
                "NaN": None,
                "9" * 400: None,
            },
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-3-1": None,
                "2024": None,
            },
        ),
    ],
)
def test_strict_parsing_accepts_only_plain_formats(evaluate, kind, parsed):
    assert evaluate(
        *(strings.parse_strictly(text(value), kind) for value in parsed)
    ) == list(parsed.values())


def test_pearson_uses_complete_pairs_and_is_null_for_constant_columns(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, 4.0, 0.1),
        (3.0, 6.0, 0.1),
        (None, -50.0, 7.0),
        (9.0, None, None),
    ]
    summary_df = aggregate_by(
        create_df(spark, "x double, y double, same double", rows),
        paired=statistics.pearson("x", "y"),
        constant=statistics.pearson("x", "same"),
    )
    assert collect_single_row(summary_df) == {
        "paired": pytest.approx(1),
        "constant": None,
    }


def test_partial_correlation_is_null_when_control_is_perfectly_correlated(evaluate):
    results = evaluate(
        *(
            statistics.partial_correlation("0.5D", corr_xz, "0.5D")
            for corr_xz in ("0.5D", "1D")
        )
    )
    assert results == [pytest.approx(1 / 3), None]


@pytest.mark.parametrize(
    ("t", "degrees"), [(1, 1), (-2.1, 7.3), (10.12, 620), (3, 1e9)]
)
def test_student_t_p_value_matches_numerical_integration(evaluate, t, degrees):
    (p_value,) = evaluate(
        statistics.student_t_two_sided_p_value(double(t), double(degrees))
    )
    assert p_value == pytest.approx(
        brute_force.student_t_two_sided(t, degrees), rel=1e-5, abs=0
    )
