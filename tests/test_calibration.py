"""Tests for isotonic calibration, using the max-min formula as a reference."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from rampwatch.model.calibration import Calibration, weekly_recalibration
from rampwatch.plans import modelling, scoring_sql
from rampwatch.schema import DAY, FLIGHT_KEY, INDEX, LABEL, SPLIT
from tests import brute_force
from tests.support import assert_same_rows, collect_column, run_duckdb_query
from tests.tables import day, create_df

pytestmark = pytest.mark.usefixtures("many_slices")


def fit_and_apply_calibration(spark, training_rows, scores):
    calibration = Calibration.fit(
        create_df(spark, f"x double, {LABEL} int", training_rows), "x"
    )
    return collect_column(
        calibration.apply(
            create_df(spark, "n int, x double", list(enumerate(scores))), "x", "y"
        ),
        "y",
        "n",
    )


def test_calibration_pools_adjacent_violators_interpolates_and_clips(spark):
    training_rows = [(0.1, 0), (0.35, 1), (0.4, 0), (0.8, 1), (None, 1)]
    assert fit_and_apply_calibration(
        spark, training_rows, [0.0, 0.225, 0.6, 1.0, None]
    ) == pytest.approx([0, 0.25, 0.75, 1, None])


def test_scores_differing_in_last_bit_remain_distinct(spark):
    assert fit_and_apply_calibration(
        spark, [(0.3, 0), (0.1 + 0.2, 1)], [0.3, 0.1 + 0.2]
    ) == [0, 1]


def test_constant_training_score_yields_mean_label_and_all_null_yields_null(spark):
    assert fit_and_apply_calibration(
        spark, [(0.5, 0), (0.5, 0), (0.5, 0), (0.5, 1)], [0.0, 1.0]
    ) == [0.25, 0.25]
    assert fit_and_apply_calibration(spark, [(None, 1)], [0.5]) == [None]


def test_index_is_calibrated_on_holdout(spark, odd_dir):
    sql = f"WITH {scoring_sql.SCORE_CTES} SELECT {', '.join(FLIGHT_KEY)}, {SPLIT}, {INDEX}, label FROM scored"
    rows = run_duckdb_query(sql, odd_dir)[1]
    calibrate = brute_force.fit_isotonic_regression(
        *zip(*(row[6:] for row in rows if row[5] == "test" and row[6] is not None))
    )
    expected = [
        (*row[:7], None if row[6] is None else float(calibrate(row[6]))) for row in rows
    ]
    assert_same_rows(modelling.isotonic_calibration(spark, odd_dir), expected)


def test_each_week_is_calibrated_on_previous_week(spark, odd_dir):
    sql = f"WITH {scoring_sql.SCORE_CTES} SELECT {DAY}, {INDEX}, label FROM scored"
    rows_by_week = defaultdict(list)
    for flight_date, index, label in run_duckdb_query(
        f"{sql} WHERE {DAY} IS NOT NULL AND {INDEX} IS NOT NULL", odd_dir
    )[1]:
        rows_by_week[flight_date - timedelta(days=flight_date.weekday())].append(
            (index, label)
        )
    expected = []
    for week_start, rows in rows_by_week.items():
        if previous_rows := rows_by_week.get(week_start - timedelta(days=7)):
            indexes, labels = map(np.array, zip(*rows))
            probabilities = brute_force.fit_isotonic_regression(*zip(*previous_rows))(
                indexes
            )
            metric_values = (
                labels,
                probabilities,
                (labels - indexes) ** 2,
                (labels - probabilities) ** 2,
            )
            expected.append(
                (
                    week_start,
                    len(previous_rows),
                    len(rows),
                    *(float(np.mean(values)) for values in metric_values),
                )
            )
    assert_same_rows(modelling.rolling_recalibration(spark, odd_dir), expected)


def test_skips_week_when_previous_week_has_no_data(spark):
    flights_df = create_df(
        spark,
        f"{DAY} date, x double, {LABEL} int",
        [(day(0), 0.1, 0), (day(14), 0.2, 1)],
    )
    assert weekly_recalibration(flights_df, "x").isEmpty()
