"""Tests that reports built from the trained model are consistent with its scores."""

from pathlib import Path

import numpy as np
import pytest
from rampwatch.plans.analysis import build_chart_data, write_recommendations
from rampwatch.schema import (
    BLENDED,
    BOOST,
    CLASS,
    DAY,
    DESTINATION,
    LABEL,
    PREDICTION,
    PROBABILITY,
    SPLIT,
)
from tests.support import collect_single_row, read_csv_parts, read_json_report


@pytest.fixture(scope="module")
def export(analysis):
    return analysis.write_scores()


@pytest.fixture(scope="module")
def flights(analysis):
    return analysis.ranked.toPandas()


def test_scores_classes_and_ranks_satisfy_invariants(analysis, flights):
    assert (
        flights[BLENDED] == (flights[PROBABILITY] + flights[BOOST]).clip(0, 1)
    ).all()
    assert (
        flights[PREDICTION] == (flights[BLENDED] >= analysis.training.model.threshold)
    ).all()
    assert ((flights[CLASS] == "Difficult") == flights[LABEL]).all()
    assert (
        flights[flights[DAY].isna()][["daily_rank", "difficulty_percentile"]]
        .isna()
        .all(axis=None)
    )
    for _, daily_pdf in flights.sort_values("daily_rank").groupby(DAY):
        assert daily_pdf["daily_rank"].tolist() == list(range(1, len(daily_pdf) + 1))
        assert daily_pdf[BLENDED].is_monotonic_decreasing
        assert daily_pdf["difficulty_percentile"].tolist() == pytest.approx(
            daily_pdf[BLENDED].rank(pct=True).tolist()
        )


def test_chart_data_matches_holdout_and_saved_reports(analysis, export, flights):
    points_pdf = (
        build_chart_data(analysis.scored, analysis.outputs)
        .toPandas()
        .sort_values("position")
    )
    y_values_by_chart = points_pdf.groupby("chart")["y"].apply(list)
    holdout_pdf = flights[flights[SPLIT] == "test"]
    assert len(points_pdf) == 55
    assert (
        y_values_by_chart["confusion"]
        == np.bincount(
            2 * holdout_pdf[LABEL] + holdout_pdf[PREDICTION], minlength=4
        ).tolist()
    )
    baseline_cost, model_cost, savings = y_values_by_chart["cost"]
    report = read_json_report(analysis.outputs.path("cost_benefit.json"))
    assert [baseline_cost, savings] == pytest.approx(
        [report["expected_daily_cost_baseline"] / 1000, baseline_cost - model_cost]
    )
    saved_importances = read_csv_parts(analysis.outputs.path("feature_importances.csv"))
    assert y_values_by_chart["importance"] == [
        float(record["mean_abs_shap"]) for record in saved_importances[:12]
    ]


# Synthetic reports that are deliberately incomplete or corrupt.
@pytest.mark.parametrize(
    "saved",
    [
        {},
        {
            "cost_benefit.json": '{"expected_daily_savings": 1}',
            "feature_importances.csv": "feature,other\na,1",
        },
        {"cost_benefit.json": "{cut", "feature_importances.csv": ""},
    ],
)
def test_missing_or_incomplete_report_skips_only_its_chart(analysis, outputs, saved):
    for name, content in saved.items():
        Path(outputs.path(name)).mkdir(parents=True)
        Path(outputs.path(name), f"part{Path(name).suffix}").write_text(content)
    charts = {row.chart for row in build_chart_data(analysis.scored, outputs).collect()}
    assert charts == {
        "calibration_raw",
        "calibration_calibrated",
        "calibration_blended",
        "confusion",
    }


def test_recommendations_match_destination_and_driver_summaries(
    analysis, outputs, flights
):
    recommendations = collect_single_row(
        write_recommendations(analysis.scored, outputs)
    )
    by_destination = flights.groupby(DESTINATION)
    difficulty_rates = (
        by_destination[LABEL].mean().sort_values(ascending=False, kind="stable")
    )
    destinations = read_csv_parts(outputs.path("destination_difficulty.csv"))
    assert [
        record[DESTINATION] for record in destinations
    ] == difficulty_rates.index.tolist()
    distinct_flight_counts = by_destination["flight_identifier"].nunique().to_dict()
    assert {
        record[DESTINATION]: int(record["flights"]) for record in destinations
    } == distinct_flight_counts
    assert recommendations["focus_destinations"] == ", ".join(
        difficulty_rates.index[:5]
    )
    assert (
        recommendations["top_driver"]
        == read_csv_parts(outputs.path("driver_deltas.csv"))[0]["feature"]
    )
    assert read_json_report(outputs.path("recommended_actions.json")) == recommendations
