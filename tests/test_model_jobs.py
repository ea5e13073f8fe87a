"""Tests that standalone training jobs reproduce the full analysis model and report on it correctly.

The model itself is tested in depth elsewhere. Here each job runs end to end on edge-case data and is
compared with expected values computed in pandas from the analysis scores.
"""

import numpy as np
import pytest

from rampwatch.model.classifier import BoostingSettings
from rampwatch.model.matrix import MODEL_FEATURES
from rampwatch.plans import modelling
from rampwatch.plans.analysis import Analysis
from rampwatch.schema import (
    BUFFER,
    FLIGHT_KEY,
    SPLIT,
)
from rampwatch.sources.feeds import read_feeds, read_table
from rampwatch.sources.outputs import OutputFolder
from tests.support import assert_same_rows, read_csv_parts

SETTINGS = BoostingSettings(trees=2, depth=3, min_leaf_rows=5)


@pytest.fixture(scope="module")
def full(spark, odd_dir, tmp_path_factory) -> Analysis:
    return Analysis.of(
        read_feeds(spark, odd_dir),
        OutputFolder(spark, str(tmp_path_factory.mktemp("full"))),
        SETTINGS,
    )


@pytest.fixture(scope="module")
def flights(full):
    return full.scored.toPandas()


@pytest.fixture(scope="module")
def holdout(flights):
    return flights[flights[SPLIT] == "test"]


@pytest.fixture(scope="module")
def importances(flights) -> list[tuple[str, float]]:
    mean_abs_shap = np.abs(np.stack(flights["contributions"])).mean(axis=0).tolist()
    return sorted(
        zip(MODEL_FEATURES, mean_abs_shap), key=lambda entry: (-entry[1], entry[0])
    )


@pytest.fixture
def run(spark, odd_dir):
    return lambda job, **options: job(spark, odd_dir, settings=SETTINGS, **options)


@pytest.mark.parametrize(
    "job",
    [
        modelling.fit_classifier,
        modelling.calibrated_scores,
        modelling.feature_attributions,
    ],
)
def test_scores_and_attributions_match_full_analysis(run, full, job):
    result_df = run(job)
    assert_same_rows(result_df, full.scored.select(*result_df.columns))


def test_top_features_per_flight(run, full):
    expected = []
    for *flight_key, contributions in full.scored.select(
        *FLIGHT_KEY, "contributions"
    ).collect():
        top_features = sorted(
            zip(MODEL_FEATURES, contributions),
            key=lambda entry: (-abs(entry[1]), entry[0]),
        )[:3]
        descriptions = (
            f"{name} {'↑' if contribution >= 0 else '↓'}{abs(contribution):.2f}"
            for name, contribution in top_features
        )
        expected.append(
            (*flight_key, *map(list, zip(*top_features)), "; ".join(descriptions))
        )
    assert_same_rows(run(modelling.top_drivers), expected)


def test_feature_importance(run, importances, outputs):
    ranked_df = run(modelling.feature_importance, output_dir=outputs.root)
    assert_same_rows(
        ranked_df, [(*entry, position) for position, entry in enumerate(importances, 1)]
    )
    written_records = read_csv_parts(outputs.path("feature_importances.csv"))
    assert [record["feature"] for record in written_records] == [
        name for name, _ in importances
    ]


def test_top_feature_weights(run, importances):
    total = sum(importance for _, importance in importances)
    expected = [
        (position, name, importance, total, importance / total)
        for position, (name, importance) in enumerate(importances[:10], 1)
    ]
    assert_same_rows(run(modelling.top_feature_weights), expected)


def test_dependence_sample_returns_all_rows_for_small_input(run, full):
    contribution_expr = f"contributions[{MODEL_FEATURES.index(BUFFER)}]"
    expected_df = full.scored.selectExpr(
        *FLIGHT_KEY, BUFFER, "transfer_bags_per_pax", contribution_expr
    )
    assert_same_rows(run(modelling.dependence_sample), expected_df)


def test_model_comparison_includes_current_settings(run, full):
    leaderboard_pdf = (
        run(modelling.compare_model_settings).toPandas().set_index("candidate")
    )
    assert leaderboard_pdf["cv_pr_auc"].is_monotonic_decreasing and leaderboard_pdf[
        "is_best"
    ].tolist() == [True, False, False, False]
    assert leaderboard_pdf["cv_roc_auc"]["boosted_trees"] == pytest.approx(
        full.training.tuning["cv_roc_auc"]
    )
