"""Tests for SHAP values and the outputs derived from them."""

from collections import Counter

import numpy as np
import pytest
from rampwatch.model.classifier import Classifier
from rampwatch.model.matrix import MODEL_FEATURES, TrainingSet
from rampwatch.plans.modelling import sample_dependence
from rampwatch.schema import BUFFER, DAY, FLIGHT_KEY, LABEL
from tests.support import collect_rows
from tests.tables import day, create_df

FEATURE_NAMES = ("a", "b", "c", "unused")
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)


def fit_toy_classifier(spark, rows, settings) -> Classifier:
    labelled_rows = [
        (*row, day(0), int(row[0] is None or row[0] * row[1] > 6 or row[2] == 2))
        for row in rows
    ]
    flights_df = create_df(
        spark, f"{FEATURE_SCHEMA}, {DAY} date, {LABEL} int", labelled_rows
    )
    return Classifier.fit(TrainingSet.of(flights_df, FEATURE_NAMES), settings)


def test_base_value_and_contributions_sum_to_margin(analysis):
    margins, contributions = zip(
        *collect_rows(analysis.scored.select("margin", "contributions"))
    )
    assert analysis.explainer.base_value + np.sum(
        contributions, axis=1
    ) == pytest.approx(margins, abs=1e-9)


def test_dependence_sample_is_subset_of_scored_rows(analysis):
    contribution_expr = f"contributions[{MODEL_FEATURES.index(BUFFER)}]"
    all_rows = collect_rows(
        analysis.scored.selectExpr(
            *FLIGHT_KEY, BUFFER, "transfer_bags_per_pax", contribution_expr
        )
    )
    sampled_rows = collect_rows(
        sample_dependence(analysis.features, analysis.explainer, size=300)
    )
    assert len(sampled_rows) == 300 and not Counter(sampled_rows) - Counter(all_rows)
