"""Tests for metrics, threshold selection and calibration bins on small, hand-verifiable datasets."""

from random import Random

import pytest

from rampwatch.operators import evaluation, monitoring
from rampwatch.schema import LABEL, SPLIT
from tests import brute_force
from tests.support import assert_same_rows, collect_single_row
from tests.tables import create_df

pytestmark = pytest.mark.usefixtures("many_slices")


def build_score_curve(spark, labels, scores):
    return evaluation.score_curve(
        create_df(spark, f"{LABEL} int, score double", list(zip(labels, scores))),
        "score",
    )


def get_selected_threshold(spark, *candidates):
    sweep_df = create_df(
        spark,
        "threshold double, precision double, recall double, f2 double",
        list(candidates),
    )
    row = collect_single_row(evaluation.choose_threshold(sweep_df))
    return row["threshold"], row["meets_recall_target"]


def test_auc_metrics_on_small_dataset(spark):
    metrics = collect_single_row(
        evaluation.curve_metrics(
            build_score_curve(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), 0.4
        )
    )
    assert (metrics["roc_auc"], metrics["pr_auc"]) == (0.75, pytest.approx(5 / 6))
    assert (metrics["true_positives"], metrics["false_positives"]) == (1, 1)


def test_auc_metrics_match_brute_force_with_many_ties(spark):
    rng = Random(5)
    scores = [rng.choice([0.0, 0.0, 1.0, rng.randrange(40) / 40]) for _ in range(800)]
    labels = [int(rng.random() < 0.1 + score / 2) for score in scores]
    metrics = collect_single_row(
        evaluation.curve_metrics(build_score_curve(spark, labels, scores), 0.5)
    )
    assert metrics["roc_auc"] == pytest.approx(brute_force.roc_auc(labels, scores))
    assert metrics["pr_auc"] == pytest.approx(
        brute_force.average_precision(labels, scores)
    )


def test_all_negative_labels_give_null_roc_auc_and_zero_metrics(spark):
    metrics = collect_single_row(
        evaluation.curve_metrics(build_score_curve(spark, [0, 0], [0.1, 0.2]), 0.5)
    )
    assert [
        metrics[name] for name in ("roc_auc", "pr_auc", "precision", "recall", "f2")
    ] == [None, 0, 0, 0, 0]


def test_classification_metrics_from_confusion_counts(spark):
    counts_df = create_df(
        spark,
        "true_positives long, false_positives long, false_negatives long",
        [(355, 60, 3)],
    )
    metrics = collect_single_row(evaluation.add_classification_metrics(counts_df))
    expected = [0.855422, 0.991620, 0.918499, 0.961018]
    assert [
        metrics[name] for name in ("precision", "recall", "f1", "f2")
    ] == pytest.approx(expected, abs=1e-6)


def test_constant_score_adds_one_exact_candidate_threshold(spark):
    candidates = evaluation.candidate_thresholds(
        build_score_curve(spark, [0, 1] * 6, [0.1] * 12)
    )
    assert candidates == [0.1, *evaluation.STANDARD_THRESHOLDS]


def test_selection_prefers_recall_target_then_f2_then_lower_threshold(spark):
    assert get_selected_threshold(
        spark, (0.4, 0.9, 0.69, 0.9), (0.3, 0.5, 0.7, 0.6), (0.2, 0.5, 0.8, 0.6)
    ) == (0.2, True)


def test_selects_best_f2_when_recall_target_is_not_met(spark):
    assert get_selected_threshold(
        spark, (0.2, 0.1, 0.6, 0.3), (0.4, 0.9, 0.5, 0.55)
    ) == (0.4, False)


def test_uses_default_threshold_without_true_positives(spark):
    assert get_selected_threshold(spark, (0.2, 0.0, 0.0, 0.0)) == (0.5, False)


def test_calibration_bins_include_upper_bound_and_skip_constant_scores(spark):
    rows = [
        ("varied", 0, 0.0),
        ("varied", 1, 0.25),
        ("varied", 0, 0.25),
        ("varied", 1, 1.0),
        ("constant", 1, 0.3),
    ]
    bins_df = evaluation.calibration_bins(
        create_df(spark, f"kind string, {LABEL} int, score double", rows),
        "kind",
        "score",
    )
    assert_same_rows(
        bins_df,
        [
            ("varied", 1, 1, 0.0, 0.0),
            ("varied", 3, 2, 0.25, 0.5),
            ("varied", 12, 1, 1.0, 1.0),
        ],
    )


def test_drift_is_zero_for_equal_distributions_and_large_when_feature_becomes_null(
    spark,
):
    rows = [("train", float(n), float(n)) for n in range(50)] + [
        ("test", float(n), None) for n in range(50)
    ] * 2
    flights_df = create_df(spark, f"{SPLIT} string, steady double, lost double", rows)
    drift = dict(
        monitoring.compute_feature_drift(flights_df, ["steady", "lost"])
        .select("feature", "stability_index")
        .collect()
    )
    assert drift["steady"] == 0 and drift["lost"] > 10
