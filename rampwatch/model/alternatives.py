"""Alternative models for benchmarking the boosted trees and cross-checking their feature importances."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampwatch.functions.literals import array, double, record, text
from rampwatch.functions.numeric import safe_divide
from rampwatch.model.classifier import BoostingSettings, fit_weighted
from rampwatch.model.cross_validation import CrossValidation, Learner
from rampwatch.model.matrix import MODEL_FEATURES, VECTOR_COL, TrainingSet
from rampwatch.operators import evaluation
from rampwatch.operators.frames import (
    union_by_name,
    select_columns,
    aggregate_by,
    unpivot,
)
from rampwatch.operators.splits import Fold
from rampwatch.schema import LABEL
from rampwatch.session import run_concurrently

# The ridge (L2) penalty keeps coefficients finite even though several features are nearly collinear.
# A weaker penalty ranks unseen flights much worse when the training days contain a few outliers.
LOGISTIC_PENALTY = 0.1
LOGISTIC_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All trees are trained in the same passes over the data."""

    trees: int = 30
    depth: int = 6
    min_leaf_rows: int = 20
    positive_weight: float = 2.0
    bins: int = 64
    seed: int = 42

    def fit(self, rows: DataFrame) -> RandomForestClassificationModel:
        """Fit a random forest on rows of a :class:`TrainingSet`."""
        learner = RandomForestClassifier(
            featuresCol=VECTOR_COL,
            weightCol="weight",
            numTrees=self.trees,
            featureSubsetStrategy="onethird",
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        return fit_weighted(learner, rows, self.positive_weight)


def build_candidate_learners(settings: BoostingSettings) -> dict[str, Learner]:
    """Return the current boosted-tree configuration, two variants of it, and a random forest."""
    return {
        "boosted_trees": settings,
        "boosted_shallow_trees": replace(settings, depth=3, learning_rate=0.2),
        "boosted_small_leaves": replace(settings, min_leaf_rows=10),
        "random_forest": ForestSettings(
            positive_weight=settings.positive_weight, seed=settings.seed
        ),
    }


def compare_learners(
    training_set: TrainingSet, folds: list[Fold], learners: Mapping[str, Learner]
) -> DataFrame:
    """Rank learners on the same folds by out-of-fold average precision, which suits imbalanced classes."""

    def predict_out_of_fold(name: str) -> DataFrame:
        scored_df = CrossValidation.fit(
            training_set, folds, learners[name]
        ).predict_vectors(training_set.rows, "score")
        return select_columns(
            scored_df,
            "label",
            "score",
            candidate=text(name),
            settings=text(repr(learners[name])),
        )

    group_cols = ["candidate", "settings"]
    scores_df = union_by_name(
        run_concurrently(
            training_set.rows.sparkSession,
            *(partial(predict_out_of_fold, name) for name in learners),
        )
    )
    metrics_df = aggregate_by(
        evaluation.score_curve(scores_df, "score", group_cols, "label"),
        group_cols,
        flights="sum(weight)",
        cv_roc_auc=evaluation.ROC_AUC,
        cv_pr_auc=evaluation.AVERAGE_PRECISION,
    )
    sorted_results_df = aggregate_by(
        metrics_df,
        entries="sort_array(collect_list(struct(-cv_pr_auc, struct(*) AS result))).result",
    )
    ranked_df = sorted_results_df.selectExpr("posexplode(entries) AS (place, result)")
    return ranked_df.selectExpr(
        "place + 1 AS position", "result.*", "place = 0 AS is_best"
    )


def _standardisation_exprs(
    training_df: DataFrame, features: Sequence[str]
) -> dict[str, str]:
    """Return a z-score SQL expression for each non-constant feature. Nulls are imputed with the mean."""
    values_df = unpivot(
        training_df, [], "feature", "value", {name: name for name in features}
    )
    stats_df = aggregate_by(
        values_df,
        ["feature"],
        varies="min(value) < max(value)",
        mean="avg(value)",
        deviation=f"sqrt({safe_divide('var_pop(value) * count(value)', 'count(*) - 1')})",
    )
    return {
        row.feature: f"coalesce((CAST({row.feature} AS DOUBLE) - {double(row.mean)}) / {double(row.deviation)}, 0D)"
        for row in sorted(stats_df.filter("varies").collect())
    }


def logistic_weights(
    training_df: DataFrame,
    holdout_df: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return each feature's standardised logistic regression coefficient and its share of total absolute weight."""
    feature_exprs = _standardisation_exprs(training_df, features)
    coefficients = dict.fromkeys(features, 0.0)
    if feature_exprs:
        learner = LogisticRegression(
            labelCol=LABEL,
            family="binomial",
            regParam=LOGISTIC_PENALTY,
            tol=LOGISTIC_TOLERANCE,
        )
        vectors_df = training_df.select(
            LABEL,
            array_to_vector(F.expr(array(feature_exprs.values()))).alias("features"),
        )
        coefficients.update(
            zip(feature_exprs, learner.fit(vectors_df).coefficients.toArray().tolist())
        )

    # Omit the intercept: it shifts all scores equally and does not affect the ranking.
    terms_expr = array(
        f"{double(coefficients[name])} * {expr}" for name, expr in feature_exprs.items()
    )
    scores_df = select_columns(
        holdout_df,
        LABEL,
        score=f"aggregate({terms_expr}, 0D, (total, term) -> total + term)",
    )
    metrics_df = aggregate_by(
        evaluation.score_curve(scores_df, "score"), holdout_roc_auc=evaluation.ROC_AUC
    )

    total_weight = sum(map(abs, coefficients.values()))
    shares = {
        name: abs(coefficient) / total_weight if total_weight else 0.0
        for name, coefficient in coefficients.items()
    }
    ranked_features = sorted(features, key=lambda name: (-shares[name], name))
    weights_expr = array(
        record(
            feature=text(name),
            coefficient=double(coefficients[name]),
            weight_share=double(shares[name]),
            position=str(position),
        )
        for position, name in enumerate(ranked_features, start=1)
    )
    return metrics_df.selectExpr(f"inline({weights_expr})", "holdout_roc_auc")
