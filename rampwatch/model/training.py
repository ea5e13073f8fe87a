"""Train, evaluate, persist and apply the flight difficulty model."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession

from rampwatch.functions import literals
from rampwatch.functions.literals import double, text
from rampwatch.functions.statistics import fraction_if
from rampwatch.model.calibration import Calibration
from rampwatch.model.classifier import BoostingSettings, Classifier
from rampwatch.model.cross_validation import CV_PROBABILITY, CrossValidation
from rampwatch.model.matrix import MODEL_FEATURES
from rampwatch.operators import evaluation
from rampwatch.operators.frames import aggregate_by, unpivot
from rampwatch.operators.rules import (
    DEFAULT_RULES,
    LATE_MINUTES,
    MAX_BOOST,
    DifficultyRules,
)
from rampwatch.operators.scoring import blend_with_rules, add_predictions
from rampwatch.operators.splits import TemporalSplit, build_split_and_folds
from rampwatch.schema import BLENDED, DELAY, LABEL, PROBABILITY, RAW_PROBABILITY, SPLIT
from rampwatch.session import run_concurrently
from rampwatch.sources import files

log = logging.getLogger(__name__)

_MANIFEST = "manifest.json"

# Maps each model report group to the split and score column it evaluates.
_REPORTED_SCORES = {
    "train": ("train", BLENDED),
    "test_raw": ("test", RAW_PROBABILITY),
    "test_calibrated": ("test", PROBABILITY),
    "test_blended": ("test", BLENDED),
}
_REPORTED_METRICS = (
    "precision",
    "recall",
    "f1",
    "f2",
    "pr_auc",
    "roc_auc",
    "positive_count",
)


@dataclass(frozen=True)
class Scorer:
    """A calibrated classifier that scores and classifies flights without applying an alert threshold."""

    classifier: Classifier
    calibration: Calibration
    split: TemporalSplit
    # The rules used to label the training data. Features for scoring must be built with the same rules.
    rules: DifficultyRules

    @classmethod
    def calibrate(
        cls,
        classifier: Classifier,
        split: TemporalSplit,
        flights: DataFrame,
        rules: DifficultyRules,
    ) -> "Scorer":
        """Calibrate ``classifier`` on ``flights``, which should be held out from its training data."""
        return cls(
            classifier,
            Calibration.fit(classifier.predict(flights), "margin"),
            split,
            rules,
        )

    @classmethod
    def fit(
        cls,
        flights: DataFrame,
        settings: BoostingSettings,
        rules: DifficultyRules = DEFAULT_RULES,
    ) -> "Scorer":
        """Fit on the earlier half of the days and calibrate on the rest."""
        split = TemporalSplit.of(flights)
        classifier = Classifier.fit(
            settings.lay_out(flights.filter(split.is_training)), settings
        )
        return cls.calibrate(classifier, split, flights.filter(split.is_holdout), rules)

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the split, the raw, calibrated and blended probabilities, and the difficulty class."""
        predictions = self.classifier.predict(self.split.mark(flights))
        return blend_with_rules(
            self.calibration.apply(predictions, "margin", PROBABILITY), rules=self.rules
        )


@dataclass(frozen=True)
class DifficultyModel:
    """A scorer and its alert threshold."""

    scorer: Scorer
    threshold: float

    def score(self, flights: DataFrame) -> DataFrame:
        """Score training or unseen feature rows and add alert predictions."""
        return add_predictions(self.scorer.score(flights), self.threshold)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the trees, calibration and threshold, overwriting any existing model in ``model_dir``."""
        trees = self.scorer.classifier.trees
        calibration = self.scorer.calibration.model
        run_concurrently(
            spark,
            lambda: trees.write()
            .session(spark)
            .overwrite()
            .save(files.child(model_dir, "trees")),
            lambda: calibration.write()
            .session(spark)
            .overwrite()
            .save(files.child(model_dir, "calibration")),
        )
        manifest = {
            "parts": [trees.uid, calibration.uid],
            "threshold": self.threshold,
            "cutoff": self.scorer.split.cutoff.isoformat(),
            "features": self.scorer.classifier.features,
            "settings": asdict(self.scorer.classifier.settings),
            "rules": asdict(self.scorer.rules),
        }
        files.write_text(
            spark, files.child(model_dir, _MANIFEST), json.dumps(manifest, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DifficultyModel":
        """Load a saved model, rejecting a partial save that would mix old and new artifacts."""
        if not cls.is_saved(spark, model_dir):
            raise FileNotFoundError(f"There is no saved model in {model_dir}.")
        manifest = json.loads(files.read_text(spark, files.child(model_dir, _MANIFEST)))
        trees, calibration = run_concurrently(
            spark,
            lambda: GBTClassificationModel.read()
            .session(spark)
            .load(files.child(model_dir, "trees")),
            lambda: IsotonicRegressionModel.read()
            .session(spark)
            .load(files.child(model_dir, "calibration")),
        )
        if manifest["parts"] != [trees.uid, calibration.uid]:
            raise ValueError(
                f"The model in {model_dir} was only partly replaced; save it again."
            )
        classifier = Classifier(
            trees,
            tuple(manifest["features"]),
            BoostingSettings(**manifest.get("settings", {})),
        )
        split = TemporalSplit(date.fromisoformat(manifest["cutoff"]))
        rules = DifficultyRules.from_json(manifest.get("rules", {}))
        return cls(
            Scorer(classifier, Calibration(calibration), split, rules),
            manifest["threshold"],
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether a save to ``model_dir`` has ever completed."""
        return bool(files.read_marker(spark, files.child(model_dir, _MANIFEST)))


@dataclass(frozen=True)
class Training:
    """A trained model, the cross-validation used to tune its threshold, and the tuning metrics."""

    model: DifficultyModel
    cross_validation: CrossValidation
    tuning: Mapping[str, float | None]


def train_model(
    flights: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    features: Sequence[str] = MODEL_FEATURES,
    calibration_flights: DataFrame | None = None,
    rules: DifficultyRules = DEFAULT_RULES,
) -> Training:
    """Train on the earlier half of the days. Expects materialized feature rows labelled with ``rules``.

    The threshold is tuned on out-of-fold scores, so no holdout row affects it. Calibration does use the
    holdout, which makes the calibrated holdout metrics optimistic; pass ``calibration_flights`` to avoid this leakage.
    """
    split, folds = build_split_and_folds(flights)
    log.info(
        "Training on %d flights up to %s",
        sum(fold.flights for fold in folds),
        split.cutoff,
    )
    training_data = settings.lay_out(flights.filter(split.is_training), features)
    calibration_df = (
        flights.filter(split.is_holdout)
        if calibration_flights is None
        else calibration_flights
    )

    scorer, cross_validation = run_concurrently(
        flights.sparkSession,
        lambda: Scorer.calibrate(
            Classifier.fit(training_data, settings), split, calibration_df, rules
        ),
        lambda: CrossValidation.fit(training_data, folds, settings),
    )
    tuning = tune_threshold(
        cross_validation.predict_vectors(training_data.rows, CV_PROBABILITY),
        CV_PROBABILITY,
        "label",
    )
    return Training(
        DifficultyModel(scorer, tuning["threshold"]), cross_validation, tuning
    )


def tune_threshold(
    out_of_fold_df: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Select a threshold and return it with its precision, recall and F2, plus the overall ROC and PR AUC."""
    curve = evaluation.score_curve(out_of_fold_df, score_col, label=label_col)

    def select_best_threshold() -> Row:
        sweep = evaluation.sweep_thresholds(
            curve, evaluation.candidate_thresholds(curve)
        )
        return evaluation.choose_threshold(sweep).first()

    auc_df = aggregate_by(
        curve, roc=evaluation.ROC_AUC, pr=evaluation.AVERAGE_PRECISION
    )
    auc_row, best_row = run_concurrently(
        curve.sparkSession, auc_df.first, select_best_threshold
    )
    return {
        "cv_roc_auc": auc_row.roc,
        "cv_pr_auc": auc_row.pr,
        "threshold": best_row.threshold,
        **{
            f"threshold_{name}": best_row[name]
            for name in ("precision", "recall", "f2")
        },
    }


def model_report(scored_df: DataFrame, training: Training) -> DataFrame:
    """Build a one-row report of the split, tuning results and metrics per score type at the model's threshold."""
    score_exprs = {
        name: f"IF({SPLIT} = {text(split)}, {score_col}, NULL)"
        for name, (split, score_col) in _REPORTED_SCORES.items()
    }
    curve = evaluation.score_curve(
        unpivot(scored_df, [LABEL], "measured", "score", score_exprs),
        "score",
        ["measured"],
    )
    metrics = evaluation.curve_metrics(curve, training.model.threshold, ["measured"])
    delay_rate = (
        aggregate_by(
            scored_df.filter(f"{SPLIT} = 'test'"),
            late=fraction_if(f"{DELAY} >= {LATE_MINUTES}"),
        )
        .first()
        .late
    )

    def metric_expr(group: str, metric: str) -> str:
        return f"max(IF(measured = {text(group)}, {metric}, NULL))"

    def total_expr(count_col: str) -> str:
        return f"({metric_expr('train', count_col)} + {metric_expr('test_blended', count_col)})"

    return aggregate_by(
        metrics,
        positive_rate=f"{total_expr('positive_count')} / {total_expr('flights')}",
        train_size=metric_expr("train", "flights"),
        test_size=metric_expr("test_blended", "flights"),
        validation_cutoff_date=literals.date_literal(
            training.model.scorer.split.cutoff
        ),
        **{name: double(value) for name, value in training.tuning.items()},
        rule_boost=double(MAX_BOOST),
        baseline_holdout_positive_rate=metric_expr(
            "test_blended", "positive_count / flights"
        ),
        holdout_actual_delay_rate=double(delay_rate),
        **{
            f"{group}_{metric}": metric_expr(group, metric)
            for group in _REPORTED_SCORES
            for metric in _REPORTED_METRICS
        },
        test_blended_true_positives=metric_expr("test_blended", "true_positives"),
        test_blended_predicted_positive_count=metric_expr(
            "test_blended", "true_positives + false_positives"
        ),
        test_blended_false_positive_count=metric_expr(
            "test_blended", "false_positives"
        ),
        test_blended_false_negative_count=metric_expr(
            "test_blended", "false_negatives"
        ),
    )
