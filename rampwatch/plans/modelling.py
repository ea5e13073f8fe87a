"""Jobs that run individual model training, calibration and explanation steps.

Training is deterministic: the same data and settings yield the same model in any job or session config.
"""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.functions.literals import double
from rampwatch.model import alternatives, explanations
from rampwatch.model.calibration import Calibration, weekly_recalibration
from rampwatch.model.classifier import FULL_ENSEMBLE, BoostingSettings, Classifier
from rampwatch.model.cross_validation import CV_PROBABILITY, CrossValidation
from rampwatch.model.explanations import Explainer
from rampwatch.model.matrix import MODEL_FEATURES, PRE_DEPARTURE_FEATURES
from rampwatch.model.training import Scorer
from rampwatch.operators import splits
from rampwatch.operators.features import build_model_features
from rampwatch.operators.frames import with_columns, select_columns
from rampwatch.operators.ordering import feature_rank_sort_keys, rank_features
from rampwatch.operators.rules import LATE_MINUTES
from rampwatch.operators.sampling import sample_rows
from rampwatch.operators.splits import Fold, TemporalSplit
from rampwatch.plans.features import read_labelled_flights
from rampwatch.schema import (
    BUFFER,
    DELAY,
    FLIGHT_KEY,
    INDEX,
    LABEL,
    PROBABILITY,
    RAW_PROBABILITY,
    SPLIT,
)
from rampwatch.session import checkpoint
from rampwatch.sources.feeds import read_feeds
from rampwatch.sources.outputs import OutputFolder

IMPORTANCE_RESULT = "feature_importances"
DEPENDENCE_SAMPLE_SIZE = 2000


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feeds in ``data_dir`` and compute all model features."""
    return build_model_features(read_feeds(spark, data_dir))


def _fit_classifier(
    flights: DataFrame, split: TemporalSplit, settings: BoostingSettings
) -> Classifier:
    return Classifier.fit(settings.lay_out(flights.filter(split.is_training)), settings)


def _get_training_data_and_folds(flights: DataFrame) -> tuple[DataFrame, list[Fold]]:
    split, folds = splits.build_split_and_folds(flights)
    return flights.filter(split.is_training), folds


def _explain_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    explanations.require_explainable(settings.depth)
    flights = read_features(spark, data_dir)
    classifier = _fit_classifier(flights, TemporalSplit.of(flights), settings)
    return Explainer.of(classifier, flights).explain(classifier.predict(flights))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's numeric features, split and label for external training. Missing values are null."""
    flights = read_features(spark, data_dir)
    feature_exprs = {
        name: f"nanvl(CAST({name} AS DOUBLE), {double(None)})"
        for name in MODEL_FEATURES
    }
    return select_columns(
        TemporalSplit.of(flights).mark(flights),
        *FLIGHT_KEY,
        SPLIT,
        LABEL,
        **feature_exprs,
    )


def fit_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Fit boosted trees on the training split and return each flight's log-odds and raw probability."""
    flights = read_features(spark, data_dir)
    split = TemporalSplit.of(flights)
    predictions = _fit_classifier(flights, split, settings).predict(split.mark(flights))
    return predictions.select(*FLIGHT_KEY, SPLIT, LABEL, "margin", RAW_PROBABILITY)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Return out-of-fold scores for training flights, so a threshold can be tuned without the holdout."""
    training, folds = _get_training_data_and_folds(read_features(spark, data_dir))
    models = CrossValidation.fit(settings.lay_out(training), folds, settings)
    scored = models.predict(splits.add_fold_columns(training, folds))
    return scored.select(*FLIGHT_KEY, "fold", LABEL, CV_PROBABILITY)


def read_model_scored(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> DataFrame:
    """Return all flights with model probabilities and class. These need no threshold, so no cross-validation."""
    flights = read_features(spark, data_dir)
    return Scorer.fit(flights, settings).score(flights)


def calibrated_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Return each flight's probability before and after calibration to observed frequencies."""
    return read_model_scored(spark, data_dir, settings).select(
        *FLIGHT_KEY, SPLIT, LABEL, RAW_PROBABILITY, PROBABILITY
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the hand-weighted index into a difficulty probability for each flight."""
    flights = checkpoint(
        read_labelled_flights(spark, data_dir).select(*FLIGHT_KEY, INDEX, LABEL)
    )
    split = TemporalSplit.of(flights)
    calibration = Calibration.fit(flights.filter(split.is_holdout), INDEX)
    return calibration.apply(
        split.mark(flights).select(*FLIGHT_KEY, SPLIT, INDEX),
        INDEX,
        "calibrated_probability",
    )


def rolling_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each week's index calibration on the following week."""
    return weekly_recalibration(read_labelled_flights(spark, data_dir), INDEX)


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression weights for comparison with the tree model's feature importances."""
    flights = read_features(spark, data_dir)
    split = TemporalSplit.of(flights)
    return alternatives.logistic_weights(
        flights.filter(split.is_training), flights.filter(split.is_holdout)
    )


def late_departure_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Predict each flight's probability of departing at least 15 minutes late from pre-departure features."""
    flights = with_columns(
        read_features(spark, data_dir),
        left_late=f"CAST({DELAY} >= {LATE_MINUTES} AS INT)",
    )
    split = TemporalSplit.of(flights)
    training = settings.lay_out(
        flights.filter(split.is_training), PRE_DEPARTURE_FEATURES, "left_late"
    )
    predictions = Classifier.fit(training, settings).predict(split.mark(flights))
    return select_columns(
        predictions, *FLIGHT_KEY, SPLIT, "left_late", late_probability=RAW_PROBABILITY
    )


def compare_model_settings(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Rank candidate learners on the same date-based folds, reserving the holdout for final evaluation."""
    training, folds = _get_training_data_and_folds(read_features(spark, data_dir))
    return alternatives.compare_learners(
        settings.lay_out(training),
        folds,
        alternatives.build_candidate_learners(settings),
    )


def feature_attributions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Decompose each flight's log-odds into a shared base value and one Shapley value per feature."""
    return _explain_predictions(spark, data_dir, settings).select(
        *FLIGHT_KEY, "margin", "base_value", "contributions"
    )


def top_drivers(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Return each flight's top three contributing features, so staff know what to prepare for."""
    with_drivers = explanations.add_top_drivers(
        _explain_predictions(spark, data_dir, settings), MODEL_FEATURES
    )
    return with_drivers.select(
        *FLIGHT_KEY, "driver_features", "driver_contributions", "top_difficulty_drivers"
    )


def write_importances(explained: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write each feature's mean absolute SHAP value in descending order."""
    importances = explanations.feature_importance(explained, MODEL_FEATURES)
    return outputs.write_csv(
        IMPORTANCE_RESULT, importances, feature_rank_sort_keys("mean_abs_shap")
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_ENSEMBLE,
) -> DataFrame:
    """Write feature importances and return them ranked by mean absolute SHAP value."""
    importances = write_importances(
        _explain_predictions(spark, data_dir, settings),
        OutputFolder.at(spark, output_dir),
    )
    return rank_features(importances, "mean_abs_shap")


def top_feature_weights(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Return the top ten features with their shares of total importance."""
    importances = explanations.feature_importance(
        _explain_predictions(spark, data_dir, settings), MODEL_FEATURES
    )
    return explanations.top_weights(checkpoint(importances))


def sample_dependence(
    flights: DataFrame, explainer: Explainer, size: int = DEPENDENCE_SAMPLE_SIZE
) -> DataFrame:
    """Randomly sample flights and compute the turn buffer's SHAP value for the sampled rows only."""
    sampled = sample_rows(
        flights.select(*FLIGHT_KEY, *explainer.features), size, explanations.SAMPLE_SEED
    )
    contribution_expr = f"contributions[{explainer.features.index(BUFFER)}]"
    explained = explainer.explain(sampled)
    return select_columns(
        explained,
        *FLIGHT_KEY,
        BUFFER,
        "transfer_bags_per_pax",
        buffer_contribution=contribution_expr,
    )


def dependence_sample(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FULL_ENSEMBLE
) -> DataFrame:
    """Return SHAP dependence plot data for the interaction between turn buffer and transfer bags."""
    explanations.require_explainable(settings.depth)
    flights = read_features(spark, data_dir)
    return sample_dependence(
        flights,
        Explainer.of(
            _fit_classifier(flights, TemporalSplit.of(flights), settings), flights
        ),
    )
