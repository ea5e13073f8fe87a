"""Jobs that build the temporal split and evaluate the index-based score against the label."""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.functions import literals
from rampwatch.functions.numeric import fill_missing
from rampwatch.operators import evaluation, monitoring, schedule, splits
from rampwatch.operators.frames import with_columns, aggregate_by, unpivot
from rampwatch.operators.scoring import DEFAULT_THRESHOLD
from rampwatch.operators.splits import TemporalSplit
from rampwatch.operators.workload import attach_countries
from rampwatch.plans.features import (
    read_flights_with_base_features,
    read_labelled_flights,
)
from rampwatch.plans.scoring import (
    read_scored,
    read_scored_holdout,
    read_scored_training,
)
from rampwatch.schema import (
    BLENDED,
    BOOST,
    DAY,
    DEPARTURE,
    DESTINATION,
    FLIGHT_KEY,
    FORECAST,
    INDEX,
    LABEL,
    ORIGIN,
    POINTS,
    PROBABILITY,
    SPLIT,
)
from rampwatch.sources.feeds import read_table

BASELINE_SCORERS = (INDEX, POINTS, "positive_departure_delay", FORECAST, BOOST)
BASELINE_RECALL = 0.97

_SCORE_KINDS = {"model": PROBABILITY, "blended": BLENDED}
_CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def read_split(spark: SparkSession, data_dir: str) -> TemporalSplit:
    """Return the temporal train/holdout split for the flights in ``data_dir``."""
    return TemporalSplit.of(read_table(spark, data_dir, "flight_level"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's train/test assignment with its flight and positive label counts."""
    split = read_split(spark, data_dir)
    daily_counts = aggregate_by(
        read_labelled_flights(spark, data_dir),
        [DAY],
        flights="count(*)",
        positives=f"count_if({LABEL} = 1)",
    )
    with_split = with_columns(
        split.mark(daily_counts), cutoff_date=literals.date_literal(split.cutoff)
    )
    return with_split.select(DAY, SPLIT, "cutoff_date", "flights", "positives")


def day_folds(
    spark: SparkSession, data_dir: str, max_folds: int = splits.MAX_FOLDS
) -> DataFrame:
    """Return each training day's cross-validation fold, with fold sizes for checking balance."""
    flights = attach_countries(
        read_table(spark, data_dir, "flight_level"),
        read_table(spark, data_dir, "airports"),
    )
    split, folds = splits.build_split_and_folds(flights, max_folds)
    return splits.add_fold_columns(
        aggregate_by(flights.filter(split.is_training), [DAY], flights="count(*)"),
        folds,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each candidate alert threshold on the training set."""
    curve = evaluation.score_curve(read_scored_training(spark, data_dir), BLENDED)
    sweep = evaluation.sweep_thresholds(curve, evaluation.candidate_thresholds(curve))
    return sweep.drop("true_negatives", "f1")


def select_threshold(
    spark: SparkSession, data_dir: str, recall_target: float = evaluation.RECALL_TARGET
) -> DataFrame:
    """Select the alert threshold on the training set, prioritizing the recall target."""
    return evaluation.choose_threshold(threshold_sweep(spark, data_dir), recall_target)


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute classification metrics per split, with and without the rule boost, to measure its effect."""
    with_split = read_split(spark, data_dir).mark(read_scored(spark, data_dir))
    group_cols = [SPLIT, "score_kind"]
    curve = evaluation.score_curve(
        unpivot(with_split, [SPLIT, LABEL], "score_kind", "score", _SCORE_KINDS),
        "score",
        group_cols,
    )
    metrics = evaluation.curve_metrics(curve, threshold, group_cols)
    return metrics.select(
        *group_cols,
        *_CONFUSION_COLUMNS,
        "precision",
        "recall",
        "f1",
        "f2",
        "roc_auc",
        "pr_auc",
    )


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holdout ROC and precision-recall curve points, for trading off false positives and negatives."""
    return evaluation.score_curve(read_scored_holdout(spark, data_dir), BLENDED).select(
        "position",
        "threshold",
        "true_positives",
        "false_positives",
        "precision",
        "recall",
        "false_positive_rate",
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout calibration curve: mean score versus observed positive rate per bin."""
    scores = unpivot(
        read_scored_holdout(spark, data_dir),
        [LABEL],
        "score_kind",
        "score",
        _SCORE_KINDS,
    )
    return evaluation.calibration_bins(scores, "score_kind", "score")


def compare_scorers(
    holdout: DataFrame, scorers: tuple[str, ...], recall_target: float
) -> DataFrame:
    """Compute ROC AUC and precision at ``recall_target`` for the ``scorers`` in ``holdout``. Missing scores count as 0."""
    score_exprs = {
        name: fill_missing(name, 0) for name in scorers if name in holdout.columns
    }
    curve = evaluation.score_curve(
        unpivot(holdout, [LABEL], "scorer", "score", score_exprs), "score", ["scorer"]
    )
    return evaluation.precision_at_recall(curve, recall_target, ["scorer"])


def precision_at_recall(
    spark: SparkSession, data_dir: str, recall_target: float = BASELINE_RECALL
) -> DataFrame:
    """Return each baseline scorer's best holdout precision at a recall of at least ``recall_target``."""
    return compare_scorers(
        read_scored_holdout(spark, data_dir), BASELINE_SCORERS, recall_target
    )


def errors_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout confusion counts, precision and recall by destination and daypart."""
    group_cols = [DESTINATION, "departure_daypart"]
    return evaluation.confusion_counts(
        read_scored_holdout(spark, data_dir), group_cols
    ).drop("f1", "f2")


def approx_station_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ROC AUC per station to check that the score generalizes beyond the hub.

    The result is exact: partitioned cumulative sums avoid binning, which would be too coarse for small stations.
    """
    curve = evaluation.score_curve(
        read_scored_holdout(spark, data_dir), BLENDED, [ORIGIN]
    )
    return aggregate_by(
        curve,
        [ORIGIN],
        flights="sum(weight)",
        positives="sum(positives)",
        roc_auc=evaluation.ROC_AUC,
    )


def weekly_score_monitor(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute rolling seven-day score metrics for each day and flag when recalibration is needed."""
    return monitoring.compute_rolling_metrics(read_scored(spark, data_dir), threshold)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the monitored features between training and holdout, as an early signal to retrain."""
    flights = read_flights_with_base_features(spark, data_dir).select(
        *FLIGHT_KEY,
        DEPARTURE,
        "departure_minutes_from_midnight",
        "positive_arrival_delay",
    )
    ordered = schedule.add_station_order(schedule.sort_by_departure(flights))
    with_countries = attach_countries(ordered, read_table(spark, data_dir, "airports"))
    return monitoring.compute_feature_drift(
        TemporalSplit.of(flights).mark(with_countries)
    )
