"""Gradient-boosted tree classifier trained with log loss."""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import BoundedSemaphore

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rampwatch.functions.literals import double
from rampwatch.model.binning import CoalescedLearner
from rampwatch.model.matrix import (
    MODEL_FEATURES,
    ROWS_PER_TASK,
    VECTOR_COL,
    TrainingSet,
    add_vector,
)
from rampwatch.operators.frames import with_columns
from rampwatch.schema import LABEL, RAW_PROBABILITY

# The raw prediction of MLlib's boosted trees is half the log-odds.
LOG_ODDS_PER_UNIT = 2

# Number of rows each task aggregates into one set of histograms. MLlib keeps about 300 bytes per row in memory.
FITTED_ROWS_PER_TASK = 200_000

MAX_CONCURRENT_FITS = 6
_FIT_SEMAPHORE = BoundedSemaphore(MAX_CONCURRENT_FITS)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Each level of each tree takes one pass over the training data."""

    trees: int = 600
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf_rows: int = 50
    positive_weight: float = 2.0
    bins: int = 255
    seed: int = 42
    # MLlib samples split candidates per partition, so this is a model parameter rather than a session setting.
    rows_per_task: int = ROWS_PER_TASK

    def lay_out(
        self,
        flights: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        label: str = LABEL,
    ) -> TrainingSet:
        """Build a training set from ``flights``, partitioned according to these settings."""
        return TrainingSet.of(flights, features, label, self.rows_per_task)

    def fit(self, rows: DataFrame) -> GBTClassificationModel:
        """Fit gradient-boosted trees on rows of a :class:`TrainingSet`."""
        learner = GBTClassifier(
            featuresCol=VECTOR_COL,
            weightCol="weight",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        coalesced_learner = CoalescedLearner(
            learner, max(FITTED_ROWS_PER_TASK // self.rows_per_task, 1)
        )
        return fit_weighted(coalesced_learner, rows, self.positive_weight)


FULL_ENSEMBLE = BoostingSettings()


def fit_weighted(
    learner: Estimator | CoalescedLearner, rows: DataFrame, positive_weight: float
) -> Model:
    """Fit with class weights in ``weight``. Concurrency is limited because each fit caches its own copy of the data."""
    with _FIT_SEMAPHORE:
        return learner.fit(
            with_columns(rows, weight=f"IF(label = 1, {double(positive_weight)}, 1D)")
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted boosted-tree model with its input features and hyperparameters."""

    trees: GBTClassificationModel
    features: tuple[str, ...]
    settings: BoostingSettings

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: BoostingSettings) -> "Classifier":
        """Fit the classifier on all rows of ``training_set``."""
        return cls(settings.fit(training_set.rows), training_set.features, settings)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add each flight's ``margin`` in log-odds and the corresponding uncalibrated probability."""
        raw_prediction_params = {
            self.trees.rawPredictionCol: "_sums",
            self.trees.probabilityCol: "",
            self.trees.predictionCol: "",
        }
        predictions_df = self.trees.transform(
            add_vector(flights, self.features), raw_prediction_params
        )
        margins_df = predictions_df.withColumn(
            "margin", vector_to_array("_sums")[1] * LOG_ODDS_PER_UNIT
        )
        return with_columns(
            margins_df, **{RAW_PROBABILITY: "1 / (1 + exp(-margin))"}
        ).drop(VECTOR_COL, "_sums")
