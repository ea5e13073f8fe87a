"""Train boosted trees on coalesced partitions while preserving the original partitioning's split candidates.

Every training task shuffles a histogram of all features for each node, regardless of its row count.
Coalescing avoids most of that cost, but MLlib samples split candidates per partition and would pick different
ones. The candidates are therefore computed first, and the coalesced tasks see only each value's bin index.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rampwatch.session import new_checkpoint_path
from rampwatch.sources import files

# MLlib samples maxBins ** 2 rows, which must fit in an int. At this limit it sees every bin and merges none.
_MAX_TOTAL_BINS = math.isqrt(2**31 - 1)
_MAX_INDEXED_BINS = np.iinfo(np.int16).max


@dataclass(frozen=True)
class CoalescedLearner:
    """Fits ``learner`` with up to ``partitions_per_task`` input partitions coalesced into each task."""

    learner: GBTClassifier
    partitions_per_task: int

    def fit(self, rows: DataFrame) -> GBTClassificationModel:
        """Fit the same model as ``learner.fit(rows)``, except that rounding may break ties between splits differently."""
        num_partitions = rows.rdd.getNumPartitions()
        num_tasks = math.ceil(num_partitions / self.partitions_per_task)
        if num_tasks == num_partitions or self.learner.getMaxBins() > _MAX_INDEXED_BINS:
            return self.learner.fit(rows)
        features_col = self.learner.getFeaturesCol()
        thresholds = _find_split_candidates(self.learner, rows)
        binned_df = (
            rows.coalesce(num_tasks)
            .withColumn(features_col, _bin_indices(features_col, thresholds))
            .persist(StorageLevel.MEMORY_ONLY)
        )
        try:
            vectors_df = binned_df.withColumn(
                features_col, array_to_vector(col(features_col))
            )
            binned_model = self.learner.fit(
                vectors_df, {self.learner.maxBins: _MAX_TOTAL_BINS}
            )
        finally:
            binned_df.unpersist()
        model = _restore_split_thresholds(rows.sparkSession, binned_model, thresholds)
        model.set(model.maxBins, self.learner.getMaxBins())
        return model


def _find_split_candidates(learner: GBTClassifier, df: DataFrame) -> list[np.ndarray]:
    """Return each feature's sorted split thresholds as ``learner`` samples them. MLlib has no Python API for this step."""
    jvm = df.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(learner.getMaxBins())
    num_classes = jvm.scala.Option.apply(2)
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        learner._to_java(), df._jdf, num_classes
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    java_splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, learner.getSeed()
    )
    # Serialise to JSON to fetch the splits from the JVM in one Py4J call instead of thousands.
    splits_by_feature = json.loads(jvm.com.google.gson.Gson().toJson(java_splits))
    return [
        np.array([split["threshold"] for split in splits])
        for splits in splits_by_feature
    ]


def _bin_indices(features_col: str, thresholds: list[np.ndarray]) -> Column:
    """Map each vector element to its bin index: the number of that feature's thresholds below the value."""
    num_features = len(thresholds)

    @arrow_udf("array<smallint>")
    def assign_bins(vectors: pa.Array) -> pa.Array:
        features = vectors.flatten().to_numpy().reshape(-1, num_features).T
        indices = np.stack(
            list(map(np.searchsorted, thresholds, features)), axis=1, dtype=np.int16
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, num_features, dtype=np.int32), indices
        )

    return assign_bins(vector_to_array(features_col))


def _restore_split_thresholds(
    spark: SparkSession, model: GBTClassificationModel, thresholds: list[np.ndarray]
) -> GBTClassificationModel:
    """Convert split thresholds from bin indices back to feature values by saving, rewriting and reloading the model."""
    model_dir = new_checkpoint_path(spark)
    data_path = files.child(model_dir, "data")
    try:
        model.write().session(spark).save(model_dir)
        node_table = spark.read.parquet(data_path).toArrow()
        nodes = node_table.to_pylist()
        for node in nodes:
            split = node["nodeData"]["split"]
            node_thresholds = split["leftCategoriesOrThreshold"]
            node_thresholds[:] = [
                thresholds[split["featureIndex"]][math.ceil(midpoint) - 1]
                for midpoint in node_thresholds
            ]
        spark.createDataFrame(pa.Table.from_pylist(nodes, node_table.schema)).coalesce(
            1
        ).write.parquet(data_path, "overwrite")
        return GBTClassificationModel.read().session(spark).load(model_dir)
    finally:
        files.remove_temp_dir(spark, model_dir)
