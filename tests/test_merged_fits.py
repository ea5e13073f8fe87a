"""Tests on synthetic data that coalescing partitions yields the same GBT model from fewer histograms."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from rampwatch.model import classifier
from rampwatch.model.classifier import BoostingSettings, Classifier
from rampwatch.operators.features import build_model_features_and_rollups
from rampwatch.operators.frames import with_columns, select_columns
from rampwatch.schema import DAY, LABEL
from rampwatch.sources.feeds import read_feeds
from tests.support import collect_column

FEATURE_EXPRESSIONS = {
    "gappy": "IF(id % 9 = 0, NULL, 5 + pmod(hash(id, 1), 1000) / 7)",
    "signed": "hash(id, 2) / 1e9",
    "flag": "id % 2",
    "constant": "1",
}


def make_synthetic_data(spark, start: int, end: int):
    df = select_columns(
        spark.range(start, end),
        "id",
        **{DAY: "DATE'2024-03-01'"},
        **FEATURE_EXPRESSIONS,
    )
    return with_columns(
        df,
        **{LABEL: "int(coalesce(gappy / 100, 4) + signed + flag + hash(id) / 1e9 > 2)"},
    )


@pytest.fixture
def fitted_tasks(monkeypatch) -> list[int]:
    """Record the input partition count of each fit, which is the number of tasks that shuffle histograms."""
    original_fit, task_counts = GBTClassifier.fit, []

    def fit_spy(estimator, df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df, *args)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return task_counts


# MLlib samples a third of the rows to find split candidates with 32 bins, and uses all rows with 255.
@pytest.mark.parametrize("bins", [32, 255])
def test_coalescing_partitions_does_not_change_model(
    spark, monkeypatch, fitted_tasks, bins
):
    settings = BoostingSettings(trees=2, depth=4, bins=bins, rows_per_task=2500)
    training_set = settings.lay_out(
        make_synthetic_data(spark, 0, 30_000), list(FEATURE_EXPRESSIONS)
    )
    models = []
    for rows_per_task in (15_000, 2500):
        monkeypatch.setattr(classifier, "FITTED_ROWS_PER_TASK", rows_per_task)
        models.append(Classifier.fit(training_set, settings))
    coalesced_margins, baseline_margins = (
        collect_column(
            model.predict(make_synthetic_data(spark, 20_000, 40_000)), "margin", "id"
        )
        for model in models
    )
    assert fitted_tasks == [2, 12]
    assert models[0].trees.getMaxBins() == bins and len(set(baseline_margins)) > 10
    np.testing.assert_allclose(coalesced_margins, baseline_margins, rtol=0, atol=1e-12)


@pytest.fixture(scope="module")
def computed(spark, odd_dir):
    return build_model_features_and_rollups(read_feeds(spark, odd_dir))
