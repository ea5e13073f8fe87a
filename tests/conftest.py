"""Shared fixtures for the Spark session and test datasets."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rampwatch.model.classifier import BoostingSettings
from rampwatch.operators.features import Feeds
from rampwatch.plans.analysis import Analysis
from rampwatch.session import build_session
from rampwatch.sources.feeds import read_feeds
from rampwatch.sources.outputs import OutputFolder
from tests.odd_rows import make_edge_case_tables
from tests.support import get_shared_tables_dir
from tests.tables import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Half-hour offset with a DST transition within the test dates: results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Catch expressions that reference a column defined in the same projection.
        "spark.sql.lateralColumnAlias.enableImplicitResolution": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(key: str, value: str) -> None:
        originals.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure) -> None:
    """Disable AQE partition coalescing so that even a few rows span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def moved_columns(spark, monkeypatch) -> list[set[str]]:
    """Record the columns of each DataFrame that is range-partitioned or rebalanced during the test."""
    df_class = type(spark.range(0))
    shuffled_columns = []
    original_repartition = df_class.repartitionByRange
    original_hint = df_class.hint

    def spy_repartition(df, *args):
        shuffled_columns.append(set(df.columns))
        return original_repartition(df, *args)

    def spy_hint(df, name, *parameters):
        if name == "rebalance":
            shuffled_columns.append(set(df.columns))
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(df_class, "repartitionByRange", spy_repartition)
    monkeypatch.setattr(df_class, "hint", spy_hint)
    return shuffled_columns


@pytest.fixture
def outputs(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


def write_edge_case_dataset(scale: str, folder: Path) -> str:
    tables = {
        name: read_rows(get_shared_tables_dir(scale), name) + rows
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(folder, **tables)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of the smallest shared tables, with edge-case rows appended to each."""
    return write_edge_case_dataset("sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    """Directory of shared tables large enough for model training, with the same edge-case rows appended."""
    return write_edge_case_dataset("sf0.01", tmp_path_factory.mktemp("learnable"))


@pytest.fixture(scope="session")
def learnable_feeds(spark, learnable_dir) -> Feeds:
    return read_feeds(spark, learnable_dir)


@pytest.fixture(scope="session")
def analysis(spark, learnable_feeds, tmp_path_factory) -> Analysis:
    """Session-scoped analysis, so the model is trained only once across all tests."""
    outputs = OutputFolder(spark, str(tmp_path_factory.mktemp("analysis")))
    return Analysis.of(learnable_feeds, outputs, BoostingSettings(trees=10))
