"""Shared fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_frame(spark) -> DataFrame:
    """Edge-case documents with extra columns to test for column name collisions."""
    return with_conflicting_columns(
        make_dataframe(spark, make_edge_case_documents())
    ).cache()


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return spark.range(0).selectExpr("id AS doc_id", "'' AS text", "'' AS lang")
