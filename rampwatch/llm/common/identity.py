"""Composite join keys for documents whose ``doc_id`` may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from rampwatch.llm.common.workers import unique_temp_name
from rampwatch.operators.frames import broadcast_if_small


def document_key() -> Column:
    """Build a non-null composite key from the document id and text hash. It sorts by id, with null ids last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose :func:`document_key` is in the single-column ``keys_df``."""
    return _join_on_document_key(documents, keys_df, "left_semi")


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose :func:`document_key` is not in the single-column ``keys_df``."""
    return _join_on_document_key(documents, keys_df, "left_anti")


def _join_on_document_key(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    key_col = unique_temp_name()
    return documents.join(
        broadcast_if_small(keys_df.toDF(key_col).distinct()),
        document_key() == col(key_col),
        how,
    )
