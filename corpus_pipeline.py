"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` is
the directory containing ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last returns
a subset of its input rows unchanged, including any extra columns. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.llm.chunks import load_model
from rampwatch.llm.common.identity import document_key
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.decontamination import drop_contaminated
from rampwatch.llm.encoding import decode_ids, encode_texts
from rampwatch.llm.jaccard_join import drop_near_duplicates
from rampwatch.llm.language_id import LanguageDictionaries, drop_unidentified
from rampwatch.llm.quality import drop_low_quality
from rampwatch.llm.queries import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or symbol-heavy texts. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a language in the ``lang`` column.

    Rows with a null ``lang`` are excluded from fitting but are still filtered. If there are no
    training samples, all rows are kept.
    """
    dictionaries = LanguageDictionaries.fit(docs)
    return drop_unidentified(docs, dictionaries) if dictionaries.samples else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of exact duplicates, near duplicates or repeated rows.

    Null texts and texts with no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, token count and whether decoding restores its text.

    Null and empty texts have no token ids. Empty texts count as restored; null texts do not.
    """
    model = load_model(spark)
    encoded = encode_texts(docs.select(document_key().alias("doc_id"), "text"), model)
    return decode_ids(encoded, model).selectExpr(
        "doc_id.doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "xxhash64(decoded) = doc_id.text_hash AS restored",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materialising each result as Parquet in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
