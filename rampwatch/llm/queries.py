"""Text-processing jobs: functions of (spark, data_dir) that each apply one operator to a whole table.

``data_dir`` contains ``documents.parquet`` and, where needed, ``benchmark.parquet`` and ``labels.parquet``.
Jobs that train a model hold out a fixed fraction of the documents, selected by a checksum of the id, and flag them.
"""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.llm.chunks import load_model
from rampwatch.llm.decontamination import build_suffix_arrays, find_contamination
from rampwatch.llm.encoding import decode_ids, encode_texts
from rampwatch.llm.jaccard_join import assign_similarity_classes
from rampwatch.llm.language_id import LanguageDictionaries, identify_languages
from rampwatch.llm.language_model import LanguageModel, score_texts
from rampwatch.llm.quality import assess_quality
from rampwatch.llm.sharding import assign_shards
from rampwatch.llm.token_counts import count_tokens
from rampwatch.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from rampwatch.operators.frames import with_columns, select_columns
from rampwatch.sources import files

SHARDS = 16
CONTEXT_TOKENS = 4096

_ONE_THIRD_HOLDOUT = (
    "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1, false)"
)
_ONE_SEVENTH_HOLDOUT = (
    "coalesce(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 7 = 2, false)"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards balanced by byte size."""
    manifest = with_columns(
        assign_shards(_read_texts(spark, data_dir), SHARDS),
        law="'bytes'",
        grown_shard="CAST(NULL AS INT)",
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = load_model(spark)
    return select_columns(
        decode_ids(encode_texts(_read_texts(spark, data_dir), model), model),
        "doc_id",
        n_tokens="CAST(size(ids) AS LONG)",
        ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained with one seventh of the documents held out."""
    documents = with_columns(
        _read_texts(spark, data_dir), held_out=_ONE_SEVENTH_HOLDOUT
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    scored = with_columns(
        score_texts(documents, model), train_tokens=f"{model.train_tokens}L"
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark matches of ten or more words."""
    index = build_suffix_arrays(_read_texts(spark, data_dir))
    overlap = with_columns(
        find_contamination(index, read_table(spark, data_dir, "benchmark")),
        n_items="CAST(size(item_ids) AS LONG)",
        items_sha256="sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256)",
        longest_match="coalesce(array_max(matches.length), 0)",
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
        "longest_match",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at a Jaccard threshold of 0.75 on five-word shingles."""
    return assign_similarity_classes(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one third of the labels held out."""
    documents = with_columns(_read_texts(spark, data_dir), held_out=_ONE_THIRD_HOLDOUT)
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_ONE_THIRD_HOLDOUT}")
    return score_toxicity(
        documents, fit_toxicity(sample_labelled_texts(documents, labels))
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted with one third of the documents held out."""
    documents = with_columns(
        read_table(spark, data_dir, "documents"), held_out=_ONE_THIRD_HOLDOUT
    )
    predictions = identify_languages(
        documents, LanguageDictionaries.fit(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "accepted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 4,096-token context window."""
    return with_columns(
        count_tokens(_read_texts(spark, data_dir), load_model(spark)),
        over_limit=f"n_tokens > {CONTEXT_TOKENS}",
    )
