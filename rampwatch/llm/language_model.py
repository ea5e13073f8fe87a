"""Interpolated modified Kneser-Ney n-gram language model and perplexity scoring.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
Tokenisation splits on ASCII whitespace, lower-cases A to Z, and appends one end token to each text.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rampwatch.llm.common.arrays import mix, reduce_segments
from rampwatch.llm.common.words import roll
from rampwatch.llm.common.workers import (
    MEGABYTE,
    TextMetricsFn,
    compute_text_metrics,
    with_struct_fields,
)
from rampwatch.llm.hash_arrays import HashArrays, MemoryMappedArrays
from rampwatch.llm.ngram_counts import Tokens, count_ngrams
from rampwatch.operators.frames import aggregate_by
from rampwatch.session import new_checkpoint_path
from rampwatch.sources import files

NGRAM_ORDER = 3
BUCKET_BYTES = 8 * MEGABYTE

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or irregular to estimate them.
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_MANIFEST = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters and the locations of the count tables."""

    tables: list[HashArrays]  # the vocabulary, then one table per n-gram order
    discounts: list[list[float]]  # one list per n-gram order
    empty_context: list[int]  # statistics of the empty context, used for unigrams
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = NGRAM_ORDER,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> "LanguageModel":
        """Count all n-grams in the corpus, without pruning, and save the model to ``folder``.

        The folder must be on storage shared by all executors. If it is omitted, the model is deleted
        when the application exits. Each task holds the n-grams of about ``bucket_bytes`` of text at a
        time. Null texts are treated as empty, and duplicate rows are all counted.
        """
        spark = documents.sparkSession
        path = folder or new_checkpoint_path(documents.sparkSession)
        tables = count_ngrams(documents, order, path, bucket_bytes)
        counts_of_counts, count_sums = _compute_count_histograms(spark, tables)
        model = cls(
            tables,
            [
                _estimate_discounts(histogram)
                for histogram in counts_of_counts[1:].tolist()
            ],
            [
                0,
                *map(
                    int,
                    (
                        count_sums[1].sum(),
                        counts_of_counts[1, 2],
                        counts_of_counts[1, 3:].sum(),
                        count_sums[1, 3:].sum(),
                    ),
                ),
            ],
            int(count_sums[0].sum()),
            int(counts_of_counts[0].sum()),
        )
        files.write_text(spark, files.child(path, _MANIFEST), json.dumps(asdict(model)))
        if not folder:
            files.remove_temp_dir_at_exit(spark, path)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model most recently saved or copied to ``folder``."""
        manifest = json.loads(files.read_text(spark, files.child(folder, _MANIFEST)))
        tables = [HashArrays(**table) for table in manifest.pop("tables")]
        resolve_path = partial(files.child, files.qualify_path(spark, folder))
        return cls(
            [
                replace(table, folder=resolve_path(table.folder.rpartition("/")[2]))
                for table in tables
            ],
            **manifest
        )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    ``base_score`` is the log10 probability under a unigram model with add-one smoothing. All
    out-of-vocabulary words map to a single extra token. Workers memory-map the model's arrays, so
    no shuffle is needed.

    Null and empty texts consist of just the end token. Rows are scored independently, regardless of
    id. A model trained on an empty corpus has only the unknown token and scores every text as 0.
    """
    spark = documents.sparkSession
    tables = [table.within_reach(spark) for table in model.tables]

    def build_metrics_fn() -> TextMetricsFn:
        return partial(_score_batch, model, list(map(MemoryMappedArrays, tables)))

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_struct_fields(
        documents, compute_text_metrics(spark, build_metrics_fn, schema, 2 * MEGABYTE)
    )


def _score_batch(
    model: LanguageModel, arrays: Sequence[MemoryMappedArrays], texts: pa.Array
) -> dict[str, np.ndarray]:
    vocabulary, *ngram_tables = arrays
    tokens = Tokens.of(texts, vocabulary, len(ngram_tables) - 1)
    sum_per_text = partial(reduce_segments, np.add, bounds=tokens.bounds)
    score = sum_per_text(
        np.log10(_compute_token_probabilities(model, ngram_tables, tokens))
    )
    token_counts = np.diff(tokens.bounds)
    return {
        "n_tokens": token_counts,
        "n_known": sum_per_text(np.sign(tokens.frequencies)),
        "base_score": sum_per_text(
            np.log10(
                (tokens.frequencies + 1)
                / (model.train_tokens + model.vocabulary_size + 1)
            )
        ),
        "score": score,
        "perplexity": 10 ** (-score / token_counts),
    }


def _compute_token_probabilities(
    model: LanguageModel, ngram_tables: Sequence[MemoryMappedArrays], tokens: Tokens
) -> np.ndarray:
    """Compute each token's probability, interpolating from a uniform distribution up through each n-gram order."""
    word_hashes = ngram_hashes = mix(tokens.numbers)
    values = ngram_tables[0].lookup(word_hashes)
    uniform_prob = 1 / (model.vocabulary_size + 1)
    probs = _interpolate(
        values[0][tokens.places], model.empty_context, model.discounts[0], uniform_prob
    )
    for table, discounts in zip(ngram_tables[1:], model.discounts[1:]):
        # A token's context is the (n-1)-gram ending at the previous position.
        context_stats = values.T.take(tokens.places - 1, axis=0).T
        ngram_hashes = roll(np.roll(ngram_hashes, 1), word_hashes)
        values = table.lookup_each(ngram_hashes)
        probs = _interpolate(values[0][tokens.places], context_stats, discounts, probs)
    return probs


def _interpolate(
    counts: np.ndarray,
    context_stats: Sequence,
    discounts: list[float],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower_order_probs``, backing off entirely for unseen contexts."""
    _, total, n2, n3_plus, n3_plus_total = context_stats
    backoff_mass = (
        discounts[1] * (total - 2 * n2 - n3_plus_total)
        + discounts[2] * n2
        + discounts[3] * n3_plus
    )
    smoothed_counts = (
        counts
        - np.take(discounts, counts, mode="clip")
        + backoff_mass * lower_order_probs
    )
    return np.where(
        total > 0, smoothed_counts / np.maximum(total, 1), lower_order_probs
    )


def _compute_count_histograms(
    spark: SparkSession, tables: Sequence[HashArrays]
) -> np.ndarray:
    """Return the number of entries and the sum of their counts, per table and count bin (0 to 4, then 5+)."""

    def read_value_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_id in (
            file_id for batch in batches for file_id in batch["id"].to_pylist()
        ):
            for table_idx, table in enumerate(tables):
                values, entry_counts = MemoryMappedArrays(table).value_counts(file_id)
                yield pa.record_batch(
                    {
                        "number": np.full(len(values), table_idx),
                        "value": values,
                        "entries": entry_counts,
                    }
                )

    value_counts = spark.range(tables[0].files).mapInArrow(
        read_value_counts, "number long, value long, entries long"
    )
    binned = value_counts.selectExpr("*", "least(value, 5) AS band")
    histograms = np.zeros((2, len(tables), 6), dtype=np.int64)
    for row in aggregate_by(
        binned, ["number", "band"], held="sum(entries)", total="sum(value * entries)"
    ).collect():
        histograms[:, row.number, row.band] = row.held, row.total
    return histograms


def _estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three Kneser-Ney discounts from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts[1:5]):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
    discounts = [
        count
        - (count + 1) * scale * counts_of_counts[count + 1] / counts_of_counts[count]
        for count in (1, 2, 3)
    ]
    return [0.0, *discounts] if min(discounts) > 0 else _FALLBACK_DISCOUNTS
