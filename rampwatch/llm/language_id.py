"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text compresses best with the
dictionary of its own language, and the margin over the runner-up measures confidence.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rampwatch.llm.common.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_ragged_bytes,
)
from rampwatch.llm.common.skew import sample_per_group
from rampwatch.llm.common.words import Words, byte_class
from rampwatch.llm.common.workers import (
    MEGABYTE,
    TextMetricsFn,
    compute_text_metrics,
    sanitised_text,
    with_struct_fields,
)
from rampwatch.operators.frames import with_columns
from rampwatch.session import checkpoint

UNDETERMINED = "und"
MIN_MARGIN = 0.01

EXCERPT_CHARACTERS = 512
# Compress in segments, since a long text would otherwise act as its own dictionary and reduce the margin.
_SEGMENT_BYTES = 2048
# Faster levels skip ahead when they find no match, which makes compressed sizes noisy.
_COMPRESSION_LEVEL = 5
# The margin that maps to a score of 0.5.
_HALF_SCORE_MARGIN = 0.02
_LETTERS = byte_class(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class LanguageDictionaries:
    """A raw-content Zstandard dictionary for each language."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, max_excerpts: int = 512, max_languages: int = 256
    ) -> "LanguageDictionaries":
        """Build dictionaries from the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

        Each dictionary holds at most ``max_excerpts`` distinct excerpts of up to 512 characters. Texts
        and offsets are sampled pseudo-randomly, independent of row order. Raises ``ValueError`` for
        more than ``max_languages`` languages, which caps the model at 256 MB with the defaults.

        A single mislabelled excerpt would bias every copy of its text towards the wrong language, so
        excerpts are filtered by two-fold cross-validation. Only those with a confirmed label are kept,
        unless that would leave their language with none.
        """
        texts = labelled_docs.select(
            col("lang").cast("string"), sanitised_text()
        ).filter("lang IS NOT NULL")
        start_expr = f"1 + pmod(xxhash64(text), greatest(length(text) - {EXCERPT_CHARACTERS - 1}, 1))"
        excerpts = with_columns(
            texts,
            text=f"substring(text, CAST({start_expr} AS INT), {EXCERPT_CHARACTERS})",
        )
        sampled = checkpoint(
            sample_per_group(
                excerpts.filter(col("text").rlike(r"\p{L}")),
                "lang",
                "text",
                max_excerpts,
            )
        )
        if sampled.filter("draw = 1").count() > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")

        def filter_confirmed(test_fold: DataFrame, train_fold: DataFrame) -> DataFrame:
            return identify_languages(
                test_fold, cls(_build_language_samples(train_fold))
            ).filter("accepted AND lang_pred = lang")

        odd = sampled.filter("draw % 2 = 1")
        even = sampled.filter("draw % 2 = 0")
        return cls(
            _build_language_samples(sampled)
            | _build_language_samples(
                filter_confirmed(odd, even).union(filter_confirmed(even, odd))
            )
        )


def _build_language_samples(excerpts: DataFrame) -> dict[str, bytes]:
    table = excerpts.select("lang", "draw", "text").toArrow().sort_by("draw")

    def build_sample(language: str) -> bytes:
        language_rows = table.filter(pc.field("lang") == language)
        return b"".join(
            _normalise_texts(language_rows["text"].combine_chunks()).to_pylist()
        )

    return {
        language: build_sample(language)
        for language in sorted(table["lang"].unique().to_pylist())
    }


def identify_languages(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``margin``, ``score`` and ``accepted`` columns, based only on each row's full text.

    ``lang_pred`` is the language whose dictionary compresses the text best, with ties broken by name.
    ``margin`` is the fraction of bytes saved relative to the runner-up, or to using no dictionary if
    the model has only one language. ``score`` maps the margin to the range 0 to 1. Predictions with a
    margin below ``min_margin`` are not accepted.

    Texts that are null or have no letters are labelled ``und`` with score 0 and are not accepted, as
    are all texts if the model is empty. Rows are classified independently, regardless of id.
    """
    return with_struct_fields(
        documents, _language_id_column(documents, model, min_margin)
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Keep only the rows whose prediction is accepted by :func:`identify_languages`."""
    return documents.filter(
        _language_id_column(documents, model, min_margin)["accepted"]
    )


def _language_id_column(
    documents: DataFrame, model: LanguageDictionaries, min_margin: float
) -> Column:
    spark = documents.sparkSession
    broadcast_samples = spark.sparkContext.broadcast(dict(model.samples))

    def build_metrics_fn() -> TextMetricsFn:
        compressors = {
            language: _build_compressor(sample)
            for language, sample in sorted(broadcast_samples.value.items())
        }
        return partial(_identify_batch, compressors=compressors, min_margin=min_margin)

    return compute_text_metrics(
        spark,
        build_metrics_fn,
        "lang_pred string, score double, margin double, accepted boolean",
        MEGABYTE,
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _identify_batch(
    texts: pa.Array,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    min_margin: float,
) -> dict:
    normalised = _normalise_texts(texts)
    candidates = [*compressors.values()] + [_build_compressor(b"")] * (
        2 - len(compressors)
    )
    sizes = np.stack(
        [_compressed_sizes(normalised, compressor) for compressor in candidates]
    )
    best_idx = sizes[: max(len(compressors), 1)].argmin(axis=0)
    runner_up_size = np.maximum(np.partition(sizes, 1, axis=0)[1], 1)
    is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(compressors)
    margin = is_identifiable * (
        1 - sizes[best_idx, np.arange(len(texts))] / runner_up_size
    )
    return {
        "lang_pred": pa.array([*compressors, UNDETERMINED]).take(
            np.where(is_identifiable, best_idx, len(compressors))
        ),
        "score": 1 - 0.5 ** (margin / _HALF_SCORE_MARGIN),
        "margin": margin,
        "accepted": is_identifiable & (margin >= min_margin),
    }


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to its lower-cased words, each followed by one space.

    Digits and ASCII punctuation are dropped because they say little about the language.
    """
    words = Words.of(pc.utf8_lower(texts), _LETTERS)
    data = words.data.copy()
    keep_mask = words.inside.copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return to_binary_array(
        data[keep_mask], lengths_to_bounds(words.ends - words.starts + 1)[words.bounds]
    )


def _compressed_sizes(
    texts: pa.Array, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    data, bounds = to_ragged_bytes(texts)
    buffer = memoryview(data)

    def compressed_size(start: int, end: int) -> int:
        segment_bounds = [*range(start, end, _SEGMENT_BYTES), end]
        return sum(
            len(compressor.compress(buffer[left:right]))
            for left, right in pairwise(segment_bounds)
        )

    return np.array(
        [compressed_size(start, end) for start, end in pairwise(bounds.tolist())]
    )
