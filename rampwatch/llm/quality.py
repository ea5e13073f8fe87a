"""Repetition-based quality filters that measure how much of a text is in duplicate lines and word n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rampwatch.llm.common.arrays import (
    run_start_mask,
    mix,
    bounds_to_segment_ids,
    reduce_segments,
    sort_hashes,
)
from rampwatch.llm.common.words import (
    NEWLINE,
    Words,
    byte_class,
    hash_spans,
    byte_class_mask,
    roll,
)
from rampwatch.llm.common.workers import (
    MEGABYTE,
    compute_text_metrics,
    with_struct_fields,
)

REPEAT_WINDOW = 3
_SYMBOLS = byte_class(rb"[#*$%&|<>]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    The first two are the base rules. Coverage is the fraction of word characters in lines or n-grams
    that appeared earlier in the text. The coverage thresholds are ten percentage points above those in
    Rae et al., "Scaling Language Models", 2021, so that a short text is not dropped for a duplicated footer.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
    )
    max_symbols_per_word: float = 0.25


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail columns. Words are split on ASCII whitespace and are case-sensitive.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in a repeated three-word window, including its first occurrence
    - ``dup_line_coverage`` and ``dup_<n>gram_coverage``, from 0 to 1
    - ``base_failed``, ``kept``, and ``failed_rule`` (the name of the first rule that failed)

    Null and empty texts get 0 for every metric and fail the minimum length rule. Long texts are not
    truncated, and rows are evaluated independently, regardless of id. Thresholds are inclusive.
    """
    return with_struct_fields(documents, _quality_column(documents, rules))


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep only the rows that pass :func:`assess_quality`."""
    return documents.filter(_quality_column(documents, rules)["kept"])


def _quality_column(documents: DataFrame, rules: QualityRules) -> Column:
    coverage_fields = "".join(
        f"dup_{length}gram_coverage double, " for length in rules.max_ngram_coverage
    )
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, dup_line_coverage double, {coverage_fields}failed_rule string"
    )
    return compute_text_metrics(
        documents.sparkSession,
        lambda: partial(_apply_quality_rules, rules=rules),
        schema,
        MEGABYTE,
    )


def _apply_quality_rules(texts: pa.Array, rules: QualityRules) -> dict:
    metrics = _compute_quality_metrics(Words.of(texts), list(rules.max_ngram_coverage))
    violations = {
        "too_short": metrics["n_words"] < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"],
        "duplicated_lines": metrics["dup_line_coverage"] > rules.max_line_coverage,
        **{
            f"duplicated_{length}grams": metrics[f"dup_{length}gram_coverage"]
            > threshold
            for length, threshold in rules.max_ngram_coverage.items()
        },
        "symbols": metrics["n_symbols"]
        > rules.max_symbols_per_word * metrics["n_words"],
    }
    violation_matrix = np.stack(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    return metrics | {
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": passed,
        "failed_rule": pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
    }


def _compute_quality_metrics(
    words: Words, ngram_lengths: list[int]
) -> dict[str, np.ndarray]:
    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, word_values.astype(np.int64), words.bounds)

    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_lengths = words.ends - words.starts
    np.subtract.at(
        word_lengths, np.searchsorted(words.starts, continuation_bytes) - 1, 1
    )
    word_chars = sum_per_text(word_lengths)

    def compute_coverage(word_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(word_lengths * word_mask) / np.maximum(word_chars, 1)

    in_duplicate_line, duplicate_line_counts = _find_duplicate_lines(words)
    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(byte_class_mask(words.data, _SYMBOLS)), words.text_bounds
            )
        ),
        "n_dup_lines": duplicate_line_counts,
        "dup_line_coverage": compute_coverage(in_duplicate_line),
    }
    for length, positions, seen_before in _find_repeated_ngrams(
        words, max([REPEAT_WINDOW, *ngram_lengths])
    ):
        if length == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(
                _coverage_mask(positions, length, len(word_lengths))
            )
        if length in ngram_lengths:
            metrics[f"dup_{length}gram_coverage"] = compute_coverage(
                _coverage_mask(positions[seen_before], length, len(word_lengths))
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the n-grams that repeat within their text, for each length from 2 to ``max_length``.

    Yields the length, the start positions, and a mask of the occurrences after the first. An n-gram can
    only repeat if its prefix does, so each pass extends the rolling hash of just the previous pass's repeats.
    """
    word_hashes = words.hashes()
    text_ids = bounds_to_segment_ids(words.bounds)
    positions = np.arange(len(word_hashes))
    remaining_words = words.bounds[1:][text_ids] - positions
    rolling_hashes = roll(mix(text_ids), word_hashes)
    for length in range(2, max_length + 1):
        in_bounds = remaining_words[positions] >= length
        positions = positions[in_bounds]
        rolling_hashes = roll(
            rolling_hashes[in_bounds], word_hashes[positions + length - 1]
        )
        has_duplicates, seen_before = _flag_duplicates(rolling_hashes)
        positions = positions[has_duplicates]
        rolling_hashes = rolling_hashes[has_duplicates]
        yield length, positions, seen_before[has_duplicates]


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Find non-blank lines that repeat an earlier line of their text. Return a word mask and line counts per text."""
    line_ends = np.flatnonzero(words.data == NEWLINE)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    text_ids = np.searchsorted(words.text_bounds, line_starts, side="right") - 1
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    _, seen_before = _flag_duplicates(
        roll(mix(text_ids), hash_spans(words.data, line_starts, line_ends))
    )
    seen_before &= word_counts > 0
    return np.repeat(seen_before, word_counts), np.bincount(
        text_ids[seen_before], minlength=len(words.bounds) - 1
    )


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once, and whether it appeared earlier."""
    sorted_hashes, order = sort_hashes(hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(sorted_hashes))
    seen_before = np.zeros(len(hashes), dtype=bool)
    seen_before[order[duplicate_idx]] = True
    has_duplicates = seen_before.copy()
    has_duplicates[order[duplicate_idx - 1]] = True
    return has_duplicates, seen_before


def _coverage_mask(positions: np.ndarray, length: int, word_count: int) -> np.ndarray:
    mask = np.zeros(word_count, dtype=bool)
    for offset in range(length):
        mask[positions + offset] = True
    return mask
