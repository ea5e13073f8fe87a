"""Toxicity scoring with a subsequence string-kernel support vector machine (SVM).

A sentence takes the maximum score of its words, and a text the maximum of its sentences, so a single toxic
word is not diluted by a long text. The kernel matches words obfuscated with inserted characters, and the
tokeniser also rejoins letters that were separated by spaces or punctuation.

The model is trained on labelled sentences as a multiple-instance SVM (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002): training alternates between fitting on the highest-scoring
word of each sentence and reselecting those words with the updated model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rampwatch.llm.common.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_ragged_bytes,
    run_start_mask,
    bounds_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from rampwatch.llm.common.skew import sample_per_group
from rampwatch.llm.common.words import ALPHANUMERIC, NOT_SPACE, Words, byte_class_mask
from rampwatch.llm.common.workers import (
    MEGABYTE,
    iter_text_batches,
    compute_text_metrics,
    sanitised_text,
    with_struct_fields,
)
from rampwatch.llm.string_kernel import KernelMachine, SubsequenceKernel
from rampwatch.operators.frames import broadcast_if_small, with_columns

THRESHOLD = 0.7

_SENTENCE_END = r"[.!?]\s|\n"
# Maps the SVM's decision boundary to a score of 0.5, and its margins to about 0.02 and 0.98.
_LOG_ODDS_PER_MARGIN = 4
_WINDOW_LETTERS = 64
_STEM_LETTERS = (4, 5, 6, 7)
_MAX_ATTRIBUTED_SENTENCES = 4
_WORD_LOG_ODDS_WEIGHT = 0.25
_SIGNIFICANCE_LEVEL = 0.05
_TOXIC_PER_CLEAN = 10
# Augment each toxic word by inserting a placeholder character; each variant gets this fraction of its weight.
_INSERTED_LETTER = "\N{REPLACEMENT CHARACTER}"
_INSERTION_WEIGHT = 0.03
_MAX_INSERTIONS = 12
_MAX_CLEAN_WEIGHT = 100


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample limits and SVM hyperparameters.

    For each class (toxic and clean), up to ``max_texts`` distinct, untruncated texts totalling at most
    ``max_bytes`` are sampled by content hash. Each pass fits at most ``landmarks / 2`` toxic words, and adds
    the ``hard_words`` clean words that scored highest in the previous pass as hard negatives.
    """

    max_texts: int = 5000
    max_bytes: int = 12 * MEGABYTE
    landmarks: int = 1024
    hard_words: int = 1500
    passes: int = 6
    cost: float = 5.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int = TrainingSettings.max_texts
) -> DataFrame:
    """Return ``text`` and the ``toxic`` flag for at most ``max_texts`` labelled documents per class.

    The ids are sampled first, so the corpus is scanned but not shuffled.
    """
    sampled_labels = broadcast_if_small(
        sample_per_group(
            labels.select("doc_id", "toxic").dropna(), "toxic", "doc_id", max_texts
        )
    )
    return (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> KernelMachine:
    """Fit the model on a bounded sample of ``text`` with ``toxic`` labels of 1 or 0, independent of row order.

    A text may contain one or more sentences. Every sentence of a clean text is labelled clean. In a toxic
    text, the label is attributed to the sentences whose words are most specific to toxic texts. Rows with
    a null or invalid label are skipped, and duplicate rows count once. If either class has no words,
    the returned model classifies every text as clean.
    """
    texts_df = labelled_df.select(
        sanitised_text(), labelled_df["toxic"].cast("int")
    ).filter("toxic IN (0, 1)")
    eligible_df = texts_df.filter(f"octet_length(text) <= {settings.max_bytes}")
    sampled_df = sample_per_group(eligible_df, "toxic", "text", settings.max_texts)
    cumulative_df = with_columns(
        sampled_df,
        bytes="sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY draw)",
    )
    sample = cumulative_df.filter(f"bytes <= {settings.max_bytes}").toArrow()
    sample = sample.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    return _train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
    )


def score_toxicity(documents: DataFrame, machine: KernelMachine) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.7, else 0) and the top-scoring ``worst_word``.

    Only the text is used, and it is never truncated. A text with nothing resembling a toxic word, such as
    a null or empty one, gets the minimum score and a null ``worst_word``. Ties go to the first word.
    Each row is scored independently, regardless of its id.
    """
    schema = "score double, predicted int, worst_word string"
    scores = compute_text_metrics(
        documents.sparkSession,
        lambda: partial(_score_batch, machine),
        schema,
        8 * MEGABYTE,
    )
    return with_struct_fields(documents, scores)


def _score_batch(machine: KernelMachine, texts: pa.Array) -> dict:
    tokens = _Readings.of(texts)
    margins = machine.margins(tokens.spellings)
    top_codes = tokens.worst(margins)
    max_margins = np.append(margins, machine.bias)[top_codes]
    scores = 1 / (1 + np.exp(-_LOG_ODDS_PER_MARGIN * max_margins))
    top_words = tokens.spellings.take(
        pa.array(top_codes, mask=max_margins <= machine.bias)
    )
    return {
        "score": scores,
        "predicted": (scores >= THRESHOLD).astype(np.int32),
        "worst_word": top_words,
    }


@dataclass(frozen=True)
class _Readings:
    """Tokens of a batch of texts, dictionary-encoded so that each distinct token is scored once."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray  # per-text offsets into codes

    @classmethod
    def of(cls, texts: pa.Array) -> "_Readings":
        tokens, counts = zip(*map(_tokenise, iter_text_batches(texts)))
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_bounds(np.concatenate(counts)),
        )

    def worst(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the code of each text's highest-scoring token (the first on ties), or -1 if it has no tokens."""
        token_scores = word_scores.astype(np.float32)[self.codes]
        lengths = np.diff(self.bounds)
        max_indices = np.flatnonzero(
            token_scores
            == np.repeat(
                reduce_segments(np.maximum, token_scores, self.bounds), lengths
            )
        )
        top_codes = np.full(len(lengths), -1)
        top_codes[lengths > 0] = self.codes[
            max_indices[np.searchsorted(max_indices, self.bounds[:-1][lengths > 0])]
        ]
        return top_codes


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words, then append one token per run of single letters or punctuation-separated words."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    word_strings = words.spellings().cast(pa.string())
    text_ids = bounds_to_segment_ids(words.bounds)
    is_single_char = pc.utf8_length(word_strings).to_numpy() == 1
    spaces_before = np.cumsum(~byte_class_mask(words.data, NOT_SPACE), dtype=np.int32)[
        words.starts
    ]
    is_run_start = run_start_mask(text_ids) | (
        run_start_mask(spaces_before)
        & (run_start_mask(is_single_char) | ~is_single_char)
    )
    run_bounds = np.append(np.flatnonzero(is_run_start), len(word_strings))
    multi_word_runs = np.flatnonzero(np.diff(run_bounds) > 1)
    data, byte_bounds = to_ragged_bytes(word_strings)
    joined_runs = (
        to_binary_array(data, byte_bounds[run_bounds])
        .take(multi_word_runs)
        .cast(pa.string())
    )
    tokens, text_ids = _split_long_words(
        pa.concat_arrays([word_strings, joined_runs]),
        np.append(text_ids, text_ids[run_bounds[multi_word_runs]]),
    )
    return tokens.take(np.argsort(text_ids, kind="stable")), np.bincount(
        text_ids, minlength=len(texts)
    )


def _split_long_words(
    words: pa.Array, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace each overlong word, such as an encoded file, with sliding windows that cover it with 50% overlap."""
    is_long = pc.utf8_length(words).to_numpy() > _WINDOW_LETTERS
    stride = _WINDOW_LETTERS // 2
    windows_per_word = [
        [
            word[start : start + _WINDOW_LETTERS]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in words.filter(is_long).to_pylist()
    ]
    windows = pa.array(windows_per_word, pa.list_(pa.string()))
    output_text_ids = np.append(
        text_ids[~is_long], text_ids[is_long][windows.value_parent_indices().to_numpy()]
    )
    return (
        pa.concat_arrays([words.filter(~is_long), windows.flatten()]),
        output_text_ids,
    )


def _train(
    texts: pa.Array, is_toxic: np.ndarray, settings: TrainingSettings
) -> KernelMachine:
    machine = KernelMachine(
        settings.kernel, np.empty(0, dtype=np.uint64), np.empty(0), bias=-1.0
    )
    if not len(texts):
        return machine
    split_texts = pc.split_pattern_regex(texts, _SENTENCE_END)
    sentences = _Readings.of(split_texts.flatten())
    text_ids = split_texts.value_parent_indices().to_numpy()
    toxic_counts, clean_counts = _count_document_frequencies(
        sentences, text_ids, is_toxic
    )
    if not (toxic_counts.any() and clean_counts.any()):
        return machine

    prior = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    word_log_odds = _compute_word_log_odds(
        sentences.spellings, toxic_counts, clean_counts, prior
    )
    # A word is significant if it is rare in clean texts and occurs in more toxic texts than any word would by chance.
    surprisal = -np.log(prior) * (toxic_counts - _TOXIC_PER_CLEAN * clean_counts)
    is_significant = surprisal > np.log1p(
        np.count_nonzero(toxic_counts > 1) / _SIGNIFICANCE_LEVEL
    )
    margins = np.zeros(len(word_log_odds))
    clean_codes = _top_k_codes(
        clean_counts, np.flatnonzero(clean_counts), settings.hard_words
    )
    for iteration in range(settings.passes):
        if iteration:
            margins = machine.margins(sentences.spellings)
            hard_negatives = _top_k_codes(
                margins,
                sentences.worst(margins)[~is_toxic[text_ids]],
                settings.hard_words,
            )
            clean_codes = np.concatenate(
                [hard_negatives, np.setdiff1d(clean_codes, hard_negatives)]
            )
        selected_codes = _select_toxic_words(
            sentences,
            text_ids,
            is_toxic,
            margins + _WORD_LOG_ODDS_WEIGHT * word_log_odds,
            is_significant,
        )
        selection_counts = np.bincount(selected_codes, minlength=len(margins))
        toxic_codes = _top_k_codes(
            selection_counts, selected_codes, settings.landmarks // 2
        )
        weights = selection_counts[toxic_codes], np.minimum(
            clean_counts[clean_codes], _MAX_CLEAN_WEIGHT
        )
        machine = _fit_word_classifier(
            *map(sentences.spellings.take, (toxic_codes, clean_codes)),
            *weights,
            settings,
        )
    return machine


def _count_document_frequencies(
    sentences: _Readings, text_ids: np.ndarray, is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Return each word's document frequency in toxic texts and in clean texts."""
    pairs = np.repeat(text_ids << 32, np.diff(sentences.bounds))
    pairs |= sentences.codes
    pairs.sort()
    pairs = pairs[run_start_mask(pairs)]
    toxic_mask = is_toxic[pairs >> 32]
    return [
        np.bincount(pairs[mask] & 0xFFFFFFFF, minlength=len(sentences.spellings))
        for mask in (toxic_mask, ~toxic_mask)
    ]


def _compute_word_log_odds(
    vocabulary: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the log-odds that a text containing each word is toxic, plus the highest log-odds among its stems."""

    def compute_log_odds(group_ids: np.ndarray) -> np.ndarray:
        toxic_totals = np.bincount(group_ids, toxic_counts)
        clean_totals = np.bincount(group_ids, clean_counts)
        return np.log((toxic_totals + 2 * prior) / (clean_totals + 2 * (1 - prior)))[
            group_ids
        ]

    stem_codes = (
        pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode().indices
        for length in _STEM_LETTERS
    )
    return compute_log_odds(np.arange(len(vocabulary))) + np.max(
        [compute_log_odds(codes.to_numpy()) for codes in stem_codes], axis=0
    )


def _select_toxic_words(
    sentences: _Readings,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
    word_scores: np.ndarray,
    is_significant: np.ndarray,
) -> np.ndarray:
    """Select the top word of each toxic text's highest-scoring sentence, and of the next few if significant."""
    top_codes = sentences.worst(word_scores)
    candidates = np.flatnonzero(is_toxic[text_ids] & (top_codes >= 0))
    ranked_codes = top_codes[
        candidates[
            np.lexsort((-word_scores[top_codes[candidates]], text_ids[candidates]))
        ]
    ]
    ranks = concat_ranges(0, np.bincount(text_ids[candidates]))
    return ranked_codes[
        (ranks == 0)
        | ((ranks < _MAX_ATTRIBUTED_SENTENCES) & is_significant[ranked_codes])
    ]


def _top_k_codes(values: np.ndarray, codes: np.ndarray, k: int) -> np.ndarray:
    unique_codes = np.unique(codes[codes >= 0])
    return unique_codes[np.argsort(-values[unique_codes], kind="stable")[:k]]


def _fit_word_classifier(
    toxic_words: pa.Array,
    clean_words: pa.Array,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
    settings: TrainingSettings,
) -> KernelMachine:
    augmented = {
        word[:position] + _INSERTED_LETTER + word[position:]: _INSERTION_WEIGHT * weight
        for word, weight in zip(toxic_words.to_pylist(), toxic_weights)
        for position in range(1, min(len(word), _MAX_INSERTIONS))
    }
    words = pa.concat_arrays(
        [toxic_words, pa.array(list(augmented), pa.string()), clean_words]
    )
    labels = np.repeat([1.0, -1.0], [len(words) - len(clean_words), len(clean_words)])
    costs = settings.cost * np.concatenate(
        [toxic_weights, list(augmented.values()), clean_weights]
    )
    landmarks = pa.concat_arrays([toxic_words, clean_words])[: settings.landmarks]
    return KernelMachine.fit(settings.kernel, words, labels, costs, landmarks)
