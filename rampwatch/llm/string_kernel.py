"""A gap-weighted subsequence kernel on words, and a support vector machine over its Nystroem features.

Two words are similar if they share character subsequences, contiguous or not. Each occurrence of a
subsequence is down-weighted for every character it skips. See Lodhi et al., "Text
Classification using String Kernels", 2002, and Williams and Seeger, "Using the Nystroem Method to
Speed Up Kernel Machines", 2001.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rampwatch.llm.common.arrays import (
    lengths_to_bounds,
    to_ragged_bytes,
    run_start_mask,
    mix,
    bounds_to_segment_ids,
    concat_ranges,
    sort_hashes,
)
from rampwatch.llm.common.words import roll
from rampwatch.llm.common.workers import iter_text_batches

_LETTERS_PER_BATCH = 1 << 16
_GRAM_ROWS_PER_BATCH = 256
# Keeps the landmark kernel matrix invertible when some landmarks are near-duplicates.
_JITTER = 1e-5
_NEWTON_STEPS = 50
_STEP_HALVINGS = 8


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of ``lengths`` that skip at most ``max_gaps`` characters.

    Word boundaries count as characters.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.7

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield (word indices, subsequence hashes, weight) for each gap pattern."""
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        code_points = np.frombuffer(
            to_ragged_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        bounds = lengths_to_bounds(pc.utf8_length(padded).to_numpy())
        char_to_word = bounds_to_segment_ids(bounds)
        remaining_chars = bounds[1:][char_to_word] - np.arange(len(code_points))
        hashes = mix(code_points.astype(np.uint64))
        for length in self.lengths:
            for span in range(length, length + self.max_gaps + 1):
                starts = np.flatnonzero(remaining_chars >= span)
                window = [hashes[offset:][starts] for offset in range(span)]
                word_indices = char_to_word[starts]
                for inner in combinations(window[1:-1], length - 2):
                    subsequences = window[0]
                    for char_hashes in (*inner, window[-1]):
                        subsequences = roll(subsequences, char_hashes)
                    yield word_indices, subsequences, self.decay ** (span - length)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse feature vectors as (word indices, subsequence hashes, values)."""
        patterns = list(self.occurrences(words))
        word_indices, subsequences = (
            np.concatenate([pattern[part] for pattern in patterns]) for part in (0, 1)
        )
        weights = np.repeat(
            [pattern[2] for pattern in patterns],
            [len(pattern[0]) for pattern in patterns],
        )
        pair_hashes, order = sort_hashes(roll(subsequences, mix(word_indices)))
        run_starts = np.flatnonzero(run_start_mask(pair_hashes))
        word_indices = word_indices[order[run_starts]]
        values = np.add.reduceat(weights[order], run_starts)
        return (
            word_indices,
            subsequences[order[run_starts]],
            values / np.sqrt(np.bincount(word_indices, values**2))[word_indices],
        )

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between the words and the landmarks."""
        features = self.features(landmarks)
        landmark_indices, landmark_hashes, landmark_values = (
            part[np.argsort(features[1])] for part in features
        )
        gram = np.empty((len(words), len(landmarks)), dtype=np.float32)
        for start in range(0, len(words), _GRAM_ROWS_PER_BATCH):
            batch = words[start : start + _GRAM_ROWS_PER_BATCH]
            word_indices, subsequences, values = self.features(batch)
            match_starts = np.searchsorted(landmark_hashes, subsequences)
            match_counts = (
                np.searchsorted(landmark_hashes, subsequences, side="right")
                - match_starts
            )
            matches = concat_ranges(match_starts, match_counts)
            flat_indices = (
                np.repeat(word_indices, match_counts) * len(landmarks)
                + landmark_indices[matches]
            )
            products = np.repeat(values, match_counts) * landmark_values[matches]
            rows = gram[start : start + len(batch)]
            rows[:] = np.bincount(flat_indices, products, rows.size).reshape(rows.shape)
        return gram


@dataclass(frozen=True)
class KernelMachine:
    """A fitted kernel SVM that scores words.

    The decision function is a weighted sum of kernel values against the landmarks. It is precomputed as
    one weight per subsequence, so scoring time does not depend on the number of landmarks.
    """

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
    ) -> "KernelMachine":
        """Fit to +1/-1 ``labels`` by minimising half the squared L2 norm plus the cost-weighted squared hinge loss."""
        factor = np.linalg.cholesky(
            kernel.gram(landmarks, landmarks) + _JITTER * np.eye(len(landmarks))
        )
        whitening = np.linalg.inv(factor).T.astype(np.float32)
        *coefficients, bias = _solve_svm(
            kernel.gram(words, landmarks) @ whitening, labels, costs
        )

        landmark_indices, subsequences, values = kernel.features(landmarks)
        distinct, inverse = np.unique(subsequences, return_inverse=True)
        return cls(
            kernel,
            distinct,
            np.bincount(inverse, values * (whitening @ coefficients)[landmark_indices]),
            float(bias),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value, floored at the bias (the value for a word that matches no landmark)."""
        return self.bias + np.concatenate(
            [
                np.empty(0),
                *map(self._excess, iter_text_batches(words, _LETTERS_PER_BATCH)),
            ]
        )

    def _excess(self, words: pa.Array) -> np.ndarray:
        raw_scores = np.zeros(len(words))
        for word_indices, subsequences, weight in self.kernel.occurrences(words):
            raw_scores += weight * np.bincount(
                word_indices, self._weigh(subsequences), len(words)
            )
        # L2 normalisation is expensive and cannot change the sign, so apply it only to words with positive scores.
        positive = np.flatnonzero(raw_scores > 0)
        word_indices, subsequences, values = self.kernel.features(words.take(positive))
        return np.bincount(
            positive[word_indices], values * self._weigh(subsequences), len(words)
        )

    def _weigh(self, subsequences: np.ndarray) -> np.ndarray:
        return np.append(self.weights, 0)[self._index.get_indexer(subsequences)]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.subsequences)


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights followed by the bias, using Newton's method on the examples that violate the margin."""
    features = np.column_stack([features, np.ones(len(features), dtype=features.dtype)])

    def hinge_losses(solution: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ solution.astype(features.dtype)), 0)

    def loss(solution: np.ndarray) -> float:
        return solution @ solution / 2 + costs @ hinge_losses(solution) ** 2

    solution = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_active = hinge_losses(solution) > 0
        scales = np.sqrt(2 * costs[is_active]).astype(features.dtype)
        candidate = _solve_ridge(
            features[is_active] * scales[:, None], scales * labels[is_active]
        )
        if np.array_equal(is_active, hinge_losses(candidate) > 0):
            return candidate
        # Full Newton steps can cycle indefinitely, so run a line search over successively halved step sizes.
        solution = min(
            (
                solution + (candidate - solution) / 2**halvings
                for halvings in range(_STEP_HALVINGS)
            ),
            key=loss,
        )
    return solution


def _solve_ridge(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve ridge regression with a unit penalty, using the dual form if there are fewer examples than features."""
    num_examples, num_features = inputs.shape
    if num_examples < num_features:
        return (
            np.linalg.solve(np.eye(num_examples) + inputs @ inputs.T, targets) @ inputs
        )
    return np.linalg.solve(np.eye(num_features) + inputs.T @ inputs, targets @ inputs)
