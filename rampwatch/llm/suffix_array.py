"""A word-level suffix array over one shard of documents, with vectorised suffix search."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rampwatch.llm.common.arrays import run_start_mask, lower_bounds


class SearchStep(NamedTuple):
    """One step of a search. Ranges index into the suffix array, with one range per entry in ``queries``."""

    length: int
    queries: (
        np.ndarray
    )  # start offsets of the query suffixes whose first ``length`` words match
    low: np.ndarray  # [low, high) is the range of matches
    high: np.ndarray
    next_low: (
        np.ndarray
    )  # [next_low, next_high) is the subrange that also matches the next word; may be empty
    next_high: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Word ids, with a unique sentinel after each document, and their suffix offsets in sorted order."""

    tokens: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "SuffixArray":
        """Build the suffix array by prefix doubling; each pass sorts only the suffixes that are still tied."""
        size = len(tokens)
        bits_per_token = max(int(tokens.max()).bit_length(), 1)
        prefix_length = 63 // bits_per_token
        keys = np.zeros(size, dtype=np.int64)
        for offset in range(prefix_length):
            keys <<= bits_per_token
            keys[: max(size - offset, 0)] |= tokens[offset:]

        suffixes = np.empty(size, dtype=np.int32)
        rank = np.empty(size, dtype=np.int64)
        positions = tied = np.arange(size)
        while len(tied):
            order = np.argsort(keys)
            tied = tied[order]
            is_group_start = run_start_mask(keys[order])
            suffixes[positions] = tied
            rank[tied] = np.maximum.accumulate(positions * is_group_start)
            still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            positions = positions[still_tied]
            tied = tied[still_tied]
            keys = rank[tied] * size + rank[tied + prefix_length]
            prefix_length *= 2
        return cls(tokens, suffixes)

    def search(self, word_ids: np.ndarray) -> Iterator[SearchStep]:
        """Binary-search every suffix of ``word_ids``, extending the matches by one word per step until none remain.

        Negative ids never match, and ``word_ids`` must end with one as a sentinel.
        """
        queries = np.flatnonzero(word_ids >= 0)
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(
            len(queries), len(self.suffixes)
        )
        length = 0
        while len(queries):
            shifted_tokens, query_tokens = (
                self.tokens[length:],
                word_ids[queries + length],
            )
            next_low, next_high = (
                lower_bounds(
                    lambda positions: shifted_tokens[self.suffixes[positions]],
                    low,
                    high,
                    target,
                )
                for target in (query_tokens, query_tokens + 1)
            )
            if length:
                yield SearchStep(length, queries, low, high, next_low, next_high)
            has_match = next_low < next_high
            queries, low, high, length = (
                queries[has_match],
                next_low[has_match],
                next_high[has_match],
                length + 1,
            )
