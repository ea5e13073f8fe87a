"""Vectorised word tokenisation and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rampwatch.llm.common.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    to_ragged_bytes,
    mix,
    concat_ranges,
)

NEWLINE = ord("\n")

_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(class_table), dtype=bool)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each ``data[start:end]``, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    offsets = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(offsets, np.repeat(ends[long_spans], extra_chunks) - offsets),
        lengths_to_bounds(extra_chunks)[:-1],
    )
    return hashes


def roll(shorter: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend the rolling hashes of n-grams by one word each."""
    return shorter * GOLDEN_RATIO_64 + next_words


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as UTF-8 byte spans."""

    data: np.ndarray  # concatenated texts, each terminated by a newline
    text_bounds: np.ndarray  # byte offsets of each text
    inside: np.ndarray  # mask of the bytes that belong to a word
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # word offsets of each text

    @classmethod
    def of(cls, texts: pa.Array, word_class: bytes = NOT_SPACE) -> "Words":
        """Tokenise texts into maximal runs of ``word_class``, a :func:`byte_class` that must exclude newline."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_bounds = to_ragged_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        word_mask = byte_class_mask(data, word_class)
        transitions = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = transitions[0::2].copy()
        ends = transitions[1::2].copy()
        return cls(
            data,
            text_bounds,
            word_mask,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[self.inside], lengths_to_bounds(self.ends - self.starts)
        )
