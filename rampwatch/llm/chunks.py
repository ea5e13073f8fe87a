"""Split texts into chunks that a SentencePiece model can tokenise independently.

SentencePiece replaces every space with the marker ``▁`` and prepends one to the text. If no piece
has a marker after a non-marker character, no piece crosses the start of a run of markers. A *chunk* is
one such run plus the following word, stored without its first marker.
"""

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_ragged_bytes,
)
from rampwatch.llm.common.words import hash_spans
from rampwatch.llm.common.workers import iter_text_batches
from rampwatch.sources import files

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Terminates each chunk in a payload; this byte never occurs in UTF-8.
_TERMINATOR = 0xFF
_SEGMENT_BATCH_BYTES = 1 << 18
# Exercises common normalisation rules: leading, trailing and double spaces, other whitespace, uppercase, a ligature.
_NORMALISATION_PROBE = " A  b\t\n ﬁ "


def load_model(spark: SparkSession, path: str | None = None) -> SentencePieceProcessor:
    """Load a SentencePiece model, defaulting to the 32,000-piece model in the local ``$TOKENIZER_DIR``.

    Raises ValueError if the model cannot tokenise chunks independently, since the token ids would be wrong.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    model = SentencePieceProcessor(model_proto=files.read_bytes(spark, path))
    if any(
        re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        for piece in model.id_to_piece(list(range(len(model))))
    ):
        raise ValueError(f"{path} has pieces that span several words.")
    if model.normalize(
        _NORMALISATION_PROBE
    ) != WORD_BOUNDARY_MARKER + _NORMALISATION_PROBE.replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(
            f"{path} must add a leading marker and otherwise leave texts as they are."
        )
    return model


@dataclass(frozen=True)
class BlockChunks:
    """A block's chunks, dictionary-encoded as indices into the distinct chunks in its lookup requests."""

    slots: np.ndarray
    bounds: np.ndarray  # per-text offsets into slots
    buckets: np.ndarray
    parcels: list[bytes]

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "BlockChunks":
        """Split the texts into chunks and hash-partition the distinct chunks into buckets."""
        chunks, text_bounds = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        data, bounds = to_ragged_bytes(encoded.dictionary)
        order, buckets, bucket_bounds = parcels.partition_by_hash(
            hash_spans(data, bounds[:-1], bounds[1:]), num_buckets
        )
        slots = np.empty(len(order), dtype=np.int32)
        slots[order] = np.arange(len(order))

        data, bounds = to_ragged_bytes(encoded.dictionary.take(order))
        payloads = parcels.pack(
            np.insert(data, bounds[1:], _TERMINATOR),
            bounds[bucket_bounds] + bucket_bounds,
        )
        return cls(slots[encoded.indices.to_numpy()], text_bounds, buckets, payloads)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and each text's bounds within it. Empty texts have no chunks."""
    chunks, counts = zip(*map(_split_batch, iter_text_batches(texts)))
    return pa.concat_arrays(chunks), lengths_to_bounds(np.concatenate(counts))


def _split_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, bounds = to_ragged_bytes(
        pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
    )
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    is_space = data == ord(" ")
    is_split = is_space.copy()
    is_split[1:] &= ~is_space[:-1]
    # The model prepends a marker to each text, so leading spaces belong to the first chunk.
    is_split[text_starts] = False
    splits = np.flatnonzero(is_split)
    splits_before = np.searchsorted(splits, text_starts)
    chunk_starts = np.insert(
        splits - np.arange(len(splits)), splits_before, text_starts - splits_before
    )
    content = data[~is_split]
    counts = np.diff(np.searchsorted(splits, bounds)) + (np.diff(bounds) > 0)
    return (
        to_binary_array(content, np.append(chunk_starts, len(content))).cast(
            pa.binary()
        ),
        counts,
    )


def decode_chunk_requests(
    requests: Sequence[bytes],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Deserialise one bucket's request payloads into dictionary-encoded chunks and per-payload bounds."""
    (data,), byte_bounds = parcels.unpack(requests, np.uint8)
    is_terminator = data == _TERMINATOR
    chunk_ends = np.flatnonzero(is_terminator)
    chunks = to_binary_array(
        data[~is_terminator], np.append(0, chunk_ends - np.arange(len(chunk_ends)))
    )
    return chunks.dictionary_encode(), np.searchsorted(chunk_ends, byte_bounds)


def encode_chunks(
    model: SentencePieceProcessor, chunks: pa.Array
) -> Iterator[list[int]]:
    """Yield the token ids of each chunk. The model restores the leading marker that stored chunks omit."""
    marker_ids = [model.piece_to_id(WORD_BOUNDARY_MARKER)]
    for batch in iter_text_batches(chunks, _SEGMENT_BATCH_BYTES):
        yield from (
            ids or marker_ids for ids in model.encode(batch.to_pylist(), num_threads=1)
        )
