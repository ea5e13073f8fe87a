"""Count tokens from pre-token frequencies, without materialising each document's token ids."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from rampwatch.llm.chunks import BlockChunks, decode_chunk_requests, encode_chunks
from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import bounds_to_segment_ids, reduce_segments
from rampwatch.llm.common.blocks import BLOCK_BYTES, Blocks, BlockSummary
from rampwatch.llm.common.scratch import Scratch


def count_tokens(
    documents: DataFrame, model: SentencePieceProcessor, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and ``n_tokens``, equal to ``len(model.encode(text))``.

    Each document is reduced to the frequencies of its pre-tokens, chunks whose boundaries no token crosses.
    Each distinct pre-token in the corpus is tokenised once, in its hash bucket, and a document's total
    is the sum of each pre-token's frequency times its token count. ``model`` comes from
    :func:`rampwatch.llm.chunks.load_model`.

    Null and empty texts count as 0, and long texts are not truncated. Strings such as ``<s>`` are treated as
    plain text. Duplicate rows and null ids are counted like any other row; empty input gives empty output.
    """
    fields = "sizes array<long>, bounds array<long>, frequencies array<binary>"
    scratch = Scratch(documents.sparkSession)
    blocks = Blocks.of(
        documents, col("doc_id"), _count_chunk_frequencies, fields, scratch, block_bytes
    )
    responses = blocks.ask(partial(_count_bucket_tokens, model))
    return blocks.complete(
        responses, _sum_token_counts, blocks.per_document("n_bytes long, n_tokens long")
    )


def _count_chunk_frequencies(texts: pa.Array, bucket_count: int) -> BlockSummary:
    chunks = BlockChunks.of(texts, bucket_count)
    pairs, frequencies = np.unique(
        bounds_to_segment_ids(chunks.bounds) << 32 | chunks.slots, return_counts=True
    )
    content = {
        "sizes": pc.binary_length(texts).cast(pa.int64()),
        "bounds": np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
        "frequencies": pa.array(
            parcels.pack(
                np.array([pairs & 0xFFFFFFFF, frequencies], np.int32), [0, len(pairs)]
            )
        ),
    }
    return BlockSummary(content, chunks.buckets, chunks.parcels)


def _count_bucket_tokens(
    model: SentencePieceProcessor, asked: list[bytes]
) -> list[bytes]:
    pre_tokens, parcel_bounds = decode_chunk_requests(asked)
    token_counts = np.fromiter(
        map(len, encode_chunks(model, pre_tokens.dictionary)), np.int64
    )
    return parcels.pack(token_counts[pre_tokens.indices.to_numpy()], parcel_bounds)


def _sum_token_counts(block: dict[str, pa.Array], answers: pa.Table) -> pa.Table:
    (token_counts,), _ = parcels.unpack(answers["parcel"].to_pylist(), np.int64)
    (slots, frequencies), _ = parcels.unpack(
        block["frequencies"].to_pylist(), np.int32, 2
    )
    totals = reduce_segments(
        np.add, token_counts[slots] * frequencies, block["bounds"].to_numpy()
    )
    return pa.table(
        {"doc_id": block["ids"], "n_bytes": block["sizes"], "n_tokens": totals}
    )
