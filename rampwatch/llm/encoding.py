"""SentencePiece encoding and decoding. Encoding runs on a table of deduplicated chunks."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from sentencepiece import SentencePieceProcessor

from rampwatch.llm.chunks import BlockChunks, decode_chunk_requests, encode_chunks
from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import to_list_array, lengths_to_bounds, concat_ranges
from rampwatch.llm.common.blocks import BLOCK_BYTES, Blocks, BlockSummary
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.common.workers import even_slices, release_arrow_memory, ship_library

_CHUNKS_PER_BATCH = 1 << 17
_IDS_PER_BATCH = 1 << 18


def encode_texts(
    documents_df: DataFrame,
    model: SentencePieceProcessor,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to the output of ``model.encode(text)``.

    Each distinct chunk in the corpus is encoded once, in its hash bucket, and its ids are joined
    back to the positions where it occurs. The chunk table is never collected on a single node.
    ``model`` comes from :func:`rampwatch.llm.chunks.load_model`.

    No BOS or EOS ids are added. Null and empty texts produce no ids, and long texts are not truncated.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally. Empty input gives empty output.
    """
    fields_ddl = "bounds array<long>, slots array<binary>"
    scratch = Scratch(documents_df.sparkSession)
    blocks = Blocks.of(
        documents_df,
        col("doc_id"),
        _index_chunk_positions,
        fields_ddl,
        scratch,
        block_bytes,
    )
    encoded_chunks_df = blocks.ask(partial(_encode_bucket, model))
    return blocks.complete(
        encoded_chunks_df, _assemble_token_ids, blocks.per_document("ids array<int>")
    )


def decode_ids(encoded_df: DataFrame, model: SentencePieceProcessor) -> DataFrame:
    """Add a ``decoded`` column by applying ``model.decode`` to ``ids``. Null ``ids`` decode to an empty string.

    The round trip is lossless, except that the character ``▁`` is decoded as a space.
    """
    ship_library(encoded_df.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_arrow_memory()
        for id_lists in batches:
            for batch_slice in even_slices(
                id_lists.value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                yield pa.array(
                    [
                        model.decode(ids.values.to_numpy())
                        for ids in id_lists[batch_slice]
                    ],
                    pa.string(),
                )

    return encoded_df.withColumn(
        "decoded", decode(expr("coalesce(CAST(ids AS ARRAY<INT>), array())"))
    )


def _index_chunk_positions(texts: pa.Array, bucket_count: int) -> BlockSummary:
    chunks = BlockChunks.of(texts, bucket_count)
    slots = pa.array(parcels.pack(chunks.slots, [0, len(chunks.slots)]))
    return BlockSummary(
        {"bounds": chunks.bounds, "slots": slots}, chunks.buckets, chunks.parcels
    )


def _encode_bucket(model: SentencePieceProcessor, asked: list[bytes]) -> list[bytes]:
    """Encode each requested chunk as a zero-terminated sequence of token ids, each incremented by one."""
    chunks, request_bounds = decode_chunk_requests(asked)
    terminated_ids = 1 + np.fromiter(
        chain.from_iterable(
            [*ids, -1] for ids in encode_chunks(model, chunks.dictionary)
        ),
        np.int32,
    )
    responses = to_list_array(
        terminated_ids, np.append(0, np.flatnonzero(terminated_ids == 0) + 1)
    ).take(chunks.indices)
    return parcels.pack(
        responses.values.to_numpy(), responses.offsets.to_numpy()[request_bounds]
    )


def _assemble_token_ids(block: dict[str, pa.Array], answers: pa.Table) -> pa.Table:
    (terminated_ids,), _ = parcels.unpack(answers["parcel"].to_pylist(), np.int32)
    (slots,), _ = parcels.unpack(block["slots"].to_pylist(), np.int32)
    ends = np.flatnonzero(terminated_ids == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    starts = ends - lengths
    token_ids = terminated_ids - 1
    bounds = block["bounds"].to_numpy()

    def gather_ids(batch_slice: slice) -> pa.Array:
        batch_bounds = bounds[batch_slice.start : batch_slice.stop + 1]
        batch_slots = slots[batch_bounds[0] : batch_bounds[-1]]
        counts = lengths[batch_slots]
        return to_list_array(
            token_ids[concat_ranges(starts[batch_slots], counts)],
            lengths_to_bounds(counts)[batch_bounds - batch_bounds[0]],
        )

    ids = pa.chunked_array(
        [
            gather_ids(batch_slice)
            for batch_slice in even_slices(np.diff(bounds), _CHUNKS_PER_BATCH)
        ]
    )
    return pa.table({"doc_id": block["ids"], "ids": ids})
