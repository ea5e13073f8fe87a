"""Block-wise join of every word in a corpus against a lookup table computed over the whole corpus.

Documents are batched into *blocks* of bounded size. Each block requests each of its distinct keys once,
which limits skew: even the hottest key has at most one request per block. Requests are shuffled into
hash buckets, where each distinct key is computed once, and responses are shuffled back in
request order. The blocks themselves are stored in a bucketed table and are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from rampwatch.llm.common.arrays import to_list_array
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.common.workers import (
    MEGABYTE,
    rebatch_by_bytes,
    estimate_partition_count,
    sanitised_text,
    release_arrow_memory,
    ship_library,
)

BLOCK_BYTES = 16 * MEGABYTE


class BlockSummary(NamedTuple):
    """The data stored for a block's texts, plus one request payload per bucket."""

    content: Mapping[str, pa.Array | np.ndarray]
    buckets: np.ndarray
    parcels: list[bytes]


@dataclass(frozen=True)
class Blocks:
    """A table with one row per block: its ``block`` id, document ``ids``, content and requests (``questions``)."""

    table: DataFrame
    buckets: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        id_column: Column,
        summarise: Callable[[pa.Array, int], BlockSummary],
        content_fields: str,
        scratch: Scratch,
        block_bytes: int,
    ) -> "Blocks":
        """Batch documents into blocks and store the result of ``summarise(texts, num_buckets)`` for each.

        ``content_fields`` is a DDL string declaring one array column per entry in the summary's content.
        """
        ship_library(documents.sparkSession)
        num_buckets = estimate_partition_count(documents, block_bytes // 2)

        def summarise_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, batch in enumerate(rebatch_by_bytes(batches, block_bytes)):
                release_arrow_memory()
                summary = summarise(batch["text"], num_buckets)
                requests = pa.StructArray.from_arrays(
                    [pa.array(summary.buckets), pa.array(summary.parcels, pa.binary())],
                    ["bucket", "parcel"],
                )
                arrays = {"ids": batch["id"], "questions": requests, **summary.content}
                columns = {
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in arrays.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "block": [TaskContext.get().partitionId() << 32 | block_index],
                    }
                )

        texts = documents.select(id_column.alias("id"), sanitised_text())
        fields = f"questions array<struct<bucket: long, parcel: binary>>, {content_fields}, block long"
        schema = StructType(
            [
                StructField("ids", ArrayType(texts.schema["id"].dataType)),
                *StructType.fromDDL(fields),
            ]
        )
        return cls(
            scratch.store_bucketed(texts.mapInArrow(summarise_blocks, schema), "block"),
            num_buckets,
        )

    def per_document(self, fields: str) -> StructType:
        """Return a per-document result schema: the stored id as ``doc_id``, followed by ``fields``."""
        doc_id = StructField("doc_id", self.table.schema["ids"].dataType.elementType)
        return StructType([doc_id, *StructType.fromDDL(fields)])

    def ask(self, handler: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
        """Map each bucket's request payloads to one response each via ``handler``. Columns: block, bucket, parcel."""

        def process_bucket(bucket_table: pa.Table) -> pa.Table:
            payloads = pa.array(
                handler(bucket_table["parcel"].to_pylist()), pa.binary()
            )
            return pa.table(
                {
                    "block": bucket_table["block"],
                    "bucket": bucket_table["bucket"],
                    "parcel": payloads,
                }
            )

        requests = self.table.selectExpr("block", "inline(questions)")
        return requests.groupBy("bucket").applyInArrow(process_bucket, requests.schema)

    def complete(
        self,
        responses: DataFrame,
        merge: Callable[[dict[str, pa.Array], pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup by block and apply ``merge`` to each block's ids and content and its responses, sorted by bucket."""

        def merge_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            release_arrow_memory()
            content = {
                name: block[name][0].values
                for name in block.column_names
                if name != "block"
            }
            return merge(content, block_responses.sort_by("bucket"))

        grouped_blocks = self.table.drop("questions").groupBy("block")
        return grouped_blocks.cogroup(responses.groupBy("block")).applyInArrow(
            merge_block, schema
        )
