"""Word-shingle sets, deduplicated and pruned for a similarity join.

Documents with identical sets form an equivalence *class*, which represents them downstream. Shingles are
counted across the corpus. Those unique to one class cannot appear in any intersection and are dropped, as
are classes with too few remaining shingles to reach the threshold. This typically prunes most of the data.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    run_start_mask,
    mix,
    concat_ranges,
    reduce_segments,
    run_bounds,
    sort_hashes,
)
from rampwatch.llm.common.blocks import Blocks, BlockSummary
from rampwatch.llm.common.identity import document_key
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.common.words import Words, roll
from rampwatch.operators.frames import union_by_name, select_columns, aggregate_by


@dataclass(frozen=True)
class ShingleSets:
    """Three materialised tables. Each class is identified by ``node``, the minimum key among its documents."""

    members: DataFrame  # one row per input row: block, place, document, n_shingles and the 128-bit set signature
    classes: DataFrame  # one row per distinct non-empty set: signature, node, copies
    linkable: DataFrame  # node, copies, size and the shingles shared with other classes, rarest first

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        width: int,
        threshold: Fraction,
        scratch: Scratch,
        block_bytes: int,
    ) -> "ShingleSets":
        """Build the documents' shingle sets, shuffling only a few bytes per shingle and no text."""
        with Scratch(documents.sparkSession) as temp_scratch:
            fields = "texts array<string>, sizes array<long>, signatures array<binary>"
            blocks = Blocks.of(
                documents,
                document_key(),
                partial(_summarise_block, width),
                fields,
                temp_scratch,
                block_bytes,
            )
            exploded = blocks.table.selectExpr(
                "block",
                "posexplode(arrays_zip(ids, sizes, signatures)) AS (place, row)",
            )
            members = scratch.store(
                select_columns(
                    exploded,
                    "block",
                    "place",
                    document="row.ids",
                    n_shingles="row.sizes",
                    signature="row.signatures",
                )
            )
            aggregations = {
                "node": "min(document)",
                "copies": "count(*)",
                "home": "min(struct(block, place))",
            }
            classes = scratch.store(
                aggregate_by(
                    members.filter("n_shingles > 0"), ["signature"], **aggregations
                )
            )

            responses = union_by_name(
                [
                    blocks.ask(_sum_shingle_counts),
                    classes.select("home.*", "node", "copies"),
                ]
            )
            schema = f"node {dict(classes.dtypes)['node']}, copies long, size long, shingles array<long>"
            select_linkable = partial(
                _select_linkable_classes, width, threshold, blocks.buckets
            )
            linkable = scratch.store(
                blocks.complete(responses, select_linkable, schema)
            )
        return cls(members, classes.drop("home"), linkable)


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash and then by index."""
    words = Words.of(pc.ascii_lower(texts))
    # Pad non-empty texts shorter than the shingle width so that each yields a single shingle.
    padding = np.maximum(width - words.counts(), 0) * (words.counts() > 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = words.counts() + padding
    window_counts = np.maximum(counts - width + 1, 0)
    starts = concat_ranges(lengths_to_bounds(counts)[:-1], window_counts)
    shingles, order = sort_hashes(
        reduce(roll, (hashes[offset:][starts] for offset in range(width)))
    )
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)[order]
    is_distinct = run_start_mask(shingles) | run_start_mask(doc_indices)
    return shingles[is_distinct], doc_indices[is_distinct]


def _summarise_block(width: int, texts: pa.Array, bucket_count: int) -> BlockSummary:
    shingles, doc_indices = _build_postings(texts, width)
    hash_sums = np.zeros((2, len(texts)), dtype=np.uint64)
    np.add.at(hash_sums[0], doc_indices, mix(shingles))
    np.add.at(hash_sums[1], doc_indices, mix(~shingles))
    signatures = to_binary_array(
        hash_sums.T.flatten().view(np.uint8), 16 * np.arange(len(texts) + 1)
    ).cast(pa.binary())
    content = {
        "texts": texts,
        "sizes": np.bincount(doc_indices, minlength=len(texts)),
        "signatures": signatures,
    }

    # 32 hash bits suffice within a bucket: a collision only inflates a shingle's frequency for all documents containing it.
    runs = run_bounds(shingles)
    order, buckets, bounds = parcels.partition_by_hash(
        shingles[runs[:-1]], bucket_count
    )
    shingle_counts = np.array(
        [shingles[runs[:-1]] >> 32, np.diff(runs)], dtype=np.uint32
    )
    return BlockSummary(
        content, buckets, parcels.pack(shingle_counts.take(order, axis=1), bounds)
    )


def _sum_shingle_counts(asked: list[bytes]) -> list[bytes]:
    """Sum the per-block shingle counts and return the corpus-wide totals to each requesting block."""
    (keys, counts), parcel_bounds = parcels.unpack(asked, np.uint32, 2)
    sorted_keys, order = sort_hashes(keys.astype(np.uint64) << 32)
    runs = run_bounds(sorted_keys)
    totals = np.empty(len(keys), dtype=np.int64)
    totals[order] = np.repeat(
        reduce_segments(np.add, counts[order].astype(np.int64), runs), np.diff(runs)
    )
    return parcels.pack(totals, parcel_bounds)


def _select_linkable_classes(
    width: int,
    threshold: Fraction,
    bucket_count: int,
    block: dict[str, pa.Array],
    told: pa.Table,
) -> pa.Table:
    """Return the classes assigned to this block that have enough shared shingles to reach the threshold."""
    shingles, doc_indices = _build_postings(block["texts"], width)
    runs = run_bounds(shingles)
    frequencies = np.empty(len(runs) - 1, dtype=np.int64)
    request_order, _, _ = parcels.partition_by_hash(shingles[runs[:-1]], bucket_count)
    frequencies[request_order] = parcels.unpack(
        told["parcel"].drop_null().to_pylist(), np.int64
    )[0][0]
    frequencies = np.repeat(frequencies, np.diff(runs))

    sizes = block["sizes"].to_numpy()
    classes = told.filter(pc.field("place").is_valid()).sort_by("place")
    copies = np.full(len(sizes), np.iinfo(np.int64).max)
    copies[classes["place"].to_numpy()] = classes["copies"].to_numpy()
    is_shared = frequencies > copies[doc_indices]
    shared_sizes = np.bincount(doc_indices[is_shared], minlength=len(sizes))
    is_linkable = (sizes > 0) & (
        shared_sizes * threshold.denominator >= sizes * threshold.numerator
    )

    shared_postings = np.flatnonzero(is_shared & is_linkable[doc_indices])
    linkable_docs = np.flatnonzero(is_linkable)
    rarest_first = shingles[
        shared_postings[
            np.lexsort((frequencies[shared_postings], doc_indices[shared_postings]))
        ]
    ].view(np.int64)
    shingle_lists = to_list_array(
        rarest_first, lengths_to_bounds(shared_sizes[linkable_docs])
    )
    nodes = classes["node"].filter(is_linkable[classes["place"].to_numpy()])
    return pa.table(
        {
            "node": nodes,
            "copies": copies[linkable_docs],
            "size": sizes[linkable_docs],
            "shingles": shingle_lists,
        }
    )
