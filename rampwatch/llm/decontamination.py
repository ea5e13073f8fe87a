"""Detect benchmark contamination in training documents using suffix arrays.

The corpus is split into shards of bounded size, each with a word-level suffix array. Every suffix
of every benchmark item is binary-searched in every shard to find the longest exact matches and
their positions. The corpus text is never shuffled, and the index can be persisted and reused.

A benchmark is a DataFrame with ``item_id`` and ``text``. ASCII letters are lowercased on both sides, and
words are runs of ASCII letters, digits and non-ASCII characters. Positions are zero-based word offsets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rampwatch.llm.common.arrays import (
    to_list_array,
    run_start_mask,
    bounds_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from rampwatch.llm.common.identity import document_key, anti_join_documents
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.common.words import ALPHANUMERIC, Words
from rampwatch.llm.common.workers import (
    MEGABYTE,
    rebatch_by_bytes,
    estimate_partition_count,
    sanitised_text,
    ship_library,
)
from rampwatch.llm.suffix_array import SuffixArray
from rampwatch.operators.frames import union_by_name, with_columns, aggregate_by

WINDOW_WORDS = 10
SHARD_BYTES = 4 * MEGABYTE
BENCHMARK_BLOCK_BYTES = 4 * MEGABYTE

# Sums match lengths in order of start offset, counting overlapping words only once.
_MATCHED_WORD_COUNT_SQL = """aggregate(
    matches,
    named_struct('reach', 0L, 'words', 0L),
    (seen, hit) -> named_struct(
        'reach', greatest(seen.reach, hit.start + hit.length),
        'words', seen.words + greatest(hit.start + hit.length - greatest(seen.reach, hit.start), 0L)),
    seen -> seen.words)"""


def build_suffix_arrays(
    documents_df: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build the corpus index, with one row per shard of about ``shard_bytes``. Texts are never split."""
    ship_library(documents_df.sparkSession)

    def index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _Shard.of(batch).to_row()
            for batch in rebatch_by_bytes(batches, shard_bytes)
        )

    texts_df = documents_df.select(document_key().alias("document"), sanitised_text())
    fields_ddl = (
        "bounds array<long>, vocabulary array<binary>, tokens binary, suffixes binary"
    )
    return texts_df.mapInArrow(
        index_shards,
        f"documents array<{dict(texts_df.dtypes)['document']}>, {fields_ddl}",
    )


def find_contamination(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per indexed document describing its overlap with the benchmark.

    ``matches`` lists the ``start``, ``length`` and ``item_id`` of each maximal exact match that spans at
    least ``window`` words or an entire shorter item. ``n_hit`` is how many of the document's ``n_words``
    are covered by a match, ``item_ids`` lists the matched items, and ``contaminated`` is true if
    there is any match.

    Null and empty texts on either side have no words and never match. An item with a null id counts
    towards hits but is omitted from ``item_ids``. Rows are deduplicated on ``doc_id`` and text.
    """
    return _compute_contamination(
        index_df, benchmark_df, window, block_bytes
    ).selectExpr("document.doc_id", "* EXCEPT (document)")


def find_longest_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the longest corpus match for each ``item_id``: ``length``, ``item_start``, ``doc_id``, ``start``.

    Ties are broken by the earliest offset in the item, and a single corpus occurrence is reported.
    Items that share no word with the corpus are omitted.
    """
    schema_template = (
        "item_id {item}, length long, item_start long, document {document}, start long"
    )
    matches_df = _search(
        index_df,
        benchmark_df,
        block_bytes,
        _find_longest_shard_matches,
        schema_template,
    )
    longest_df = aggregate_by(
        matches_df,
        ["item_id"],
        best="min(struct(-length, length, item_start, document, start))",
    )
    return longest_df.select(
        "item_id",
        "best.length",
        "best.item_start",
        "best.document.doc_id",
        "best.start",
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`. Each row is evaluated on its own text."""
    contamination_df = _compute_contamination(
        build_suffix_arrays(documents_df), benchmark_df, window, BENCHMARK_BLOCK_BYTES
    )
    return anti_join_documents(
        documents_df, contamination_df.filter("contaminated").select("document")
    )


def _compute_contamination(
    index_df: DataFrame, benchmark_df: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    schema_template = "document {document}, n_words long, matches array<struct<start: long, length: long, item_id: {item}>>"
    matches_df = _search(
        index_df,
        benchmark_df,
        block_bytes,
        partial(_find_shard_matches, window=window),
        schema_template,
    )
    merged_matches_expr = "sort_array(array_distinct(flatten(collect_set(matches))))"
    return with_columns(
        aggregate_by(matches_df, ["document", "n_words"], matches=merged_matches_expr),
        n_hit=_MATCHED_WORD_COUNT_SQL,
        item_ids="sort_array(array_compact(array_distinct(matches.item_id)))",
        contaminated="size(matches) > 0",
    )


@dataclass(frozen=True)
class _Shard:
    """A batch of documents and their word-level suffix array."""

    documents: pa.Array
    bounds: np.ndarray  # token offsets of each document, including its separator
    vocabulary: pa.Array
    array: SuffixArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Shard":
        word_ids, word_bounds, vocabulary = _dictionary_encode_words(batch["text"])
        tokens = np.insert(
            word_ids, word_bounds[1:], len(vocabulary) + np.arange(len(batch))
        )
        return cls(
            batch["document"],
            word_bounds + np.arange(len(word_bounds)),
            vocabulary,
            SuffixArray.of(tokens),
        )

    def to_row(self) -> pa.RecordBatch:
        list_fields = {
            "documents": self.documents,
            "bounds": self.bounds,
            "vocabulary": self.vocabulary,
        }
        columns = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in list_fields.items()
        }
        return pa.record_batch(
            columns
            | {name: [values.tobytes()] for name, values in vars(self.array).items()}
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_idx: int) -> "_Shard":
        documents, bounds, vocabulary = (
            batch[name][row_idx].values
            for name in ("documents", "bounds", "vocabulary")
        )
        arrays = (
            np.frombuffer(batch[name][row_idx].as_buffer(), np.int32)
            for name in ("tokens", "suffixes")
        )
        return cls(documents, bounds.to_numpy(), vocabulary, SuffixArray(*arrays))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to a document index and an offset within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return doc_indices, positions - self.bounds[doc_indices]


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items encoded as one sequence of word ids, with a -1 separator after each item."""

    ids: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        word_ids, word_bounds, vocabulary = _dictionary_encode_words(
            table["text"].combine_chunks()
        )
        tokens = np.insert(word_ids, word_bounds[1:], -1)
        bounds = word_bounds + np.arange(len(word_bounds))
        return cls(table["item_id"].combine_chunks(), tokens, bounds, vocabulary)

    def in_terms_of(self, shard: _Shard) -> np.ndarray:
        """Remap word ids to the shard's vocabulary, using -1 for out-of-vocabulary words."""
        vocab_indices = pc.index_in(shard.vocabulary, self.vocabulary)
        id_map = np.full(len(self.vocabulary) + 1, -1)
        id_map[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        return id_map[self.numbers]


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        words.bounds,
        encoded.dictionary.cast(pa.binary()),
    )


def _search(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    block_bytes: int,
    match_fn: Callable[[_Shard, _Items], dict],
    schema_template: str,
) -> DataFrame:
    """Apply ``match_fn`` to every (shard, benchmark block) pair. Scans the benchmark to size the blocks."""
    spark = index_df.sparkSession
    ship_library(spark)
    items_df = benchmark_df.select("item_id", sanitised_text()).distinct()
    num_blocks = estimate_partition_count(items_df, block_bytes)
    if num_blocks > 1:
        index_df = Scratch(spark).store(index_df)
    document_type = index_df.schema["documents"].dataType.elementType.simpleString()
    schema = schema_template.format(
        document=document_type, item=dict(items_df.dtypes)["item_id"]
    )

    def search_shards(
        broadcast_block: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_items = _Items.of(broadcast_block.value)
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.record_batch(
                    match_fn(_Shard.from_row(batch, row_idx), block_items)
                )

    def search_block(block_id: int) -> DataFrame:
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        return index_df.mapInArrow(
            partial(search_shards, spark.sparkContext.broadcast(block)), schema
        )

    return union_by_name(map(search_block, range(num_blocks)))


def _find_shard_matches(shard: _Shard, items: _Items, window: int) -> dict:
    token_to_item = bounds_to_segment_ids(items.bounds)
    min_lengths = np.minimum(np.diff(items.bounds) - 1, window)
    # Rows of (item, length, low, high): a range of suffixes whose match with the item ends after that length.
    range_batches = [np.empty((0, 4), dtype=np.int64)]
    for step in shard.array.search(items.in_terms_of(shard)):
        item_indices = token_to_item[step.queries]
        for low, high in ((step.low, step.next_low), (step.next_high, step.high)):
            if (
                end_mask := (low < high) & (min_lengths[item_indices] <= step.length)
            ).any():
                rows = np.column_stack(
                    [
                        item_indices[end_mask],
                        np.full(end_mask.sum(), step.length),
                        low[end_mask],
                        high[end_mask],
                    ]
                )
                range_batches.append(np.unique(rows, axis=0))
    match_ranges = np.unique(np.concatenate(range_batches), axis=0)

    length_buffer = np.zeros(len(shard.array.suffixes), dtype=np.int64)
    item_matches = (
        _find_maximal_matches(shard, match_ranges[start:end], length_buffer)
        for start, end in pairwise(run_bounds(match_ranges[:, 0]))
    )
    positions, match_lengths, item_indices = np.unique(
        np.concatenate([np.empty((0, 3), dtype=np.int64), *item_matches]), axis=0
    ).T
    doc_indices, starts = shard.locate(positions)
    matches = pa.StructArray.from_arrays(
        [starts, match_lengths, items.ids.take(item_indices)],
        ["start", "length", "item_id"],
    )
    return {
        "document": shard.documents,
        "n_words": np.diff(shard.bounds) - 1,
        "matches": to_list_array(
            matches, np.searchsorted(doc_indices, np.arange(len(shard.bounds)))
        ),
    }


def _find_maximal_matches(
    shard: _Shard, match_ranges: np.ndarray, length_buffer: np.ndarray
) -> np.ndarray:
    """Return (position, length, item) rows for one item's matches, excluding any contained in another.

    Ranges overwrite ``length_buffer`` in place, shortest match first, so repetitive text needs no extra memory.
    """
    for _, length, low, high in match_ranges.tolist():
        length_buffer[low:high] = length
    low, high = match_ranges[np.argsort(match_ranges[:, 2]), 2:].T
    high = np.maximum.accumulate(high)
    low = np.maximum(low, np.append(0, high[:-1]))
    suffix_indices = concat_ranges(low, high - low)
    suffix_indices = suffix_indices[np.argsort(shard.array.suffixes[suffix_indices])]
    positions = shard.array.suffixes[suffix_indices]
    match_lengths = length_buffer[suffix_indices]
    is_maximal = run_start_mask(np.maximum.accumulate(positions + match_lengths))
    return np.column_stack(
        [positions, match_lengths, np.full(len(match_lengths), match_ranges[0, 0])]
    )[is_maximal]


def _find_longest_shard_matches(shard: _Shard, items: _Items) -> dict:
    token_to_item = bounds_to_segment_ids(items.bounds)
    lengths, query_starts, suffix_indices = np.zeros(
        (3, len(items.ids)), dtype=np.int64
    )
    for step in shard.array.search(items.in_terms_of(shard)):
        is_first = run_start_mask(token_to_item[step.queries])
        item_indices = token_to_item[step.queries[is_first]]
        (
            lengths[item_indices],
            query_starts[item_indices],
            suffix_indices[item_indices],
        ) = (step.length, step.queries[is_first], step.low[is_first])
    matched_items = np.flatnonzero(lengths)
    doc_indices, starts = shard.locate(
        shard.array.suffixes[suffix_indices[matched_items]]
    )
    return {
        "item_id": items.ids.take(matched_items),
        "length": lengths[matched_items],
        "item_start": query_starts[matched_items] - items.bounds[matched_items],
        "document": shard.documents.take(doc_indices),
        "start": starts,
    }
