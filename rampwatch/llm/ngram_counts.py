"""Count a corpus's words and n-grams into sorted hash arrays, with the statistics for Kneser-Ney smoothing.

Words are counted and assigned ids first. The highest-order n-grams are then counted from the texts,
and each lower order is derived from the distinct n-grams of the order above. Every stage pre-aggregates
within its task and shuffles on the hash of the full n-gram, so frequent n-grams and frequent contexts
do not cause skew.

Records are stored as stacked columns: the token ids, followed by the values.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import (
    lengths_to_bounds,
    run_start_mask,
    mix,
    concat_ranges,
    sort_hashes,
)
from rampwatch.llm.common.words import Words, roll
from rampwatch.llm.common.workers import (
    rebatch_by_bytes,
    iter_text_batches,
    estimate_partition_count,
    sanitised_text,
    ship_library,
)
from rampwatch.llm.hash_arrays import HashArrays, MemoryMappedArrays, choose_file_count
from rampwatch.sources import files

# Token id 0 is reserved for unknown words. Vocabulary ids come after the start token.
START_TOKEN_ID = 1
# Value columns per n-gram: its count, then four statistics on the words that follow it as a context:
# their total count, the number with count 2, the number with count 3+, and the total of those 3+ counts.
# Highest-order n-grams store only the count.
VALUE_COLUMN_COUNT = 5

_END_HASH = 0
_PAYLOAD_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class Tokens:
    """A batch of texts encoded as token ids, each left-padded with start tokens."""

    numbers: np.ndarray
    places: np.ndarray  # positions of the non-padding tokens in ``numbers``
    frequencies: np.ndarray  # training frequency of each token
    bounds: np.ndarray  # token offsets delimiting each text

    @classmethod
    def of(
        cls, texts: pa.Array, vocabulary: MemoryMappedArrays, num_start_tokens: int
    ) -> "Tokens":
        """Tokenise the texts and look up each token in the vocabulary."""
        hashes, bounds = _hash_tokens(texts)
        frequencies, token_ids = vocabulary.lookup(hashes)
        positions = concat_ranges(
            bounds[:-1] + num_start_tokens * np.arange(1, len(bounds)), np.diff(bounds)
        )
        padded_ids = np.full(positions[-1] + 1, START_TOKEN_ID)
        padded_ids[positions] = token_ids
        return cls(padded_ids, positions, frequencies, bounds)


def count_ngrams(
    documents: DataFrame, order: int, folder: str, bucket_bytes: int
) -> list[HashArrays]:
    """Write the vocabulary and the n-gram tables of orders 1 to ``order`` under ``folder``, and return them."""
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(sanitised_text())
    buckets = estimate_partition_count(documents, bucket_bytes)

    def define_table(name: str, width: int, whole_hashes: bool = False) -> HashArrays:
        # Executors store fetched folders in one directory by basename, so the basename must be unique.
        path = files.child(
            files.qualify_path(spark, folder), f"{name}-{uuid.uuid4().hex}"
        )
        return HashArrays(
            path, buckets, choose_file_count(spark, buckets), width, whole_hashes
        )

    vocabulary = define_table("words", 2, whole_hashes=True)
    partial_counts = texts.mapInArrow(
        partial(_count_words, buckets, bucket_bytes), _PAYLOAD_SCHEMA
    )
    _shuffle_and_write(partial_counts, vocabulary, _write_vocabulary).count()

    ngram_tables = [
        define_table(f"{length}-grams", VALUE_COLUMN_COUNT if length < order else 1)
        for length in range(1, order + 1)
    ]
    partial_counts = texts.mapInArrow(
        partial(
            _count_highest_order_ngrams,
            vocabulary.within_reach(spark),
            order,
            bucket_bytes,
        ),
        _PAYLOAD_SCHEMA,
    )
    for length in range(order, 0, -1):
        partial_counts = _shuffle_and_write(
            partial_counts,
            ngram_tables[length - 1],
            partial(_write_ngram_level, length),
        )
    partial_counts.count()
    return [vocabulary, *ngram_tables]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), lengths_to_bounds(
        words.counts() + 1
    )


def _shuffle_and_write(
    partial_counts: DataFrame, table: HashArrays, handle: Callable
) -> DataFrame:
    """Shuffle payloads to one task per output file, and return the payloads that ``handle`` emits while writing.

    ``handle`` is called for every bucket, including empty ones, with the table, its writer, the bucket
    id and the bucket's payloads.
    """
    (empty_payload,) = parcels.pack(np.empty(0, np.int64), [0, 0])
    all_buckets = partial_counts.union(
        partial_counts.sparkSession.range(table.buckets).select(
            "id", lit(empty_payload)
        )
    )
    file_id = (col("bucket") % table.files).cast("int")
    partitioned = all_buckets.repartitionById(
        table.files, file_id
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(partial(_write_files, table, handle), _PAYLOAD_SCHEMA)


def _write_files(
    table: HashArrays, handle: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        (bucket.as_py(), payload)
        for batch in batches
        for bucket, payload in zip(*batch.columns)
    )
    for file_id, file_rows in groupby(rows, lambda row: row[0] % table.files):
        with table.writing(file_id) as add_bucket:
            for bucket, bucket_rows in groupby(file_rows, itemgetter(0)):
                yield from handle(
                    table,
                    add_bucket,
                    bucket,
                    [payload.as_py() for _, payload in bucket_rows],
                )


def _partition_records(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition records into per-bucket payloads, sorted by the first column for much better compression."""
    unused_bits = 64 - int(records[0].view(np.uint64).max(initial=1)).bit_length()
    _, sort_idx = sort_hashes(records[0].view(np.uint64) << unused_bits)
    order, bucket_ids, bounds = parcels.partition_by_hash(hashes[sort_idx], buckets)
    payloads = parcels.pack(records.take(sort_idx[order], axis=1), bounds)
    return pa.record_batch(
        {"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
    )


def _sum_by_hash(
    records: np.ndarray, hashes: np.ndarray, num_key_cols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate to one record per hash, sorted by hash, summing the columns after the first ``num_key_cols``."""
    sorted_hashes, order = sort_hashes(hashes)
    is_first = run_start_mask(sorted_hashes)
    merged = records.take(order[is_first], axis=1)
    duplicate_idx = np.flatnonzero(~is_first)
    target_idx = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    source_idx = order[duplicate_idx]
    for sums, values in zip(merged[num_key_cols:], records[num_key_cols:]):
        np.add.at(sums, target_idx, values[source_idx])
    return merged, sorted_hashes[is_first]


def _merge_ngrams(records: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _sum_by_hash(records, reduce(roll, map(mix, records[:length])), length)


def _count_words(
    buckets: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, 2 * block_bytes):
        token_hashes = np.concatenate(
            [_hash_tokens(texts)[0] for texts in iter_text_batches(block["text"])]
        )
        hashes, counts = np.unique(token_hashes, return_counts=True)
        yield _partition_records(
            np.stack([hashes.view(np.int64), counts]), hashes, buckets
        )


def _write_vocabulary(
    table: HashArrays, add_bucket: Callable, bucket: int, received: list[bytes]
) -> list[pa.RecordBatch]:
    """Write each word's count and token id. Frequent words get small ids, which compress well."""
    records, _ = parcels.unpack(received, np.int64, 2)
    (_, counts), hashes = _sum_by_hash(records, records[0].view(np.uint64), 1)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    add_bucket(
        hashes, np.stack([counts, START_TOKEN_ID + 1 + ranks * table.buckets + bucket])
    )
    return []


def _count_highest_order_ngrams(
    vocabulary: HashArrays,
    order: int,
    block_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary_arrays = MemoryMappedArrays(vocabulary)

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        tokens = Tokens.of(texts, vocabulary_arrays, order - 1)
        columns = [
            tokens.numbers[tokens.places - lag] for lag in reversed(range(order))
        ]
        return np.stack([*columns, np.ones_like(tokens.places)])

    def count_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _merge_ngrams(
            np.concatenate(list(map(extract_ngrams, iter_text_batches(texts))), axis=1),
            order,
        )

    return (
        _partition_records(*count_block(block["text"]), vocabulary.buckets)
        for block in rebatch_by_bytes(batches, block_bytes)
    )


def _write_ngram_level(
    length: int,
    table: HashArrays,
    add_bucket: Callable,
    _bucket: int,
    received: list[bytes],
) -> Iterator[pa.RecordBatch]:
    """Write the n-grams of one order and emit partial counts for the next lower order."""
    records, hashes = _merge_ngrams(
        parcels.unpack(received, np.int64, length + table.width)[0], length
    )
    add_bucket(hashes, records[length:])
    if length > 1:
        records = _derive_lower_order_counts(
            records[:length],
            records[length],
            is_longest=table.width < VALUE_COLUMN_COUNT,
        )
        records, hashes = _merge_ngrams(records, length - 1)
        yield _partition_records(records, hashes, table.buckets)


def _derive_lower_order_counts(
    token_ids: np.ndarray, counts: np.ndarray, is_longest: bool
) -> np.ndarray:
    """From distinct n-grams, build a continuation-count record per suffix and a statistics record per context.

    For the highest-order n-grams, a context's total equals its own occurrence count, which can be stored
    on the suffix records. This avoids a second record for the many n-grams that occur only once.
    """
    totals = counts * (token_ids[-2] == START_TOKEN_ID) if is_longest else counts
    suffix_idx = np.flatnonzero(counts)
    context_idx = np.flatnonzero((totals > 0) | (counts > 1))
    length = len(token_ids) - 1
    records = np.zeros(
        (length + VALUE_COLUMN_COUNT, len(suffix_idx) + len(context_idx)),
        dtype=np.int64,
    )
    suffixes = records[:, : len(suffix_idx)]
    contexts = records[:, len(suffix_idx) :]

    suffixes[:length], suffixes[length] = token_ids[1:].take(suffix_idx, axis=1), 1
    if is_longest:
        suffixes[length + 1] = counts[suffix_idx]
    ngram_counts = counts[context_idx]
    contexts[:length] = token_ids[:-1].take(context_idx, axis=1)
    contexts[length + 1 :] = (
        totals[context_idx],
        ngram_counts == 2,
        ngram_counts > 2,
        ngram_counts * (ngram_counts > 2),
    )
    return records
