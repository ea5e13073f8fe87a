"""Sorted hash arrays: read-only lookup tables from 64-bit hashes to integer rows, memory-mapped by workers.

Hashes are partitioned into buckets small enough for one task to sort, and buckets are grouped into files.
A hash's leading bits select a cell of about a dozen entries, so only the following bits are stored and a
lookup touches one or two pages. Most entries share the same small counts, so value rows are dictionary-encoded.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from rampwatch.llm.common.arrays import (
    lengths_to_bounds,
    group_by,
    hash_rows,
    lower_bounds,
)
from rampwatch.sources import files

MAX_FETCHED_BYTES = 64 << 30

_BUCKETS_PER_FILE = 128
_ENTRIES_PER_CELL = 16
# Small enough for a batch's cells to stay in the CPU cache between binary search steps.
_SEARCH_BATCH_SIZE = 8192
_LOCAL_FILE_SCHEME = "file:"


def choose_file_count(spark: SparkSession, num_buckets: int) -> int:
    """Choose a file count that lets every core write in parallel but stays low, since a lookup visits each file."""
    return min(
        num_buckets,
        max(
            2 * spark.sparkContext.defaultParallelism,
            math.ceil(num_buckets / _BUCKETS_PER_FILE),
        ),
    )


@dataclass(frozen=True)
class HashArrays:
    """The location and partition layout of a table. Bucket ``b`` is stored in file ``b % files``.

    Unless ``whole_hashes`` is set, an entry stores a 32-bit fingerprint within its bucket and cell.
    The false positive rate for missing hashes is then about three per billion, regardless of table size.
    """

    folder: str
    buckets: int
    files: int
    width: int
    whole_hashes: bool = False

    def part_types(self) -> dict[str, type]:
        """Return the name and dtype of each array that makes up a file."""
        tail_dtype, code_dtype = (
            (np.uint64, np.uint32) if self.whole_hashes else (np.uint32, np.uint16)
        )
        return {
            "index": np.int64,
            "cells": np.uint32,
            "tails": tail_dtype,
            "codes": code_dtype,
            "rows": np.int64,
        }

    @contextmanager
    def writing(
        self, file_id: int
    ) -> Iterator[Callable[[np.ndarray, np.ndarray], None]]:
        """Yield a writer to call for each of a file's buckets in order, with its sorted hashes and value columns.

        Parts are written to temporary paths and renamed when complete. A retried task writes identical bytes.
        """
        fs, directory = _resolve_filesystem(self.folder)
        fs.create_dir(directory)
        paths = {part: f"{directory}/{file_id}.{part}" for part in self.part_types()}
        temp_suffix = uuid.uuid4().hex
        lengths = dict.fromkeys(paths, 0)
        with ExitStack() as stack:
            streams = {
                part: stack.enter_context(
                    fs.open_output_stream(paths[part] + temp_suffix)
                )
                for part in paths
            }

            def write_bucket(hashes: np.ndarray, values: np.ndarray) -> None:
                prefix_bits = max((len(hashes) // _ENTRIES_PER_CELL).bit_length(), 1)
                codes, rows = _dictionary_encode_rows(values)
                if len(rows) > np.iinfo(self.part_types()["codes"]).max:
                    raise OverflowError(
                        "A bucket has too many different values; use smaller buckets."
                    )
                arrays = {
                    "index": np.array(
                        [
                            prefix_bits,
                            lengths["cells"],
                            lengths["tails"],
                            lengths["rows"] // (self.width + 1),
                        ]
                    ),
                    "cells": lengths_to_bounds(
                        np.bincount(
                            (hashes >> 64 - prefix_bits).view(np.int64),
                            minlength=1 << prefix_bits,
                        )
                    ),
                    "tails": self.tails(hashes, prefix_bits),
                    "codes": codes,
                    "rows": rows,
                }
                for part, dtype in self.part_types().items():
                    streams[part].write(arrays[part].astype(dtype).tobytes())
                    lengths[part] += arrays[part].size

            yield write_bucket
            # Add padding: an empty file cannot be memory-mapped, and a search may read one entry past the end.
            for part in ("tails", "codes", "rows"):
                streams[part].write(bytes(8 * (self.width + 1)))
        for path in paths.values():
            fs.move(path + temp_suffix, path)

    def tails(self, hashes: np.ndarray, prefix_bits: np.ndarray | int) -> np.ndarray:
        """Return the stored part of each hash: the 32 bits after the cell prefix, or all 64 with ``whole_hashes``."""
        return (
            hashes
            if self.whole_hashes
            else (hashes >> 32 - prefix_bits).astype(np.uint32)
        )

    def within_reach(
        self, spark: SparkSession, max_bytes: int = MAX_FETCHED_BYTES
    ) -> "HashArrays":
        """Return a reference to this table that workers can memory-map.

        A table on a mounted file system is mapped in place, regardless of size. Otherwise Spark copies
        it to each executor, unless it exceeds ``max_bytes``, which raises ``ValueError``.
        """
        if self.folder.startswith(_LOCAL_FILE_SCHEME):
            return self
        if files.get_total_bytes(spark, self.folder) > max_bytes:
            raise ValueError(
                f"{self.folder} is too large to copy to every executor; keep it on a mounted file system."
            )
        spark.sparkContext.addFile(self.folder, recursive=True)
        return replace(self, folder=self.folder.rpartition("/")[2])


class MemoryMappedArrays:
    """Worker-side table reader. Files are memory-mapped lazily, and only accessed pages are read."""

    def __init__(self, table: HashArrays):
        self.table = table
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value columns for ``hashes``, with zeros for hashes missing from the table."""
        encoded = pa.array(hashes).dictionary_encode()
        return (
            self.lookup_each(encoded.dictionary.to_numpy())
            .T.take(encoded.indices.to_numpy(), axis=0)
            .T
        )

    def lookup_each(self, hashes: np.ndarray) -> np.ndarray:
        """Look up hashes without deduplicating them first. Faster than :meth:`lookup` when duplicates are rare."""
        bucket_indices, file_ids = np.divmod(
            (hashes % np.uint64(self.table.buckets)).view(np.int64), self.table.files
        )
        order, unique_file_ids, bounds = group_by(file_ids)
        results = np.zeros((len(hashes), self.table.width + 1), dtype=np.int64)
        for file_id, start, end in zip(unique_file_ids.tolist(), bounds, bounds[1:]):
            for batch_start in range(start, end, _SEARCH_BATCH_SIZE):
                batch_indices = order[
                    batch_start : min(batch_start + _SEARCH_BATCH_SIZE, end)
                ]
                hits, rows = self._search(
                    self._file(file_id),
                    bucket_indices[batch_indices],
                    hashes[batch_indices],
                )
                results[batch_indices[hits]] = rows
        return results.T[:-1]

    def value_counts(self, file_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first column of a file's value rows and the number of entries that reference each row."""
        rows = self._file(file_id)["rows"]
        return rows[:, 0], rows[:, -1]

    def _search(
        self,
        parts: dict[str, np.ndarray],
        bucket_indices: np.ndarray,
        hashes: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        prefix_bits, cell_offsets, entry_offsets, row_offsets = parts["index"].T.take(
            bucket_indices, axis=1
        )
        cells = cell_offsets + (hashes >> 64 - prefix_bits.view(np.uint64)).view(
            np.int64
        )
        low = entry_offsets + parts["cells"][cells]
        high = entry_offsets + parts["cells"][cells + 1]
        tails = self.table.tails(hashes, prefix_bits.view(np.uint64))
        entries = lower_bounds(parts["tails"].take, low, high, tails)
        hits = np.flatnonzero((entries < high) & (parts["tails"][entries] == tails))
        return hits, parts["rows"].take(
            row_offsets[hits] + parts["codes"][entries[hits]], axis=0
        )

    def _file(self, file_id: int) -> dict[str, np.ndarray]:
        if file_id not in self._mapped:
            directory = self.table.folder
            local_dir = (
                directory.removeprefix(_LOCAL_FILE_SCHEME)
                if directory.startswith(_LOCAL_FILE_SCHEME)
                else SparkFiles.get(directory)
            )
            parts = {
                part: np.asarray(np.memmap(f"{local_dir}/{file_id}.{part}", dtype, "r"))
                for part, dtype in self.table.part_types().items()
            }
            reshaped = {
                "index": parts["index"].reshape(-1, 4),
                "rows": parts["rows"].reshape(-1, self.table.width + 1),
            }
            self._mapped[file_id] = parts | reshaped
        return self._mapped[file_id]


def _dictionary_encode_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's dictionary code and the distinct value rows, with a frequency column appended."""
    codes = pa.array(hash_rows(values)).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(codes)
    representative_indices = np.empty(len(frequencies), dtype=np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return codes, np.column_stack([*values[:, representative_indices], frequencies])


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith(_LOCAL_FILE_SCHEME):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix(_LOCAL_FILE_SCHEME)
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
