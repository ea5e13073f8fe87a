"""Batch serialisation of word-sized records for shuffling.

One Spark row per word takes many times the space of the text itself, so each task packs its records
for a hash bucket into a single binary payload (a *parcel*). Large payloads are compressed.
Small payloads, which are typical when there are many buckets, are stored uncompressed.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from rampwatch.llm.common.arrays import lengths_to_bounds, group_by, concat_ranges

_MIN_COMPRESSED_RECORDS = 256
# The payload header holds the number of compressed records; zero means the body is uncompressed.
_COUNT_BYTES = 4


def partition_by_hash(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group hashes by bucket, returning stable sort indices, non-empty bucket ids and bucket bounds."""
    return group_by(hashes % np.uint64(num_buckets))


def pack(columns: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
    """Serialise records into one payload per segment. ``columns`` is one integer column or a 2-D stack of them."""
    columns = np.ascontiguousarray(np.atleast_2d(columns))
    size = columns.itemsize
    widths = bytes(
        (int(max_val).bit_length() + 7) // 8
        for max_val in columns.view(f"u{size}").max(axis=1, initial=0)
    )
    # Bytes of equal significance tend to be similar, so compress each byte plane separately.
    planes = [
        column.view(np.uint8)[byte::size].copy()
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)

    def pack_segment(start: int, end: int) -> bytes:
        if end - start < _MIN_COMPRESSED_RECORDS:
            return bytes(_COUNT_BYTES) + columns[:, start:end].T.tobytes()
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [(end - start).to_bytes(_COUNT_BYTES), widths]
        for plane in planes:
            parts += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*parts, stream.flush()])

    return [pack_segment(start, end) for start, end in pairwise(map(int, bounds))]


def unpack(
    payloads: Sequence[bytes], dtype: type, column_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise payloads into a 2-D stack of columns and per-payload bounds."""
    size = np.dtype(dtype).itemsize
    counts = np.array(
        [int.from_bytes(payload[:_COUNT_BYTES]) for payload in payloads], dtype=np.int64
    )
    compressed = np.flatnonzero(counts)
    uncompressed = np.flatnonzero(counts == 0)
    raw_bodies = [payloads[index][_COUNT_BYTES:] for index in uncompressed]
    counts[uncompressed] = [
        len(raw_body) // (size * column_count) for raw_body in raw_bodies
    ]
    bounds = lengths_to_bounds(counts)

    columns = np.zeros((column_count, bounds[-1]), dtype=dtype)
    raw_records = np.frombuffer(b"".join(raw_bodies), dtype).reshape(-1, column_count)
    columns[:, concat_ranges(bounds[uncompressed], counts[uncompressed])] = (
        raw_records.T
    )
    decompressor = zstandard.ZstdDecompressor()
    for index in compressed:
        body = memoryview(payloads[index])[_COUNT_BYTES:]
        planes = iter(
            np.frombuffer(
                decompressor.decompress(body[column_count:]), np.uint8
            ).reshape(-1, counts[index])
        )
        for column, width in zip(
            columns[:, bounds[index] : bounds[index + 1]], body[:column_count]
        ):
            for byte in range(width):
                column.view(np.uint8)[byte::size] = next(planes)
    return columns, bounds
