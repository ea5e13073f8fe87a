"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame functions.

Rows are range-partitioned and sorted. The partition totals give each partition's starting offset, a running
sum within the partition gives each row's global byte offset, and the offsets are split at evenly spaced
boundaries. No step processes more than one partition's rows, or one row per partition or shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rampwatch.llm.common.workers import unique_temp_name
from rampwatch.operators.frames import (
    broadcast_if_small,
    with_columns,
    select_columns,
    aggregate_by,
)
from rampwatch.operators.ordering import (
    SEQUENCE_ID,
    PARTITION_ID,
    sort_into_partitions_with_ties,
)
from rampwatch.session import checkpoint

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_shards(documents: DataFrame, num_shards: int) -> DataFrame:
    """Build the shard manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    A document's size is its UTF-8 byte length plus one for a separator; null text is sized as empty.
    Shards are numbered from 0, and slots consecutively from 0 within each shard. Rows are ordered by
    text hash and then by id, which interleaves the sources and keeps duplicate texts adjacent.

    Shard boundaries shift to keep duplicates together, unless their total size exceeds that of the largest
    document. No shard therefore deviates from the mean by more than that document's size, regardless of the
    number of duplicates. Duplicate rows and null ids each get their own slot. Some shards are empty if
    there are too few documents.
    """
    assigned = _assign_shard_slots(
        documents,
        "struct(doc_id, crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32)",
        num_shards,
    )
    return assigned.select("load.doc_id", "size", "load.text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write full rows as Parquet to a new directory, partitioned by ``shard`` and with an added ``slot`` column.

    Rows are assigned as in :func:`assign_shards`. Reading a shard's files in name order yields rows in slot order.
    """
    temp_col = unique_temp_name()
    assigned = _assign_shard_slots(documents, "struct(*)", num_shards).select(
        struct("shard", "slot").alias(temp_col), "load.*"
    )
    output = assigned.withColumns(
        {"shard": assigned[temp_col]["shard"], "slot": assigned[temp_col]["slot"]}
    ).drop(temp_col)
    output.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_shard_slots(
    documents: DataFrame, payload_expr: str, num_shards: int
) -> DataFrame:
    """Return each document's size, shard and slot, with the SQL expression ``payload_expr`` as column ``load``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size_expr = "coalesce(octet_length(text), 0) + 1L"
    # Range partitioning samples its input first; checkpoint to avoid scanning the texts twice.
    sized = checkpoint(
        select_columns(
            documents,
            "doc_id",
            text_hash="xxhash64(text)",
            size=size_expr,
            load=payload_expr,
        )
    )
    with_offsets = _with_offsets(
        sort_into_partitions_with_ties(sized, ["text_hash", "doc_id"])
    )
    total_size, max_size = aggregate_by(
        sized, total="coalesce(sum(size), 1)", largest="coalesce(max(size), 1)"
    ).first()

    def shard_expr(start: str, length: str) -> str:
        """Build a SQL expression for the shard that contains the midpoint of a byte span."""
        return f"CAST((CAST(2 * {start} + {length} AS DECIMAL(20)) * {num_shards}) DIV {2 * total_size} AS INT)"

    groups = aggregate_by(
        with_offsets,
        ["text_hash"],
        start="min(start)",
        length="sum(size)",
        size="max(size)",
    )
    crosses_boundary = f"{shard_expr('start', 'size')} != {shard_expr('(start + length - size)', 'size')}"
    overrides = select_columns(
        groups.filter(f"{crosses_boundary} AND length <= {max_size}"),
        "text_hash",
        home=shard_expr("start", "length"),
    )
    joined = with_offsets.join(broadcast_if_small(overrides), "text_hash", "left")
    sharded = with_columns(
        joined, shard=f"coalesce(home, {shard_expr('start', 'size')})"
    )
    shard_starts = broadcast_if_small(
        aggregate_by(sharded, ["shard"], first_position="min(position)")
    )
    return select_columns(
        sharded.join(shard_starts, "shard"),
        "load",
        "size",
        "shard",
        slot="position - first_position",
    )


def _with_offsets(partitioned: DataFrame) -> DataFrame:
    """Add each row's global byte offset (``start``) and zero-based row index (``position``)."""
    partition_totals = aggregate_by(
        partitioned, [PARTITION_ID], bytes="sum(size)", rows="count(*)"
    )
    preceding_partitions = f"OVER (PARTITION BY {PARTITION_ID} >= 0 ORDER BY {PARTITION_ID} {_PRECEDING_ROWS_FRAME})"
    partition_offsets = select_columns(
        partition_totals,
        PARTITION_ID,
        bytes_before=f"coalesce(sum(bytes) {preceding_partitions}, 0)",
        rows_before=f"coalesce(sum(rows) {preceding_partitions}, 0)",
    )
    preceding_rows = f"OVER (PARTITION BY {PARTITION_ID} ORDER BY {SEQUENCE_ID} {_PRECEDING_ROWS_FRAME})"
    with_offsets = select_columns(
        partitioned.join(broadcast_if_small(partition_offsets), PARTITION_ID),
        "load",
        "text_hash",
        "size",
        start=f"bytes_before + coalesce(sum(size) {preceding_rows}, 0)",
        position=f"rows_before + count(*) {preceding_rows}",
    )
    return checkpoint(with_offsets)
