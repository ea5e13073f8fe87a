"""Tests that shards contain every row, have contiguous slots and are balanced by size."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rampwatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_dataframe, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_rows


def assert_balanced(assignments: list[tuple], num_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot in assignments:
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    max_row_size = max(row[1] for row in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / num_shards) <= max_row_size
        for shard in range(num_shards)
    )


def test_assigns_all_edge_case_rows_with_size_and_checksum(odd_frame, many_slices):
    assignments = collect_rows(assign_shards(odd_frame, 16))
    expected = [
        (
            (doc_id, 1, 0)
            if text is None
            else (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    assert_balanced(assignments, 16)


def test_only_oversized_duplicate_groups_are_split_across_shards(spark, many_slices):
    texts = (
        [generate_text(5, seed // 3) for seed in range(600)]
        + ["the very same text"] * 400
        + [generate_text(40, 1)]
    )
    documents_df = make_dataframe(spark, enumerate(texts))
    assignments = collect_rows(assign_shards(documents_df, 16))
    assert_balanced(assignments, 16)
    shards_by_text = defaultdict(set)
    for doc_id, _, _, shard, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the very same text"
    ]
    assert_same_rows(assign_shards(documents_df.repartition(7), 16), assignments)


def test_written_shards_contain_complete_rows_in_slot_order(
    odd_frame, tmp_path, many_slices
):
    write_shards(odd_frame, str(tmp_path / "shards"), 3)
    written_rows = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            row
            for part_file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [(row["doc_id"], row["text"], row["size"]) for row in rows]
    assert_same_rows(
        written_rows, [(*row, "extra") for row in make_edge_case_documents()]
    )


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    assert assign_shards(no_documents, 4).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(no_documents, 0)
