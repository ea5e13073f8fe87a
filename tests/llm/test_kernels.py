"""Test the array kernels against naive reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rampwatch.llm.chunks import split_chunks
from rampwatch.llm.common import parcels
from rampwatch.llm.common.arrays import lengths_to_bounds, lower_bounds, sort_hashes
from rampwatch.llm.common.words import Words
from rampwatch.llm.common.workers import rebatch_by_bytes
from rampwatch.llm.suffix_array import SuffixArray

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
text_lists = st.lists(st.text("ab \n\x00é▁", max_size=40), min_size=1, max_size=6)


@hypothesis_settings
@given(text_lists)
def test_words_are_split_and_hashed_by_content(batch):
    words = Words.of(pa.array(batch))
    expected = [re.findall(rb"[^ \n]+", text.encode()) for text in batch]
    tokens = words.spellings().to_pylist()
    assert tokens == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(text_lists)
def test_split_chunks_groups_space_markers_with_next_word(batch):
    chunks, bounds = split_chunks(pa.array(batch))
    for text, start, end in zip(batch, bounds, bounds[1:]):
        expected = (
            re.findall(" ( *[^ ]*)", " " + text.replace("▁", " ")) if text else []
        )
        assert [chunk.decode() for chunk in chunks[start:end].to_pylist()] == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffixes_are_sorted(symbols):
    tokens = [*symbols, 1 << 20]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray.of(np.array(tokens, np.int32)).suffixes.tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=50))
def test_sort_hashes_is_stable_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert sort_hashes(hashes)[1].tolist() == np.argsort(hashes, kind="stable").tolist()


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=30))
def test_lower_bounds_match_searchsorted(values):
    sorted_values = np.sort(values)
    targets = np.arange(-1, 11)
    high = np.maximum(len(values) - np.arange(12), 1)
    result = lower_bounds(sorted_values.take, np.zeros(12, np.int64), high, targets)
    assert result.tolist() == [
        np.searchsorted(sorted_values[:end], target)
        for end, target in zip(high, targets)
    ]


@pytest.mark.parametrize("sizes", [[], [0], [3, 0, 5000, 1, 256, 255]])
def test_pack_unpack_round_trip(sizes):
    rng, count = np.random.default_rng(1), sum(sizes)
    columns = np.stack(
        [
            rng.integers(-(2**62), 2**62, count),
            np.zeros(count, np.int64),
            rng.integers(0, 300, count),
        ]
    )
    for original in (columns, columns[1:2]):
        unpacked, bounds = parcels.unpack(
            parcels.pack(original, lengths_to_bounds(np.array(sizes, int))),
            np.int64,
            len(original),
        )
        assert np.array_equal(unpacked, original) and np.diff(bounds).tolist() == sizes


def test_rebatch_merges_small_batches_and_splits_large_ones_at_row_boundaries():
    batches = [
        pa.record_batch({"text": ["x" * size] * count})
        for size, count in [(9, 1)] * 30 + [(9, 500), (5000, 1)]
    ]
    blocks = [block["text"].to_pylist() for block in rebatch_by_bytes(batches, 1000)]
    assert sum(blocks, []) == pa.concat_batches(batches)["text"].to_pylist()
    assert len(blocks) < 10 and all(
        sum(map(len, block[:-1])) <= 1000 for block in blocks
    )
