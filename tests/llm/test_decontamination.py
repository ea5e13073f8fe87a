"""Test suffix array matching against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from rampwatch.llm.decontamination import (
    build_suffix_arrays,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_single_row, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    documents: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, 1) if item_tokens else 0):
            item_ids_by_ngram[tuple(item_tokens[start : start + window])].add(item_id)
    results = []
    for doc_id, text in set(documents):
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return results


def select_summary_columns(df):
    return df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 22, 1 << 22), (3000, 700)]
)
def test_matches_reference_on_edge_cases(spark, odd_frame, shard_bytes, block_bytes):
    items = [
        (1, generate_text(74, 6).upper()),
        (2, "one, two"),
        (2, " ".join(words(60_000, 99)[-15:])),
        (3, "ha " * 40),
        (4, None),
        (5, " ... "),
        (None, "wide gaps"),
        (10, " ".join(words(74, 6)[30:42])),
        (11, " ".join(words(83, 7)[:9] + ["other"] * 3)),
    ]
    benchmark = with_conflicting_columns(
        make_dataframe(spark, items + items[:1], ITEM_SCHEMA)
    )
    result = find_contamination(
        build_suffix_arrays(odd_frame, shard_bytes), benchmark, block_bytes=block_bytes
    )
    assert_same_rows(
        select_summary_columns(result),
        reference_contamination(make_edge_case_documents(), items, 10),
    )


def test_matches_reference_on_small_vocabulary(spark):
    rng = random.Random(3)
    documents, items = (
        [
            (
                row_id,
                " ".join(rng.choices("abc", [5, 2, 1], k=rng.randint(4, max_words))),
            )
            for row_id in range(count)
        ]
        for count, max_words in ((80, 60), (25, 20))
    )
    result = find_contamination(
        build_suffix_arrays(make_dataframe(spark, documents), 900),
        make_dataframe(spark, items, ITEM_SCHEMA),
        window=7,
    )
    assert_same_rows(
        select_summary_columns(result), reference_contamination(documents, items, 7)
    )


def test_reports_maximal_match_offsets_within_document_boundaries(spark, tmp_path):
    item_tokens = [f"q{i}" for i in range(30)]
    doc_tokens = [
        ["x", "y", *item_tokens[3:20], "z", *item_tokens[18:29]],
        item_tokens[:6],
        item_tokens[6:12],
    ]
    documents = make_dataframe(spark, enumerate(map(" ".join, doc_tokens))).coalesce(1)
    build_suffix_arrays(documents).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    benchmark = make_dataframe(
        spark,
        [(7, " ".join(item_tokens)), (8, "never y q3 seen"), (9, "absent")],
        ITEM_SCHEMA,
    )

    contaminated_row = collect_single_row(
        find_contamination(index, benchmark).filter("contaminated")
    )
    assert contaminated_row["matches"] == [
        {"start": 2, "length": 17, "item_id": 7},
        {"start": 20, "length": 11, "item_id": 7},
    ]
    assert_same_rows(
        find_longest_matches(index, benchmark), [(7, 17, 3, 0, 2), (8, 2, 1, 0, 1)]
    )


def test_drops_rows_by_text_not_doc_id(spark, odd_frame):
    leaked_texts = [generate_text(70, 100), generate_text(80, 101)]
    decontaminated = drop_contaminated(
        odd_frame, make_dataframe(spark, enumerate(leaked_texts), ITEM_SCHEMA)
    )
    assert decontaminated.schema == odd_frame.schema
    assert_same_rows(
        decontaminated.select("doc_id", "text"),
        [row for row in make_edge_case_documents() if row[1] not in leaked_texts],
    )


def test_handles_empty_inputs(spark, odd_frame, no_documents):
    assert drop_contaminated(
        odd_frame, make_dataframe(spark, [], ITEM_SCHEMA)
    ).count() == len(make_edge_case_documents())
    assert (
        collect_rows(
            drop_contaminated(
                no_documents, make_dataframe(spark, [(1, "a b")], ITEM_SCHEMA)
            )
        )
        == []
    )
    null_text_index = build_suffix_arrays(make_dataframe(spark, [(1, None)]))
    assert collect_rows(
        select_summary_columns(
            find_contamination(
                null_text_index, make_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
            )
        )
    ) == [(1, 0, 0, [], False)]
