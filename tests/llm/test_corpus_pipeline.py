"""Test that each pipeline stage removes exactly the documents injected for that stage."""

import pytest

import corpus_pipeline
from rampwatch.llm.chunks import load_model
from tests.llm.corpora import (
    make_dataframe,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOCUMENTS = [
    (seed, generate_text(900, seed, language), language)
    for seed, language in enumerate(["aa", "bb"] * 15)
]
CLEAN_DOCUMENTS += [
    (None, generate_text(200, 50), None),
    (51, generate_text(30_000, 51, "bb"), "bb"),
]
LEAKED_TEXT = " ".join(words(12, 77))
PLANTED_DOCS_BY_STAGE = {
    "quality_rules": [
        (100, None, "aa"),
        (101, "", None),
        (102, "buy now " * 100, "aa"),
    ],
    "language_id": [(200, " ".join(map(str, range(100))), "aa")],
    "jaccard_join": [
        CLEAN_DOCUMENTS[0],
        (300, CLEAN_DOCUMENTS[1][1], "bb"),
        (301, CLEAN_DOCUMENTS[2][1] + " kari", "aa"),
    ],
    "decontamination": [(400, f"{generate_text(100, 60)} {LEAKED_TEXT.upper()}", "aa")],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    documents = with_conflicting_columns(
        make_dataframe(
            spark, sum(PLANTED_DOCS_BY_STAGE.values(), CLEAN_DOCUMENTS), DOCUMENT_SCHEMA
        )
    )
    documents.write.parquet(str(folder / "documents.parquet"))
    benchmark = make_dataframe(
        spark, [(1, LEAKED_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_drops_only_targeted_documents(spark, data_dir, name, stage):
    documents = with_conflicting_columns(
        make_dataframe(
            spark, CLEAN_DOCUMENTS + PLANTED_DOCS_BY_STAGE[name], DOCUMENT_SCHEMA
        )
    )
    filtered = stage(spark, documents, data_dir)
    assert filtered.dtypes == documents.dtypes
    assert_same_rows(filtered.select("doc_id", "text", "lang"), CLEAN_DOCUMENTS)


def test_pipeline_encodes_only_clean_documents(spark, data_dir):
    model = load_model(spark)
    encoded = ((doc_id, model.encode(text)) for doc_id, text, _ in CLEAN_DOCUMENTS)
    expected = [
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded
    ]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected)


def test_encode_flags_texts_that_do_not_round_trip(spark, data_dir):
    documents = with_conflicting_columns(
        make_dataframe(spark, [(1, None), (2, ""), (2, ""), (None, "a▁b")])
    )
    encoded = corpus_pipeline.encode(spark, documents, data_dir).drop("ids")
    assert_same_rows(
        encoded, [(1, 0, False), (2, 0, True), (2, 0, True), (None, 2, False)]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, no_documents, stage):
    assert collect_rows(stage(spark, no_documents, data_dir)) == []
