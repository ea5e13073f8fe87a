"""Tests that run the jobs on the shared tables and compare results with reference implementations and labels."""

import hashlib
import zlib

import pytest

from rampwatch.llm import queries
from rampwatch.llm.__main__ import main
from rampwatch.llm.chunks import load_model
from rampwatch.llm.jaccard_join import JoinSettings
from tests import brute_force
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_language_model import SCORE_COLUMNS, ReferenceLanguageModel
from tests.llm.test_quality import (
    COVERAGE_COLUMNS,
    METRIC_COLUMNS,
    reference_quality_metrics,
)
from tests.llm.test_sharding import assert_balanced
from tests.support import assert_same_rows, collect_rows, get_shared_tables_dir
from tests.tables import read_rows


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_shared_tables_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.fixture
def beside(spark, data_dir):
    """Return a function that joins a job result to a shared table on ``doc_id`` and converts it to pandas."""
    return lambda result_df, table_name: result_df.join(
        queries.read_table(spark, data_dir, table_name), "doc_id"
    ).toPandas()


def sha256_digest(parts) -> str:
    return hashlib.sha256(",".join(map(str, parts)).encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_shard_manifest_is_complete_and_balanced(spark, data_dir, documents):
    assignments = collect_rows(
        queries.shard_manifest(spark, data_dir)
        .where("law = 'bytes'")
        .drop("law", "grown_shard")
    )
    assert len(assignments) == len(documents)
    assert_balanced(assignments, 16)


def test_encoding_digests_and_token_counts(spark, data_dir, documents):
    model = load_model(spark)
    encoded = [(doc_id, text, model.encode(text)) for doc_id, text in documents]
    digests = [
        (doc_id, len(ids), sha256_digest(ids), sha256_digest([model.decode(ids)]))
        for doc_id, _, ids in encoded
    ]
    assert_same_rows(queries.encoding_digests(spark, data_dir), digests)
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), counts)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, documents
):
    reference = ReferenceLanguageModel(
        [text for doc_id, text in documents if assign_fold(doc_id, 7) != 2], 3
    )
    scored_df = queries.language_model_scores(spark, data_dir)
    assert_same_rows(
        scored_df.select(SCORE_COLUMNS),
        [(doc_id, *reference.score(text)) for doc_id, text in documents],
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert set(held_out_pdf["train_tokens"]) == {reference.words.total()}
    assert held_out_pdf["score"].sum() > held_out_pdf["base_score"].sum()


def test_benchmark_overlap(spark, data_dir, documents):
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    expected = [
        (
            doc_id,
            size,
            hits,
            len(matched_items),
            sha256_digest(sorted(map(str, matched_items))),
            is_contaminated,
        )
        for doc_id, size, hits, matched_items, is_contaminated in reference_contamination(
            documents, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir).drop("longest_match"), expected
    )


def test_near_duplicate_groups(spark, data_dir, documents):
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        reference_jaccard_join(documents, JoinSettings()),
    )


def test_held_out_toxicity_auc_and_accuracy(spark, data_dir, beside):
    scored_pdf = beside(
        queries.toxicity_scores(spark, data_dir).where("held_out"), "labels"
    )
    assert {assign_fold(doc_id, 3) for doc_id in scored_pdf["doc_id"]} == {1}
    assert brute_force.roc_auc(scored_pdf["toxic"], scored_pdf["score"]) >= 0.85
    assert (scored_pdf["predicted"] == scored_pdf["toxic"]).mean() >= 0.95


def test_held_out_language_accuracy(spark, data_dir, beside):
    predictions_pdf = beside(
        queries.language_predictions(spark, data_dir).where("held_out"), "documents"
    )
    is_correct = predictions_pdf["lang_pred"] == predictions_pdf["lang"]
    assert (
        is_correct.mean() >= 0.98
        and is_correct[predictions_pdf["accepted"]].mean() >= 0.99
    )


def test_quality_verdicts_match_labels(spark, data_dir, documents, beside):
    quality_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in documents
    ]
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS, *COVERAGE_COLUMNS), expected
    )
    eligible_pdf = beside(quality_df.where("n_words >= 50"), "labels")
    assert (eligible_pdf["kept"] == eligible_pdf["quality"]).mean() >= 0.99


def test_job_runs_from_command_line(spark, data_dir, documents, tmp_path):
    main(["quality_verdicts", data_dir, str(tmp_path)])
    assert queries.read_table(spark, str(tmp_path), "quality_verdicts").count() == len(
        documents
    )
