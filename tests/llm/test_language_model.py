"""Tests comparing the memory-mapped n-gram model with a recursive reference implementation."""

import math
import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from rampwatch.llm.hash_arrays import HashArrays, MemoryMappedArrays
from rampwatch.llm.language_model import LanguageModel, score_texts
from tests.llm.corpora import make_dataframe, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_single_row, collect_rows

START, END = "start", "end"
SCORE_COLUMNS = "doc_id n_tokens n_known base_score score".split()


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[k] and n[k + 1]
            ]
            self.discounts[length] = (
                [0, *estimates]
                if len(estimates) == 3 and min(estimates) > 0
                else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                next_counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(map(math.log10, map(self.probability, self.ngrams(text)))),
        )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [generate_text(400, seed) for seed in range(20)], 3
    )
    for context in [
        (START, START),
        (b"ka", b"ri"),
        (b"unseen", b"ka"),
        reference.ngrams(generate_text(400, 1))[7][:2],
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "bucket_bytes"), [(3, 15_000), (2, 1 << 23), (5, 100_000), (1, 1 << 23)]
)
def test_scores_match_reference_model(spark, odd_frame, order, bucket_bytes):
    reference = ReferenceLanguageModel(
        [text for _, text in make_edge_case_documents()], order
    )
    model = LanguageModel.fit(odd_frame, order, bucket_bytes=bucket_bytes)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    unseen = [
        (1000, generate_text(500, 1000)),
        (1001, generate_text(30, 1, "bb") + " ha ha one"),
    ]
    scored_df = score_texts(
        odd_frame.unionByName(make_dataframe(spark, unseen), allowMissingColumns=True),
        model,
    )
    assert_same_rows(
        scored_df.select(SCORE_COLUMNS),
        [
            (doc_id, *reference.score(text))
            for doc_id, text in make_edge_case_documents() + unseen
        ],
    )


def test_copied_model_loads_from_hadoop_filesystem(spark, tmp_path):
    documents_df = make_dataframe(
        spark, [(1, "the cat sat"), (2, "The cat ran"), (3, "sat cat the")]
    )
    model = LanguageModel.fit(
        documents_df.filter("doc_id < 3"), folder=str(tmp_path / "first")
    )
    scored_rows = collect_rows(score_texts(documents_df, model).orderBy("doc_id"))
    assert (
        scored_rows[0][-1] == pytest.approx(scored_rows[1][-1])
        and scored_rows[2][-1] > 3 * scored_rows[0][-1]
    )

    shutil.copytree(tmp_path / "first", tmp_path / "second")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    loaded_model = LanguageModel.load(spark, "viewfs://models/all/second")
    assert_same_rows(score_texts(documents_df, loaded_model), scored_rows)
    with pytest.raises(ValueError, match="too large"):
        loaded_model.tables[0].within_reach(spark, max_bytes=10)


def test_handles_empty_model_and_empty_input(spark, no_documents):
    model = LanguageModel.fit(no_documents)
    scored_row = collect_single_row(
        score_texts(make_dataframe(spark, [(1, "two words")]), model)
    )
    assert [scored_row[name] for name in SCORE_COLUMNS] == [1, 3, 0, 0, 0]
    assert collect_rows(score_texts(no_documents, model)) == []


def test_write_retry_after_task_failure_produces_complete_file(tmp_path):
    table = HashArrays(f"file:{tmp_path}", buckets=1, files=1, width=1)
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    values = np.arange(1, 5001)[None]
    with pytest.raises(InterruptedError), table.writing(0) as add_bucket:
        add_bucket(hashes[:10], values[:, :10])
        raise InterruptedError
    assert not (tmp_path / "0.tails").exists()
    with table.writing(0) as add_bucket:
        add_bucket(hashes[::2], values[:, ::2])
    assert np.array_equal(
        MemoryMappedArrays(table).lookup(hashes), values * (values % 2)
    )
