"""Tests for repetition metrics against a reference implementation, and for quality rules on synthetic texts."""

import re
from collections import Counter

from rampwatch.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.llm.corpora import make_dataframe, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_column, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
COVERAGE_COLUMNS = "dup_line_coverage dup_5gram_coverage dup_10gram_coverage".split()


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    dup_line_chars = sum(
        (count - 1) * len("".join(WORD_PATTERN.findall(line)))
        for line, count in line_counts.items()
    )

    def get_ngrams(length: int) -> list[tuple]:
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    def compute_dup_coverage(length: int) -> float:
        seen, covered = set(), set()
        for start, ngram in enumerate(get_ngrams(length)):
            if ngram in seen:
                covered.update(range(start, start + length))
            seen.add(ngram)
        return sum(len(words[position]) for position in covered) / max(word_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(get_ngrams(3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    base_metrics = (
        len(words),
        word_chars,
        len(re.findall(r"[#*$%&|<>]", text)),
        line_counts.total() - len(line_counts),
        len(repeated_positions),
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        *base_metrics,
        failed,
        dup_line_chars / max(word_chars, 1),
        compute_dup_coverage(5),
        compute_dup_coverage(10),
    )


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number:03}" for number in range(start, start + count))


def test_metrics_match_reference(odd_frame):
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        assess_quality(odd_frame).select("doc_id", *METRIC_COLUMNS, *COVERAGE_COLUMNS),
        expected,
    )


def test_failed_rule_is_reported_and_thresholds_are_inclusive(spark):
    cases = [
        (make_numbered_words(0, 50), None),
        (make_numbered_words(0, 49), "too_short"),
        (
            f"{make_numbered_words(0, 26)} {make_numbered_words(100, 48)} {make_numbered_words(0, 26)}",
            "repeated_words",
        ),
        (make_numbered_words(100, 66) + "\nw000 w001" * 17, "duplicated_lines"),
        (
            make_numbered_words(100, 65) + f" {make_numbered_words(0, 5)}" * 7,
            "duplicated_5grams",
        ),
        (
            f"{make_numbered_words(0, 21)} {make_numbered_words(100, 58)} {make_numbered_words(0, 21)}",
            "duplicated_10grams",
        ),
        (
            f"{make_numbered_words(0, 20)} {make_numbered_words(100, 60)} {make_numbered_words(0, 20)}",
            None,
        ),
        (make_numbered_words(0, 60).replace(" ", "### "), "symbols"),
    ]
    quality_df = assess_quality(
        make_dataframe(spark, enumerate(text for text, _ in cases))
    )
    assert collect_column(quality_df, "failed_rule", "doc_id") == [
        rule for _, rule in cases
    ]
    assert collect_column(quality_df, "kept", "doc_id") == [
        rule is None for _, rule in cases
    ]


def test_duplicates_across_rows_do_not_count_as_repetition(spark):
    duplicates_df = make_dataframe(
        spark, [(doc_id, generate_text(200, 1)) for doc_id in range(30)]
    )
    assert drop_low_quality(duplicates_df).count() == 30
    assert drop_low_quality(duplicates_df, QualityRules(min_words=201)).count() == 0


def test_drop_low_quality_preserves_input_columns(odd_frame, no_documents):
    filtered_df = drop_low_quality(odd_frame)
    assert filtered_df.schema == odd_frame.schema and collect_rows(
        filtered_df.select("kept").distinct()
    ) == [("extra",)]
    assert collect_rows(assess_quality(no_documents)) == []
