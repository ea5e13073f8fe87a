"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rampwatch.llm import jaccard_join
from rampwatch.llm.common.components import component_roots
from rampwatch.llm.common.skew import salted_join, with_group_aggregates
from rampwatch.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_class_pairs,
    assign_similarity_classes,
)
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def reference_jaccard_join(rows: list[tuple], settings: JoinSettings) -> list[tuple]:
    shingle_sets = [get_shingles(text, settings.shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= settings.threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            for i in (merged := components[left] | components[right]):
                components[i] = merged

    def get_min_id(indices) -> int | None:
        return min(
            (rows[i][0] for i in indices if rows[i][0] is not None), default=None
        )

    return [
        (
            row[0],
            len(shingles),
            get_min_id(component),
            degrees[i],
            get_min_id(j for j in component if shingle_sets[j] == shingles),
        )
        for i, (row, shingles, component) in enumerate(
            zip(rows, shingle_sets, components)
        )
    ]


def make_near_duplicates() -> list[tuple]:
    """Build clusters of edited, shifted and truncated copies of varying length, a third of them from one text."""
    rng, texts = random.Random(5), []
    for cluster_id, (size, num_copies) in enumerate(
        [(3, 3), (8, 8), (12, 10), (30, 30), (60, 90), (200, 30), (2000, 6)]
    ):
        for _ in range(num_copies):
            tokens = words(size, 500 + cluster_id)[
                rng.randint(0, size // 7) : size - rng.randint(0, size // 7)
            ]
            for _ in range(rng.randint(0, size // 30)):
                tokens[rng.randrange(len(tokens))] = rng.choice(["edit", "change"])
            texts.append(
                rng.choice([" ", "\n", "  "]).join(tokens).upper()
                if rng.random() < 0.2
                else " ".join(tokens)
            )
    chain_tokens = words(300, 600)
    common_prefix = " ".join(words(60, 601))
    texts += [" ".join(chain_tokens[start : start + 44]) for start in range(0, 200, 5)]
    texts += [
        f"{common_prefix} {' '.join(words(suffix_len, 700 + suffix_len))}"
        for suffix_len in range(1, 30)
    ]
    return list(zip(rng.sample(range(100, 9999), len(texts)), texts))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_bytes=30_000, cell_sets=1, boundary=18),
        JoinSettings(2, Fraction(1, 3), cell_sets=7, boundary=0),
    ],
    ids=["boundary by cost", "mostly subsets", "only lists"],
)
def test_similarity_classes_match_all_pairs_reference(spark, settings):
    rows = (
        make_edge_case_documents()
        + make_near_duplicates()
        + [(50, "a b"), (51, "a b c"), (52, "b c d")]
    )
    documents = with_conflicting_columns(make_dataframe(spark, rows))
    assert_same_rows(
        assign_similarity_classes(documents, settings),
        reference_jaccard_join(rows, settings),
    )


def test_similarity_threshold_is_inclusive(spark):
    letters = "a b c d e f g h i j".split()
    rows = [
        (1, " ".join(letters[:7])),
        (2, " ".join(letters[:8])),
        (3, " ".join(letters)),
        (4, "A B C D E F G H"),
    ]
    assert collect_rows(find_similar_class_pairs(make_dataframe(spark, rows))) == [
        (1, 2, 0.75)
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(80, 1))
    other_text = " ".join(words(80, 2))
    expected = [
        (3, text),
        (4, other_text),
        (5, None),
        (5, None),
        (6, ""),
        (None, "alone here"),
    ]
    documents = with_conflicting_columns(
        make_dataframe(
            spark, [*expected, (3, text), (4, text + " more"), (None, other_text)]
        )
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the number of cell pairs passed to each exact similarity check."""
    original_spanning_links = jaccard_join.spanning_links
    pair_counts = []

    def spy_spanning_links(cells, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_spanning_links(cells, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "spanning_links", spy_spanning_links)
    return pair_counts


def make_large_duplicate_cluster() -> list[tuple]:
    """Build a near-duplicate cluster that would produce about 280,000 cell pairs at four sets per cell."""
    return [(10_000 + i, f"{' '.join(words(50, 900))} copy{i}") for i in range(3000)]


def test_large_duplicate_cluster_avoids_pairwise_comparison(spark, tiles):
    rows = make_near_duplicates()
    settings = JoinSettings(cell_sets=4, crowd_cells=4)
    representative_ids = {row[2] for row in reference_jaccard_join(rows, settings)}
    deduplicated = drop_near_duplicates(
        make_dataframe(spark, rows + make_large_duplicate_cluster()), settings
    )
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (*representative_ids, 10_000)],
    )
    assert sum(tiles) < 3000


def test_counts_large_cluster_links_without_enumerating_pairs(spark, tiles):
    rows = make_near_duplicates()
    settings = JoinSettings(cell_sets=4, crowd_cells=4)
    expected = reference_jaccard_join(rows, settings) + [
        (doc_id, 47, 10_000, 2999, doc_id)
        for doc_id, _ in make_large_duplicate_cluster()
    ]
    assert_same_rows(
        assign_similarity_classes(
            make_dataframe(spark, rows + make_large_duplicate_cluster()), settings
        ),
        expected,
    )
    assert sum(tiles) < 3000


def test_handles_empty_input(no_documents):
    assert collect_rows(assign_similarity_classes(no_documents)) == []


def test_size_boundary_minimises_total_cost():
    small_set_costs = Counter({0: 1, 1: 10, 2: 100, 4: 5000})
    large_set_costs = Counter({0: 50, 1: 5, 2: 400, 4: 900})
    assert choose_size_boundary(small_set_costs, large_set_costs) == 3
    assert (
        choose_size_boundary(small_set_costs, Counter()) == 0
        and choose_size_boundary(Counter(), large_set_costs) == 5
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = make_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (500, 500), (201, 200), (200, 201)],
        "node long, other long",
    )
    assert_same_rows(
        component_roots(edges), [*((node, 0) for node in range(1, 100)), (201, 200)]
    )


def test_skewed_key_is_spread_across_partitions(spark, configure, many_slices):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(6000).selectExpr("id", "IF(id < 4000, 0, id) AS key")
    joined = salted_join(
        df, df.groupBy("key").agg(F.max("id").alias("last")), "key", "id", 100
    )
    for result in (
        joined,
        with_group_aggregates(df, ["key"], "id", last=("max", "id")),
    ):
        rows_with_partition = collect_rows(
            result.select("id", "last", spark_partition_id())
        )
        assert sorted(row[:2] for row in rows_with_partition) == [
            (row, max(row, 3999)) for row in range(6000)
        ]
        assert max(Counter(row[2] for row in rows_with_partition).values()) < 1500
