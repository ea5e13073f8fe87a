"""Tests that ranks, running totals and quantiles computed across partitions match single-node results."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from rampwatch.operators import ordering
from rampwatch.operators.validation import compute_correlations
from tests import brute_force
from tests.support import assert_same_rows, collect_single_row, collect_rows
from tests.tables import create_df

pytestmark = pytest.mark.usefixtures("many_slices")

_random = Random(3)
ROWS = [
    (
        _random.choice(["hot", "hot", "hot", "cold", None]),
        _random.choice([None, 0.0, 0.0, _random.random()]),
    )
    for _ in range(600)
] + [("lone", 5.0)]
VALUES_BY_GROUP = {
    group: [value for g, value in ROWS if g == group and value is not None]
    for group, _ in ROWS
}


@pytest.fixture
def rows(spark):
    return create_df(spark, "team string, amount double", ROWS)


def test_row_numbers_are_sequential_within_each_group(rows):
    partitioned_df = ordering.sort_into_partitions_with_ties(
        rows, ordering.ascending_nulls_last("team", "amount")
    )
    expected = []
    for group, size in Counter(group for group, _ in ROWS).items():
        values = sorted(VALUES_BY_GROUP[group]) + [None] * (
            size - len(VALUES_BY_GROUP[group])
        )
        expected += [
            (group, value, position, size) for position, value in enumerate(values, 1)
        ]
    numbered_df = ordering.add_group_row_numbers(
        partitioned_df, "team", "position", "size"
    )
    assert_same_rows(numbered_df.select("team", "amount", "position", "size"), expected)


def test_duplicates_from_one_partition_are_spread_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=1).selectExpr("'same' AS team")
    partitioned_df = ordering.sort_into_partitions_with_ties(duplicates_df, ["team"])
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(ordering.PARTITION_ID).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


def test_running_totals_when_group_key_is_not_leading_sort_key(spark):
    df = spark.range(200).selectExpr("id", "nullif(id % 3, 0) AS team")
    totals_df = ordering.add_running_totals(
        ordering.sort_into_partitions(df, ["id"]), ["team"], ["id"]
    )
    expected = [
        (n, sum(range(n % 3, n + 1, 3)), sum(range(n % 3, 200, 3))) for n in range(200)
    ]
    assert_same_rows(totals_df.select("id", "id_through", "id_total"), expected)


def test_quantile_interpolation_matches_numpy(rows):
    probabilities = {f"q{step}": Fraction(step, 7) for step in range(8)}
    expected = [
        (group, *np.quantile(values, np.arange(8) / 7).tolist())
        for group, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(
        ordering.compute_exact_quantiles(rows, "amount", probabilities, ["team"]),
        expected,
    )


def test_quantile_of_all_null_column_is_null(rows):
    assert collect_single_row(
        ordering.compute_exact_quantiles(
            rows.where("amount IS NULL"), "amount", {"q": ordering.MEDIAN}
        )
    ) == {"q": None}


def test_tied_values_get_mean_rank(rows):
    expected = [
        (group, value, float(rank) / len(values))
        for group, values in VALUES_BY_GROUP.items()
        for value, rank in zip(values, brute_force.mean_ranks(values))
    ]
    expected += [(group, None, None) for group, value in ROWS if value is None]
    ranked_df = ordering.rank_descending_per_day(
        rows, "amount", "IF(amount IS NULL, NULL, coalesce(team, ''))", "share"
    )
    assert_same_rows(ranked_df, expected)


def test_heavily_skewed_value_is_ranked_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 10 = 0, id % 70 - 30, 0) AS amount", "id % 11 AS other"
    )
    ranked_df = ordering.rank_descending_per_day(
        skewed_df, "amount", "true", "share", "place", ["id"]
    )
    ranked_pdf = ranked_df.selectExpr("*", "spark_partition_id() AS part").toPandas()
    assert (
        ranked_pdf["place"].tolist() == list(range(1, 3001))
        and ranked_pdf["part"].value_counts().max() < 1200
    )
    assert (
        ranked_pdf["id"].tolist()
        == ranked_pdf.sort_values(["amount", "id"], ascending=[False, True])[
            "id"
        ].tolist()
    )
    assert ranked_pdf["share"].tolist() == pytest.approx(
        ranked_pdf["amount"].rank(pct=True).tolist()
    )
    expected_spearman = ranked_pdf["amount"].rank().corr(ranked_pdf["other"].rank())
    assert collect_single_row(compute_correlations(skewed_df, "amount", "other"))[
        "spearman"
    ] == pytest.approx(expected_spearman)


def test_features_are_ranked_by_signed_value_then_name(spark):
    features_df = create_df(
        spark,
        "feature string, delta double",
        [("a", None), ("d", -9.0), ("c", 1.0), ("b", 1.0)],
    )
    ranked_rows = collect_rows(ordering.rank_features(features_df, "delta"))
    assert ranked_rows == [("b", 1.0, 1), ("c", 1.0, 2), ("d", -9.0, 3), ("a", None, 4)]
