"""Tests that feature rows are ranked without shuffling derived columns."""

from collections import Counter
from dataclasses import replace

import pytest

from rampwatch.operators.features import (
    add_index_percentile,
    build_model_features_and_rollups,
)
from rampwatch.operators.frames import with_columns
from rampwatch.operators.scoring import rank_within_days
from rampwatch.plans.analysis import Analysis
from rampwatch.plans.features import MASTER_TABLE, extend_request_types
from rampwatch.schema import BLENDED, INDEX
from rampwatch.sources.feeds import read_feeds
from rampwatch.sources.outputs import OutputFolder
from tests.support import collect_rows

DERIVED_COLUMNS = {
    "load_factor",
    "share_short_lead_pnr",
    "transfer_ratio",
    "departure_hour_sin",
    "flight_identifier",
}


@pytest.fixture(scope="module")
def untrained(spark, odd_dir) -> Analysis:
    """Duplicate each flight with a different seat count and use a constant score, so only row content breaks ties."""
    feeds = read_feeds(spark, odd_dir)
    duplicated_df = feeds.flights.union(with_columns(feeds.flights, total_seats="77"))
    analysis = Analysis.of(
        replace(feeds, flights=duplicated_df),
        OutputFolder.at(spark, None),
        request_types=["pet"],
    )
    analysis.scored = with_columns(analysis.features, **{BLENDED: "0.5D"})
    return analysis


@pytest.mark.parametrize(
    ("step", "source", "rank"),
    [
        ("master", "features", add_index_percentile),
        ("ranked", "scored", rank_within_days),
    ],
)
def test_derived_columns_are_excluded_from_shuffle_and_recomputed(
    untrained, monkeypatch, step, source, rank
):
    expected_df = rank(getattr(untrained, source))
    original_repartition = type(expected_df).repartitionByRange
    shuffled_columns = set()

    def repartition_spy(df, *args):
        shuffled_columns.update(df.columns)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(expected_df), "repartitionByRange", repartition_spy)
    result_df = getattr(untrained, step)
    assert "total_pax" in shuffled_columns and not shuffled_columns & DERIVED_COLUMNS
    assert result_df.dtypes == expected_df.dtypes and DERIVED_COLUMNS <= set(
        result_df.columns
    )
    assert Counter(map(repr, collect_rows(result_df))) == Counter(
        map(repr, collect_rows(expected_df))
    )


def test_extend_request_types_ranks_without_derived_columns_and_writes_full_schema(
    spark, odd_dir, outputs, moved_columns
):
    request_types = ["Electric  Wheelchair", "dog (max. 8 kg)", ""]
    extend_request_types(spark, odd_dir, outputs.root, request_types)
    (shuffled_columns,) = (columns for columns in moved_columns if INDEX in columns)
    assert (
        "ssr_electric__wheelchair" in shuffled_columns
        and not shuffled_columns & DERIVED_COLUMNS
    )

    written_df = spark.read.parquet(outputs.path(f"{MASTER_TABLE}.parquet"))
    expected_df = add_index_percentile(
        build_model_features_and_rollups(
            read_feeds(spark, odd_dir), request_types=request_types
        )[0]
    )
    assert written_df.dtypes == expected_df.dtypes
    assert Counter(map(repr, collect_rows(written_df))) == Counter(
        map(repr, collect_rows(expected_df))
    )
