"""Prune similarity join candidate pairs within very large clusters of near-duplicates.

A *family* is a group of sets that need no pairwise comparison. ``known_edges_df`` holds previously
established edges, from each ``node`` to the smallest node it is connected to (``other``).
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from rampwatch.llm.common.skew import salted_join, with_group_aggregates
from rampwatch.operators.frames import with_columns, select_columns, aggregate_by

_SETS_PER_PARTITION = 4096


def find_large_components(known_edges_df: DataFrame, min_sets: int) -> DataFrame:
    """Return ``node``, ``family`` and component size (``sets``) for known components of at least ``min_sets`` nodes."""
    sized_df = with_group_aggregates(
        known_edges_df, ["other"], "node", sets=("sum", "1")
    )
    return select_columns(
        sized_df.filter(f"sets >= {min_sets}"), "node", "sets", family="xxhash64(other)"
    )


def find_cliques(
    shingle_sets_df: DataFrame, components_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find a clique in each connected component, returning ``node``, ``family`` and in-clique degree (``links``).

    Jaccard distance satisfies the triangle inequality, so two sets are linked if both are within half the
    maximum distance of the same centre. The centre is the set of shingles found in a majority of the family.
    """
    members_df = shingle_sets_df.join(components_df, "node")
    shingles_df = select_columns(
        members_df, "family", "sets", shingle="explode(shingles)"
    )
    majority_df = aggregate_by(
        shingles_df, ["family", "sets", "shingle"], holders="count(*)"
    ).filter("2 * holders > sets")
    centres_df = aggregate_by(majority_df, ["family"], centre="collect_list(shingle)")
    overlap_df = with_columns(
        salted_join(members_df, centres_df, "family", "node", _SETS_PER_PARTITION),
        shared="CAST(size(array_intersect(shingles, centre)) AS LONG)",
    )
    min_similarity = (1 + threshold) / 2
    cliques_df = overlap_df.filter(
        f"shared * {min_similarity.denominator} >= (size + size(centre) - shared) * {min_similarity.numerator}"
    )
    totals_df = with_group_aggregates(
        cliques_df.select("node", "family", "copies"),
        ["family"],
        "node",
        total=("sum", "copies"),
    )
    return select_columns(totals_df, "node", "family", links="total - copies")
