"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges never
grows, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame

from rampwatch.llm.common.skew import with_group_aggregates
from rampwatch.operators.frames import aggregate_by
from rampwatch.session import checkpoint


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no output row of their own. Nodes must be non-null and can be of any orderable type.
    """
    edges = checkpoint(
        _deduplicate_edges(
            input_edges.selectExpr("greatest(node, other)", "least(node, other)").toDF(
                "node", "other"
            )
        )
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", lowest=("min", "least(node, other)")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        "other > node"
    )
    return _deduplicate_edges(
        larger_neighbours.select("other", "lowest").toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "IF(other = lowest, node, other)", "lowest"
    )
    return _deduplicate_edges(rewired_edges.toDF("node", "other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    nodes = aggregate_by(
        _symmetrise_edges(edges),
        ["node"],
        degree="count(*)",
        has_parent="bool_or(other < node)",
    )
    return nodes.filter("has_parent AND degree > 1").count() == 0
