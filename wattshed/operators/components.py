"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a path, and the number of edges never increases.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import lookup_join
from wattshed.operators.staging import materialize, staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted, including nodes with no edge to another node.
    """
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    return (edges if _is_star_forest(edges) else _contract_to_stars(edges)).toDF(
        "node", "root"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until only stars remain, deleting each staged result once the next is written."""
    with ExitStack() as stack:
        while True:
            with stack.pop_all(), staged(_large_star(edges)) as large_star_edges:
                edges = stack.enter_context(staged(_small_star(large_star_edges)))
            if _is_star_forest(edges):
                return materialize(edges)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.selectExpr("child", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    joined = lookup_join(edges, _get_min_parents(edges), ["child"])
    return joined.selectExpr(
        "IF(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
