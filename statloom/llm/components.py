"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from statloom.operators.skew import size_aware_join
from statloom.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges_df`` with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the output.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (Liu and
    Tarjan, 2019). The edge count never grows, a chain converges in O(log n) iterations, and partial
    aggregation reduces the edges of high-degree nodes. Each iteration is materialized to the shared
    directory.
    """
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    edges_df = pairs_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()
    edges_df = materialize(edges_df, "links")
    while True:
        observation = Observation()
        relinked_df = _relink_to_parents(edges_df).observe(
            observation, F.count_if("has_moved").alias("n")
        )
        relinked_df = materialize(
            relinked_df.filter("high != low").select("high", "low"), "links"
        )
        if not observation.get["n"]:
            return relinked_df.distinct().toDF("node", "component")
        edges_df = relinked_df


def _relink_to_parents(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize(
        edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
    )
    joined_df = size_aware_join(edges_df, parents_df, ["high"], "inner")
    joined_df = size_aware_join(
        joined_df, parents_df.toDF("low", "low_parent"), ["low"], "left"
    )
    return joined_df.selectExpr(
        "if(low = parent, high, parent) AS a",
        "coalesce(low_parent, low) AS b",
        "low != parent OR low_parent IS NOT NULL AS has_moved",
    ).selectExpr("greatest(a, b) AS high", "least(a, b) AS low", "has_moved")
