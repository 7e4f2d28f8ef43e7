"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.operators.joins import salted_join
from holdfast.sources.scratch import Materializer


def connected_components(edges: DataFrame, stage: Materializer) -> DataFrame:
    """Given (``left``, ``right``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots get no row of their own. The iteration count is logarithmic in component size, the edge count never
    grows, and adjacency lists are never collected. Every step is materialized with ``stage``.
    """
    directed_edges = edges.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    ).filter("node > root")
    forest = stage(directed_edges.distinct())
    while not _is_star_forest(forest):
        forest = stage(_large_star(stage(_small_star(forest))))
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node points to exactly one root and that no root has an outgoing edge."""
    endpoints = forest.selectExpr(
        "inline(array(struct(node AS id, 1 AS up), struct(root AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("up").alias("up"), count("*").alias("links")
    )
    return not degrees.filter("up = 1 AND links > 1").count()


def _min_root_per_node(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(forest, _min_root_per_node(forest), ["node"], "root", "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _large_star(forest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = salted_join(
        forest,
        _min_root_per_node(forest).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()
