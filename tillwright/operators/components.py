"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the graph's size, not with its diameter, and the number of edges never
grows. An edge always points from a ``child`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.frames import explode_structs, named_struct
from tillwright.functions.joins import join_skewed
from tillwright.sources.scratch import iterate_until


def _with_min_parent(edges: DataFrame, of: str) -> DataFrame:
    """Add ``lowest``: the minimum parent of the node in column ``of``, or null if it has none."""
    min_parents = edges.groupBy(F.col("child").alias(of)).agg(
        F.min("parent").alias("lowest")
    )
    return join_skewed(edges, min_parents, [of], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    return _with_min_parent(edges, of="parent").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_parent(edges, of="child")
        .select(new_child.alias("child"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, meaning its parent is the component root."""
    endpoints = edges.select(
        explode_structs(
            named_struct(node=F.col(end), is_child=end == "child")
            for end in ("child", "parent")
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("open")
    )
    return nodes.filter("open").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of a two-column edge list with the minimum node of its ``component``.

    Edges are undirected. Duplicate edges are allowed and self-loops are ignored.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("child"),
        F.least(*edges.columns).alias("parent"),
    )
    stars = oriented.filter("child > parent")
    stars = iterate_until(
        stars, lambda df: _small_star(_large_star(df)), _has_converged, "components"
    )
    roots = stars.selectExpr("parent AS child", "parent").distinct()
    return stars.unionByName(roots).toDF("node", "component")
