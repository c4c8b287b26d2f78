"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.operators.joins import lookup_join
from blotter.workspace import materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges (``a``, ``b``) to its component's ``root``.

    The root is the smallest node in the component. The number of steps grows only with the
    logarithm of the component size. Each step is materialized in the caller's scratch space, and
    none collects a node's adjacency list.
    """
    edges_df = materialize(_canonicalize_edges(raw_edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.selectExpr("a AS node", "b AS root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("a")
        .agg(count("*").alias("n"), F.min("b").alias("least"))
    )
    return nodes_df.filter("least < a AND n > 1").count() == 0


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("a", "b")
    return lookup_join(edges_df, min_neighbours_df, ["b"], "left").selectExpr(
        "a", "coalesce(least, b) AS b"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), ["a"])
    return _canonicalize_edges(
        joined_df.selectExpr("if(b = least, a, b) AS a", "least AS b")
    )
