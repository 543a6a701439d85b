"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Each edge as (a, b) with a > b, once."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has one edge down, and no node below has an edge of its own."""
    roles = edges.selectExpr("a AS node", "1 AS up", "0 AS down").unionAll(
        edges.selectExpr("b AS node", "0 AS up", "1 AS down")
    )
    clash = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return clash.where("up > 1 OR (up > 0 AND down > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Each pass hangs the neighbours of every node below the smallest of them, which
    needs passes in the logarithm of the number of nodes.  No node's neighbours are
    gathered in one place: only their minimum is.  Self-loops and nulls are ignored.
    """
    edges = stored(_toward_smallest(edges.dropna()), "components")
    while not _is_star_forest(edges):
        both = edges.unionAll(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        larger = _toward_smallest(both.where("b > a").join(lowest, "a").selectExpr("b AS a", "low AS b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        smaller = joined.selectExpr("b AS a", "low AS b").unionAll(lowest.selectExpr("a", "low AS b"))
        edges = stored(_toward_smallest(smaller), "components")
    return edges.selectExpr("a AS node", "b AS component").unionAll(
        edges.selectExpr("b AS node", "b AS component").distinct()
    )
