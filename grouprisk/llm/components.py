"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouprisk.llm.tables import stored


def _round(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, then each node and its smaller
    neighbours to the smallest of those. Components stay as they are and become stars."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").filter("b <> m").select("b", "m")
    return least.union(smaller).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with an edge; a component is named by its smallest id.

    ``edges`` has two columns of ids; loops are ignored. The number of rounds grows with the
    logarithm of a component's length. A node's neighbours are never gathered in one place.
    """
    # Written first: a round reads its edges more than once and must see the same ones each time.
    edges = stored(edges.toDF("a", "b").filter("a <> b").distinct(), "components")
    seen = None
    while True:
        edges = stored(_round(edges), "components")
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
