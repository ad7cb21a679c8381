"""Connected components of a large graph by alternating star contractions.

Each round first joins the larger neighbours of every node to its smallest
neighbour, then its smaller ones (Kiveris et al., 2014).  Rounds only group,
join and deduplicate edges, so a node with very many neighbours is combined
before the shuffle and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Here every edge points from the larger node a to the smaller node b.
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("a"), F.col("m").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``edges`` (a, b long); the component is its least node.

    Loops and repeated edges are allowed; a table without edges gives no rows.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        edges = saved(_small_star(_large_star(edges)))
