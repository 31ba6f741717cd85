"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): two nodes have
    the same root exactly when a path joins them.

    Each round every node points to the neighbour, or itself, that a fresh
    random order puts first, and the graph is contracted along the
    pointers; paths, stars and cliques all shrink by a constant factor per
    round.  Rounds are stored, so none is repeated after a lost executor.
    Self-loops and repeated edges are harmless; no edges give no rows.
    """
    pointers: list[DataFrame] = []
    left = stored(edges.select("a", "b").filter("a <> b").distinct(), "components")
    while not left.isEmpty():
        order, own = (F.struct(F.xxhash64(c, F.lit(len(pointers))).alias("rank"), F.col(c).alias("node"))
                      for c in ("b", "a"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min(order).alias("near"))
                      .select(F.col("a").alias("node"), F.least("near", own)["node"].alias("root")),
                      "components")
        pointers.append(step)
        left = stored(left.join(step.select(F.col("node").alias("a"), F.col("root").alias("a2")), "a")
                      .join(step.select(F.col("node").alias("b"), F.col("root").alias("b2")), "b")
                      .filter("a2 <> b2")
                      .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                      .distinct(), "components")
    if not pointers:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = pointers.pop()
    while pointers:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = (pointers.pop().join(later, "root", "left")
                 .select("node", F.coalesce("final", "root").alias("root")))
    return roots
