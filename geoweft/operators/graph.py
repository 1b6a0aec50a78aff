"""Connected components by repeated contraction.

Every vertex is merged into the smallest vertex (in a fixed pseudo-random
order) within two steps of it; the edges between merged vertices form a
smaller graph with the same components, and this repeats until no edge is
left.  A star needs one or two contractions and a chain of n vertices about
log n, so there is no limit on the number of rounds.  Each round is an
aggregation and joins whose hot keys Spark can split, stored in the
checkpoint folder so that a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranges import materialize


def component_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component_id`` for every vertex of ``edges``; component_id is the smallest vertex.

    Edges with a null end and loops are ignored; repeated edges do no harm.
    """
    pair = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b"))
    pair = materialize(pair.filter(F.col("_a") != F.col("_b")).distinct())
    merged = None
    while not pair.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        both = pair.select("_a", "_b").union(pair.select("_b", "_a"))
        near = both.groupBy("_a").agg(F.least(F.min(order("_b")), F.first(order("_a"))).alias("_m")).select(F.col("_a").alias("_n"), F.col("_m.v").alias("_p"))
        near = materialize(near)
        step = near.alias("x").join(near.alias("y"), F.col("x._p") == F.col("y._n")).select(F.col("x._n").alias("_n"), F.col("y._p").alias("_p"))
        step = materialize(step)
        if merged is None:
            merged = step
        else:
            later = step.select(F.col("_n").alias("_p"), F.col("_p").alias("_q"))
            merged = materialize(merged.join(later, "_p", "left").select("_n", F.coalesce("_q", "_p").alias("_p")))
        ends = pair.join(step.select(F.col("_n").alias("_a"), F.col("_p").alias("_ra")), "_a")
        ends = ends.join(step.select(F.col("_n").alias("_b"), F.col("_p").alias("_rb")), "_b")
        pair = materialize(ends.filter(F.col("_ra") != F.col("_rb")).select(F.col("_ra").alias("_a"), F.col("_rb").alias("_b")).distinct())
    if merged is None:
        return pair.select(F.col("_a").alias("node"), F.col("_b").alias("component_id"))
    smallest = merged.groupBy("_p").agg(F.min("_n").alias("component_id"))
    return merged.join(smallest, "_p").select(F.col("_n").alias("node"), "component_id")


def connected_components(members: DataFrame, group: str, node: str) -> DataFrame:
    """``node, component_id`` where all nodes of a group are linked; component_id is the smallest node.

    Each group becomes a star around its smallest node, never all its pairs.
    """
    rows = members.select(F.col(group).alias("_g"), F.col(node).alias("_n")).filter(F.col("_n").isNotNull())
    centre = rows.groupBy("_g").agg(F.min("_n").alias("_c"))
    found = component_labels(rows.join(centre, "_g"), "_n", "_c").withColumnRenamed("node", node)
    return rows.select(F.col("_n").alias(node)).distinct().join(found, node, "left").select(node, F.coalesce("component_id", node).alias("component_id"))
