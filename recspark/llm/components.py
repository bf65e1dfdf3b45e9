"""Connected components of a graph held as a table of edges.

Every round each vertex joins the neighbour, or itself, whose keyed hash is
smallest, and the edges are carried over to the chosen vertices. A graph loses
a constant share of its vertices per round on average, whatever its shape, so
long chains take few rounds. The choices of all rounds, followed in order,
give each vertex its component. Only joins and combined minima move data, and
each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, root) for each vertex of the edges (a, b): equal roots mean connected.

    Edges may repeat, point either way or be loops; those with a null end are
    ignored. Vertices are longs.
    """
    edges = edges.where("a is not null and b is not null and a != b").select("a", "b").distinct()
    chosen: list[DataFrame] = []
    edges = written(edges, "component_edges")
    while not edges.isEmpty():
        order = F.xxhash64(F.lit(len(chosen)), "b")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(F.struct(order.alias("h"), "b")).alias("best"))
        own = F.struct(F.xxhash64(F.lit(len(chosen)), "a").alias("h"), F.col("a").alias("b"))
        step = written(best.select(F.col("a").alias("vertex"), F.least("best", own)["b"].alias("root")), "component_step")
        chosen.append(step)
        edges = (
            edges.join(step.toDF("a", "ra"), "a").join(step.toDF("b", "rb"), "b")
            .where("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        )
        edges = written(edges, "component_edges")
    if not chosen:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    roots = chosen.pop()
    while chosen:
        later = roots.toDF("root", "last")
        roots = chosen.pop().join(later, "root", "left").select("vertex", F.coalesce("last", "root").alias("root"))
    return roots
