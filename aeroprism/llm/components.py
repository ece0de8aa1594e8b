"""Connected components of an edge table, by repeated contraction.

In every round each vertex adopts one member of its closed neighbourhood: the
smallest in the first round, which collapses stars around their smallest member,
and later the one with the smallest salted hash. Edges are rewritten to the
adopted vertices, and loops and repeats are dropped. The vertex set shrinks by a
constant factor in expectation, whatever the shape of the graph: long chains and
stars with millions of leaves alike. Only aggregates with map-side combining and equi-joins
are used, and every round's tables are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.session import persist


def _ranked(vertex: Column, salt: int) -> Column:
    first = F.xxhash64(F.lit(salt), vertex) if salt > 1 else F.lit(0).cast("long")
    return F.struct(first.alias("h"), vertex.alias("v"))


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """``(node, root)`` for every vertex of ``edges(a, b)``.

    Two vertices share ``root`` exactly when a path joins them. Vertices may be
    of any type that Spark can hash and order. Loops and null ends are ignored;
    an empty edge table gives an empty result.
    """
    proper = edges.select("a", "b").where(F.col("a") != F.col("b"))
    live = persist(proper.union(proper.select("b", "a")).distinct(), spark, "links")
    found = live.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    salt = 0
    while not live.isEmpty():
        salt += 1
        adopted = persist(
            live.groupBy("a").agg(F.min(_ranked(F.col("b"), salt)).alias("best"))
            .select("a", F.least(F.col("best"), _ranked(F.col("a"), salt))["v"].alias("to")),
            spark, "adopted")
        if salt == 1:
            found = adopted.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = adopted.select(F.col("a").alias("root"), "to")
            found = (found.join(moved, "root", "left")
                     .select("node", F.coalesce("to", "root").alias("root")))
        other = adopted.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        live = persist(
            live.join(adopted, "a").join(other, "b")
            .where(F.col("to") != F.col("to_b"))
            .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(),
            spark, "links")
    return found


def spanning_links(pairs) -> list[tuple]:
    """``(smallest, other)`` for every other vertex of each component of the pairs.

    Used inside tasks, so that a dense group sends one link per member.
    """
    parent: dict = {}

    def find(x):
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for a, b in pairs:
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(find(x), x) for x in list(parent) if find(x) != x]
