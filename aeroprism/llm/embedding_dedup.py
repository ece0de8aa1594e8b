"""Near-duplicate vectors by small-world graphs.

Distinct vectors of a label are dealt to shards of bounded size, and each shard
gets a graph. Every vector searches every shard of its label. The beam widens
until audited vectors find their links again; a vector whose whole beam links may
have more links and is compared with the whole shard. The cosine of the groups
found is then verified in double precision, and links are united to components. A
dense group gives one edge per member and task, not all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from aeroprism.llm.components import connected_components, spanning_links
from aeroprism.llm.small_world import SmallWorld, layer_sizes
from aeroprism.llm.vectors import is_finite, matrix
from aeroprism.session import persist

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
AUDITED = 256
RECALL = 0.99
FIRST_BEAM = 24


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)  # so that squares stay finite
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]


def audited_beam(graph: SmallWorld, threshold: float) -> int:
    """The first beam with which audited vectors are found again.

    Stored vectors are turned by the widest angle that still links, each in a
    random direction, and must lead back to where they came from. 0 stands for
    no beam: compare with all, which costs less than a very wide beam.
    """
    n, beam = len(graph.vectors), FIRST_BEAM
    picked = np.unique(np.linspace(0, n - 1, min(n, AUDITED)).astype(int))
    stored = graph.vectors[picked].astype(np.float64)
    aside = np.random.default_rng(11).standard_normal(stored.shape)
    aside -= np.einsum("ij,ij->i", aside, stored)[:, None] * stored
    aside /= np.maximum(np.sqrt(np.einsum("ij,ij->i", aside, aside)), 1e-9)[:, None]
    turned = threshold * stored + np.sqrt(1 - threshold ** 2) * aside
    while beam < n // 8:
        ids, cosines = graph.search(turned, beam)
        # In a dense group others may be nearer; a beam full of links leads to a whole comparison.
        found = (ids == picked[:, None]).any(1) | (cosines[:, -1] >= threshold)
        if found.mean() >= RECALL:
            return beam
        beam *= 2
    return 0


def verified_links(queries: np.ndarray, members: np.ndarray, weights: np.ndarray, pairs: list[tuple[int, int]],
                   crowded: np.ndarray, threshold: float) -> tuple[np.ndarray, list[tuple[bool, int, int]]]:
    """Weight linked to each query, and edges that join what is linked.

    ``pairs`` holds candidate (query, member) indexes. Within each group that
    they form, all queries are compared with all members, a block at a time.
    Queries marked in ``crowded`` are compared with every member there is.
    An edge is (False, query, member) or (True, member, member).
    """
    n = len(queries)
    linked, edges = np.zeros(n, np.int64), []
    groups: dict[int, list[int]] = {}
    for top, x in spanning_links((a, n + b) for a, b in pairs):
        groups.setdefault(top, [top]).append(x)
    compared = [(np.flatnonzero(crowded), np.arange(len(members)))]
    compared += [(np.array([x for x in group if x < n and not crowded[x]], np.int64),
                  np.array([x - n for x in group if x >= n], np.int64)) for group in groups.values()]
    for own, other in compared:
        part = np.arange(len(other))  # the smallest place linked with each member so far
        for at in range(0, len(own), 256):
            close = queries[own[at:at + 256]] @ members[other].T >= threshold
            linked[own[at:at + 256]] = close @ weights[other]
            for q, row in zip(own[at:at + 256].tolist(), close):
                named = part[row]
                if not len(named):
                    continue
                low = int(named.min())
                edges.append((False, q, int(other[low])))
                if int(named.max()) != low:
                    part[np.isin(part, named)] = low
        edges.extend((True, int(other[i]), int(other[p])) for i, p in enumerate(part.tolist()) if i != p)
    return linked, edges


def link_vectors(vectors: DataFrame, spark: SparkSession, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """``(id_col, n_links, component_id)``, one row per input row.

    Vectors link if they share a label (not null) and a dimension and their
    cosine is at least ``threshold``. Null, empty and zero vectors and those
    that hold null, NaN or infinity link with nothing, as do rows without an
    id. Each copy of a vector counts as a vector. Rows that share an id are one
    vertex in components.
    """
    vector = F.col(vector_col)
    usable = (is_finite(vector) & F.exists(vector, lambda x: x != 0)
              & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    rows = vectors.select(
        F.col(id_col).alias("id"), vector.alias("vector"),
        F.when(usable, F.struct(F.col(label_col).alias("label"), F.size(vector).alias("dim"))).alias("kind"))
    keyed = rows.withColumn("key", F.when(F.col("kind").isNotNull(), F.struct(
        F.xxhash64(F.lit(1), "kind", "vector").alias("k1"), F.xxhash64(F.lit(2), "kind", "vector").alias("k2"))))
    points = persist(keyed.where(F.col("key").isNotNull()).groupBy("kind", "key").agg(
        F.min("id").alias("point"), F.count("*").alias("copies"), F.first("vector").alias("vector")), spark, "points")
    sizes = persist(points.groupBy("kind").agg(F.count("*").alias("n")).select(
        "kind", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("shards"),
        F.ceil(F.col("n") / QUERY_ROWS).cast("int").alias("blocks")), spark, "label-sizes")
    dealt = points.join(sizes, "kind").select(
        "kind", "point", "copies", "vector", "shards", "blocks",
        F.pmod(F.xxhash64(F.lit(3), "key"), "shards").cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit(4), "key"), "blocks").cast("int").alias("block"))

    def build(table: pa.Table) -> pa.Table:
        table = table.take(np.random.default_rng(7).permutation(len(table)))
        graph = SmallWorld(unit(matrix(table["vector"])))
        beam = audited_beam(graph, threshold - 1e-5)
        return pa.table({
            "kind": table["kind"][:1], "shard": table["shard"][:1], "blocks": table["blocks"][:1],
            "points": pa.array([table["point"].to_pylist()], pa.list_(table.schema.field("point").type)),
            "copies": pa.array([table["copies"].to_pylist()]),
            "vectors": pa.array([matrix(table["vector"]).astype(np.float64).tobytes()]),
            "links": pa.array([[x.astype(np.int32).tobytes() for x in graph.layers]]),
            "beam": pa.array([beam], pa.int32())})

    graph_schema = StructType([
        *(dealt.schema[name] for name in ("kind", "shard", "blocks")),
        StructField("points", ArrayType(dealt.schema["point"].dataType)), StructField("copies", ArrayType(LongType())),
        StructField("vectors", BinaryType()), StructField("links", ArrayType(BinaryType())),
        StructField("beam", IntegerType())])
    graphs = persist(dealt.groupBy("kind", "shard").applyInArrow(build, graph_schema), spark, "small-worlds")

    targets = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    askers = (dealt.select("kind", "point", "vector", "block", "shards")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, graph = left["point"].to_pylist(), right.to_pylist()[0]
        queries = unit(matrix(left["vector"]))
        stored = np.frombuffer(graph["vectors"], np.float64).reshape(len(graph["points"]), -1)
        members, beam = unit(stored), graph["beam"]
        place = {p: i for i, p in enumerate(graph["points"])}
        pairs = [(i, place[p]) for i, p in enumerate(ids) if p in place]
        near = threshold - 1e-5
        crowded = np.full(len(queries), not beam)
        if beam:
            layers = [np.frombuffer(x, np.int32).reshape(-1, len(x) // 4 // n).astype(np.int64)
                      for x, n in zip(graph["links"], layer_sizes(len(members), len(graph["links"])))]
            found, cosines = SmallWorld(members, layers).search(queries, beam)
            i, j = np.nonzero(cosines >= near)
            pairs += zip(i.tolist(), found[i, j].tolist())
            crowded = cosines[:, -1] >= near
        linked, edges = verified_links(queries, members, np.array(graph["copies"]), pairs, crowded, threshold)
        stored = graph["points"]
        first = {x: top for top, x in spanning_links(
            (stored[a] if is_member else ids[a], stored[b]) for is_member, a, b in edges)}
        named = [(x, first.get(x, x), n) for x, n in zip(ids, linked.tolist())]
        named += [(x, top, 0) for x, top in first.items()]
        return pa.table({name: pa.array([x[k] for x in named], kind) for k, (name, kind) in enumerate(
            [("a", left.schema.field("point").type), ("b", left.schema.field("point").type), ("n", pa.int64())])})

    link_schema = dealt.select(F.col("point").alias("a"), F.col("point").alias("b"),
                               F.lit(0).cast("long").alias("n")).schema
    on = ("kind", "shard", "block")
    links = persist(askers.groupBy(*on).cogroup(targets.groupBy(*on)).applyInArrow(search, link_schema),
                    spark, "vector-links")
    counts = links.groupBy(F.col("a").alias("point")).agg((F.sum("n") - 1).alias("n_links"))
    found = connected_components(links.select("a", "b"), spark)
    smallest = found.groupBy("root").agg(F.min("node").alias("component_id"))
    roots = found.join(smallest, "root").select(F.col("node").alias("point"), "component_id")
    known = persist(points.select("key", "point").join(counts, "point", "left").join(roots, "point", "left")
                    .select("key", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                            F.coalesce("component_id", "point").alias("component_id")), spark, "linked-points")
    return keyed.join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
