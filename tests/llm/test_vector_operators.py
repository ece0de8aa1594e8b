"""Operators on vectors and graphs, compared with brute force."""
import numpy as np
from pyspark.sql import functions as F

from aeroprism.llm import embedding_dedup
from aeroprism.llm.components import connected_components
from aeroprism.llm.embedding_dedup import link_vectors
from aeroprism.llm.small_world import SmallWorld
from aeroprism.llm.topk_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def smallest_reachable(n, edges):
    group = list(range(n))
    for a, b in edges:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), spark).collect()
    roots = {}
    for r in found:
        roots.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, roots.values())) == [list(range(41)), list(range(100, 160)), [299, 300]]
    assert connected_components(spark.createDataFrame([], "a long, b long"), spark).count() == 0


def vectors(rng, groups=25, size=6, near=0.05):
    centres = rng.standard_normal((groups, 16))
    return np.concatenate([c + near * rng.standard_normal((size, 16)) for c in centres]).astype(np.float32)


def linked(rows, threshold=0.98):
    ids = sorted({r[0] for r in rows})
    wide = {r[0]: np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in rows}
    label = {r[0]: r[2] for r in rows}
    return ids, [(i, j) for i, a in enumerate(ids) for j, b in enumerate(ids)
                 if i != j and label[a] == label[b] and wide[a] @ wide[b] >= threshold]


def check_links(spark, monkeypatch=None):
    made = vectors(np.random.default_rng(1))
    rows = [(i * 3, v.tolist(), i % 2) for i, v in enumerate(made)] + [(1, made[0].tolist(), 0), (2, made[0].tolist(), 0)]
    odd = [(4, None, 0), (5, [0.0] * 16, 0), (7, [float("nan")] * 16, 0), (8, made[0].tolist(), None), (10, [], 1), (11, [None] * 16, 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             link_vectors(spark.createDataFrame(rows + odd, SCHEMA).withColumn("n", F.lit("clash")), spark).collect()}
    ids, edges = linked(rows)
    groups = smallest_reachable(len(ids), edges)
    assert all(found[i] == (sum(a == k for a, _ in edges), ids[groups[k]]) for k, i in enumerate(ids))
    assert all(found[i[0]] == (0, i[0]) for i in odd)


def test_links_match_all_pairs(spark):
    check_links(spark)
    assert link_vectors(spark.createDataFrame([], SCHEMA), spark).count() == 0


def test_links_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", 30)
    monkeypatch.setattr(embedding_dedup, "QUERY_ROWS", 20)
    check_links(spark)


def test_links_between_tight_groups_larger_than_the_beam(spark):
    rng = np.random.default_rng(8)
    centre, aside = np.eye(16)[:2]
    other = 0.985 * centre + np.sqrt(1 - 0.985 ** 2) * aside
    made = np.concatenate([c + 1e-4 * rng.standard_normal((200, 16)) for c in (centre, other)])
    made = np.concatenate([made, rng.standard_normal((200, 16))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA), spark).collect()}
    assert all(found[i] == (399, 0) for i in range(400))
    assert all(found[i] == (0, i) for i in range(400, 600))


def test_graph_recall():
    rng = np.random.default_rng(3)
    rows = embedding_dedup.unit(rng.standard_normal((3000, 24)))
    ids, _ = SmallWorld(rows).search(rows, 48)
    cosines = rows @ rows.T
    best = np.argsort(-cosines, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids, best)]) >= 0.9


def test_best_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    made = rng.standard_normal((400, 8)).astype(np.float32)
    made[200:230] = made[100]  # ties go to the smaller id
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    odd = [(500, None, 0), (600, [float("inf")] * 8, 0), (700, [1.0], 0), (None, made[0].tolist(), 0)]
    found = top_inner_products(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 100 == 0, spark).collect()
    whole = np.floor(1024 * made.astype(float)).astype(np.int64)
    expected = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != q][:10]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 100 == 0, spark).count() == 0
