"""Split and resampling laws, checked against brute force on collected keys."""

import math

import pytest
from pyspark.sql import functions as F

from aeroprism.operators import sampling as sm
from aeroprism.plans import sampling as sp
from aeroprism.plans.common import flights
from tests.oracle import assert_same


def test_quota_rule():
    q = sm.test_quotas({0: 98, 1: 2}, 0.2)
    assert q == {0: 20, 1: 0} or sum(q.values()) == 20
    q = sm.test_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == math.ceil(2.5) and q[0] in (1, 2)


def test_split_matches_brute_force(spark, odd_dir):
    rows = flights(spark, odd_dir).select("record_id", "Flight_Status")
    split = sm.stratified_split(rows, "Flight_Status", "record_id", 0.2, 42)
    keyed = sm.with_draw_key(rows.where(F.col("Flight_Status").isNotNull()), "record_id", 42)
    pairs = keyed.select("Flight_Status", "_key", "_copy", "record_id").collect()
    counts = {}
    for r in pairs:
        counts[r.Flight_Status] = counts.get(r.Flight_Status, 0) + 1
    quota = sm.test_quotas(counts, 0.2)
    expected = {}
    for c in counts:
        ordered = sorted((r for r in pairs if r.Flight_Status == c), key=lambda r: (r._key, r._copy))
        for i, r in enumerate(ordered):
            expected[(r.record_id, "test" if i < quota[c] else "train")] = \
                expected.get((r.record_id, "test" if i < quota[c] else "train"), 0) + 1
    got = {}
    for r in split.collect():
        got[(r.record_id, r.split)] = got.get((r.record_id, r.split), 0) + 1
    assert got == expected
    n = sum(counts.values())
    assert sum(v for (_, s), v in got.items() if s == "test") == math.ceil(0.2 * n)


def test_split_ignores_partitioning(spark, small_dir):
    a = sorted(tuple(r) for r in sp.stratified_split(spark, small_dir).collect())
    b_rows = flights(spark, small_dir).select("record_id", "Flight_Status").repartition(7)
    b = sorted(tuple(r) for r in sm.stratified_split(b_rows, "Flight_Status", "record_id").collect())
    assert a == b


def test_balanced_weights_sql(spark, small_dir):
    assert_same(sp.balanced_weights(spark, small_dir), small_dir, sp.BALANCED_WEIGHTS_SQL)


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 98 + [(1,)] * 2, "y int")
    w = {r.y: r for r in sm.balanced_weights(df, "y").collect()}
    assert w[0].balanced_weight == pytest.approx(0.5102, abs=1e-4)
    assert w[1].balanced_weight == pytest.approx(25)
    assert w[1].positive_ratio == pytest.approx(49) and w[1].combined_weight == pytest.approx(1225)


def test_random_oversample_laws(spark, odd_dir):
    out = sp.random_oversample(spark, odd_dir)
    counts = {(r.Flight_Status, r.synthetic): r["count"]
              for r in out.groupBy("Flight_Status", "synthetic").count().collect()}
    n0, n1 = counts[(0, 0)], counts[(1, 0)]
    assert counts[(1, 1)] == n0 - n1 and (0, 1) not in counts
    minority_ids = {r.record_id for r in flights(spark, odd_dir).where("Flight_Status = 1")
                    .select("record_id").collect()}
    added = {r.record_id for r in out.where("synthetic = 1").select("record_id").collect()}
    assert added <= minority_ids
    again = sp.random_oversample(spark, odd_dir)
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in again.collect())
