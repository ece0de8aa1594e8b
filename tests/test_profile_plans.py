"""Correlations and histograms on small hand-made tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroprism.operators import profile as pf
from aeroprism.operators import quantiles
from aeroprism.operators.recommend import apply_fill_expressions, missing_value_profile


def test_correlations_of_offset_constant_and_missing_values(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=400)
    rows = [(1e6 + float(v), float(2 * v + e), 0.1, None if i % 3 else float(-v), None)
            for i, (v, e) in enumerate(zip(x, rng.normal(size=400)))]
    df = spark.createDataFrame(rows, "a double, b double, flat double, c double, empty double").repartition(7)
    found = {(r.column_a, r.column_b): r.correlation for r in pf.correlation_matrix(df).collect()}
    a, b = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert abs(found["a", "b"] - np.corrcoef(a, b)[0, 1]) < 1e-9
    assert abs(found["a", "a"] - 1) < 1e-12 and abs(found["a", "c"] + 1) < 1e-9
    assert found["c", "a"] == found["a", "c"]
    assert all(found[c, o] is None for c in ("flat", "empty") for o in df.columns)
    nothing = pf.correlation_matrix(df.limit(0)).collect()
    assert len(nothing) == 25 and all(r.correlation is None for r in nothing)


def test_histogram_has_the_stated_number_of_bins(spark):
    df = spark.createDataFrame([(float(v), 7) for v in range(9)], "x double, flat int")
    bins = pf.histogram(df).orderBy("column_name", "bin").collect()
    # Range 8, quartiles 2 and 6: widths 8 / (log2(9) + 1) = 1.92 and 8 / 9**(1/3) = 3.85.
    x = [r for r in bins if r.column_name == "x"]
    assert [r["count"] for r in x] == [2, 2, 1, 2, 2]
    assert (x[0].lower, x[0].upper, x[-1].upper) == (0.0, 1.6, 8.0)
    assert [(r.lower, r.upper, r["count"]) for r in bins if r.column_name == "flat"] == [(7.0, 7.0, 9)]


def test_histogram_with_an_outlier_counts_every_row(spark):
    df = spark.createDataFrame([(float(v % 100),) for v in range(999)] + [(1e7,)], "x double")
    bins = pf.histogram(df)
    found = bins.selectExpr("count(*) n", "sum(count) total", "max(bin) last").first()
    assert found.total == 1000 and found.n == found.last + 1 > 900_000


def test_missing_value_profile_by_hand(spark):
    rows = [(1, 5, 0.0, "a", None, None), (2, 5, 1.0, "a", "x", None), (3, None, None, None, "y", None),
            (4, 900, 1.0, "b", "x", None)]
    df = spark.createDataFrame(rows, "record_id long, n int, flag double, kind string, late string, gone double")
    found = {r.column_name: r for r in missing_value_profile(df).collect()}
    seen = {c: (r.missing_count, r.missing_percent, r.unique_count, r.min, r.median, r.max, r["mode"])
            for c, r in found.items()}
    assert seen == {
        "record_id": (0, 0.0, 4, 1.0, 2.5, 4.0, "1"), "n": (1, 25.0, 2, 5.0, 5.0, 900.0, "5"),
        "flag": (1, 25.0, 2, 0.0, 1.0, 1.0, "1.0"), "kind": (1, 25.0, 2, None, None, None, "a"),
        "late": (1, 25.0, 2, None, None, None, "x"), "gone": (4, 100.0, 0, None, None, None, None)}
    assert [c for c, _ in sorted(found.items(), key=lambda x: x[1].profile_rank)] == [
        "gone", "flag", "kind", "late", "n", "record_id"]
    assert found["n"].recommendation == "median (large counts)"
    assert found["flag"].recommendation == "constant 0 (binary)"
    assert found["gone"].samples == ["ALL_NULL"] and sorted(found["n"].samples) == ["5", "5", "900"]
    filled = apply_fill_expressions(df, [(c, r.example) for c, r in found.items()])
    assert filled.columns == ["record_id", "n", "flag", "kind", "late"]
    assert tuple(filled.where("record_id = 3").first()) == (3, 5, 0.0, "a", "y")


def test_quantiles_shuffle_only_values_near_them(spark, monkeypatch):
    rows = spark.range(100_000).select((F.col("id") * 7919 % 100_000).alias("x"), F.when(F.col("id") % 3 > 0, F.lit(5.0)).alias("y"),
                                       F.lit(None).cast("double").alias("z"))
    expected, sizes, own = quantiles.column_quantiles(rows, ["x", "y", "z"]), [], quantiles._neighbours
    monkeypatch.setattr(quantiles, "_neighbours", lambda df, *a: sizes.append(df.distinct().count()) or own(df, *a))
    assert quantiles.scanned_quantiles(rows, ["x", "y", "z"]) == expected
    assert len(sizes) == 1 and sizes[0] < 2000
    # Bounds that are too far off are noticed, and all values are looked at.
    monkeypatch.setattr(quantiles.F, "percentile_approx", lambda c, edges, _: F.array(*[F.lit(1.0) for _ in edges]))
    assert quantiles.scanned_quantiles(rows, ["x", "y", "z"]) == expected


def test_most_frequent_values_and_ties(spark):
    rows = spark.createDataFrame([(7, "b"), (3, "a"), (3, "b"), (7, "a"), (5, None), (None, "c")], "x int, t string")
    assert pf.counted_values(pf.value_counts(rows, ["x"], "integral")) == {"x": (3, 3, 2)}
    assert pf.counted_values(pf.value_counts(rows, ["t"], "text")) == {"t": (3, "a", 2)}
    assert pf.counted_values(pf.value_counts(rows.limit(0), ["t"], "text")) == {}


@pytest.mark.parametrize("alike", [False, True])
def test_rows_are_copies_only_if_every_column_is_equal(spark, monkeypatch, alike):
    if alike:  # even if all rows had the same hash
        monkeypatch.setattr(pf.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    rows = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (None, "1", 0.0), (1, "a", 0.0), (1, "a ", 0.0),
                                  (1, "a", 0.0), (1, "a", 0.0), (2, "a", float("nan")), (2, "a", float("nan"))],
                                 "x int, t string, d double")
    assert tuple(pf.duplicate_rows(rows).first()) == (9, 5, 4)
    assert tuple(pf.duplicate_rows(rows.limit(0)).first()) == (0, 0, 0)
