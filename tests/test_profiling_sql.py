"""Profiling jobs against DuckDB, brute force and stated error bounds."""

import math

import duckdb
import numpy as np
import pytest

from aeroprism.plans import profiling as p
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (p.class_distribution, p.CLASS_DISTRIBUTION_SQL),
    (p.cancellation_reasons, p.CANCELLATION_REASONS_SQL),
    (p.monthly_cancellation_rate, p.MONTHLY_CANCELLATION_RATE_SQL),
    (p.describe_delays, p.DESCRIBE_DELAYS_SQL),
    (p.describe_all, p.DESCRIBE_ALL_SQL),
    (p.table_overview, p.TABLE_OVERVIEW_SQL),
    (p.missing_report, p.MISSING_REPORT_SQL),
    (p.distinct_counts, p.DISTINCT_COUNTS_SQL),
    (p.column_mode, p.COLUMN_MODE_SQL),
    (p.duplicate_rows, p.DUPLICATE_ROWS_SQL),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL),
    (p.top_cancelled_origins, p.TOP_CANCELLED_ORIGINS_SQL),
    (p.categorical_profile, p.CATEGORICAL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _column(folder, c):
    _, rows = duckdb_rows(folder, f"SELECT {c} FROM flight_records WHERE {c} IS NOT NULL")
    return np.array([r[0] for r in rows], dtype=float)


def test_approx_distinct_within_bound(spark, odd_dir):
    exact = {r.column_name: r.distinct_values for r in p.distinct_counts(spark, odd_dir).collect()}
    for r in p.approx_distinct_counts(spark, odd_dir).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.1 * exact[r.column_name]


def test_approx_quantiles_rank_error(spark, odd_dir):
    for r in p.approx_column_quantiles(spark, odd_dir).collect():
        v = _column(odd_dir, r.column_name)
        n = len(v)
        for q, got in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert got in set(v.tolist())
            assert (v < got).sum() <= q * n + 0.01 * n
            assert (v <= got).sum() >= q * n - 0.01 * n


def test_histogram_brute_force(spark, small_dir):
    rows = p.histogram(spark, small_dir).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r.column_name, []).append(r)
    assert len(by_col) == 16
    for c, bins in by_col.items():
        v = _column(small_dir, c)
        bins.sort(key=lambda r: r.bin)
        assert sum(b["count"] for b in bins) == len(v)
        k = len(bins)
        lo, hi = v.min(), v.max()
        if hi == lo:
            assert k == 1
            continue
        edges = [lo + i * (hi - lo) / k for i in range(k + 1)]
        expect = [int(((v >= edges[i]) & (v < edges[i + 1])).sum()) for i in range(k)]
        expect[-1] += int((v == hi).sum())
        assert [b["count"] for b in bins] == expect, c


def test_log_density_brute_force(spark, small_dir):
    rows = p.log_delay_density(spark, small_dir).collect()
    for c in {r.column_name for r in rows}:
        x = np.log1p(_column(small_dir, c))
        n = len(x)
        h = x.std(ddof=1) * n ** (-1 / 5)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(1) / (
            n * h * math.sqrt(2 * math.pi))
        got = sorted((r.grid_index, r.x, r.density) for r in rows if r.column_name == c)
        assert [g[0] for g in got] == list(range(200))
        assert np.allclose([g[1] for g in got], grid)
        assert np.allclose([g[2] for g in got], dens, rtol=1e-9, atol=1e-12)


def test_sample_values_repeatable(spark, small_dir):
    a = {r.column_name: r.samples for r in p.sample_values(spark, small_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.column_name: r.samples for r in p.sample_values(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert all(1 <= len(v) <= 5 for v in a.values())
    assert len(a["CANCELLATION_REASON"]) == 5


def test_recommendations_follow_rules(spark, small_dir):
    rec = {r.column_name: r.recommendation for r in p.recommend_imputation(spark, small_dir).collect()}
    assert rec["record_id"] == "no missing values"
    assert rec["CANCELLATION_REASON"] == "most_frequent (categorical)"
    assert rec["TAIL_NUMBER"] == "constant '' (free-text)"
    assert rec["SECURITY_DELAY"].startswith("median")


def test_imputation_expressions_fill_every_gap(spark, small_dir):
    from aeroprism.operators.recommend import apply_fill_expressions
    from aeroprism.plans.common import flights
    exprs = p.imputation_expression(spark, small_dir)
    filled = apply_fill_expressions(flights(spark, small_dir), exprs)
    from pyspark.sql import functions as F
    row = filled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in filled.columns]).first()
    assert all(row[c] == 0 for c in filled.columns)


def test_missing_value_profile_consistent(spark, small_dir):
    prof = p.missing_value_profile(spark, small_dir).collect()
    assert [r.profile_rank for r in sorted(prof, key=lambda r: r.profile_rank)] == list(range(1, 23))
    ranked = sorted(prof, key=lambda r: r.profile_rank)
    assert all((a.missing_percent, ) >= (b.missing_percent,) for a, b in zip(ranked, ranked[1:]))


def test_quality_report_sections(spark, small_dir):
    rep = p.data_quality_report(spark, small_dir)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"overview", "missing", "duplicates", "class_balance", "numeric_summary",
                        "histogram", "density", "categorical", "correlation"}
