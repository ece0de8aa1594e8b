"""Edge cases of metrics, distances and encodings, and where outputs lie."""
import os
import shutil
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroprism.functions.geo import geodesic_km
from aeroprism.operators import profile
from aeroprism.operators.encoding import OneHotVocabulary
from aeroprism.operators.profile import drawable_values, sample_values
from aeroprism.operators.quantiles import column_quantiles
from aeroprism.plans import cleaning, features
from aeroprism.plans.profiling import quality_report
from aeroprism.session import input_version


def test_distance_of_opposite_points():
    lat1, lon1, lat2, lon2 = np.array([[0, 0, 0, 180], [90, 0, -90, 0], [0, 0, 0.5, 179.7], [10, 20, 10, 20]], float).T
    assert geodesic_km(lat1, lon1, lat2, lon2) == pytest.approx([20003.931, 20003.931, 19944.127, 0], abs=0.01)


def test_vocabulary_has_no_level_cap(spark):
    vocabulary = OneHotVocabulary.fit(spark.range(10_001).select(F.format_string("v%05d", "id").alias("c")), ["c"])
    assert len(vocabulary.levels["c"]) == 10_001 and vocabulary.levels["c"][0] == "v00000"


def test_quantiles_narrow_until_few_values_are_left(spark):
    rows = spark.range(5000).select((F.col("id") * 2).alias("x"))
    assert column_quantiles(rows, ["x"], distinct_limit=2, buckets=3)["x"] == {0.25: 2499.5, 0.5: 4999.0, 0.75: 7498.5}


def test_quantiles_of_many_distinct_values_are_quick(spark):
    rows = spark.range(600_000).select(F.col("id").alias("x")).persist()
    rows.count()
    start = time.monotonic()
    found = column_quantiles(rows, ["x"], distinct_limit=1000)["x"]
    assert found == {0.25: 149999.75, 0.5: 299999.5, 0.75: 449999.25} and time.monotonic() - start < 30


def test_only_few_values_are_sorted_for_samples(spark):
    rows = spark.range(100_000).select(F.col("id").alias("record_id"), (F.col("id") % 3).alias("x"))
    assert sum(found.count() for found in drawable_values(rows, "record_id", 5, 42)) < 100
    same = rows.select(F.lit("a").alias("x"))
    assert sample_values(same, None).first()["samples"] == ["a"] * 5


def test_report_summarises_numbers_once(spark, monkeypatch):
    calls, own = [], profile.describe_numeric
    monkeypatch.setattr(profile, "describe_numeric", lambda *a: calls.append(a) or own(*a))
    quality_report(spark.range(10).select("id", (F.col("id") % 2).alias("odd")), label=None)
    assert len(calls) == 1


def test_version_follows_the_files(spark, small_dir, tmp_path):
    shutil.copy(os.path.join(small_dir, "carriers.parquet"), tmp_path)
    before = input_version(spark, str(tmp_path))
    assert before == input_version(spark, str(tmp_path))
    shutil.copy(os.path.join(small_dir, "alpha_codes.parquet"), tmp_path)
    assert before != input_version(spark, str(tmp_path))


def test_preview_and_zero_fill(spark, small_dir):
    cleaned = cleaning.cleaned_flights(spark, small_dir)
    rows = sorted(r.record_id for r in cleaned.select("record_id").collect())
    assert [r.record_id for r in cleaning.sorted_preview(spark, small_dir).collect()] == rows[:5]
    filled = cleaning.zero_fill_numeric(spark, small_dir)
    assert filled.columns == [c for c, kind in cleaned.dtypes if kind in ("int", "bigint", "double")]
    nulls = cleaned.agg(*(F.count_if(F.col(c).isNull() | (F.col(c) == 0)).alias(c) for c in filled.columns)).first()
    assert nulls == filled.agg(*(F.count_if(F.col(c) == 0).alias(c) for c in filled.columns)).first()
