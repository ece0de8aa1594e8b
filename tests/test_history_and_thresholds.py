"""What was known before a flight, decision thresholds and the backtest over time."""
import os
import shutil

import pytest
from pyspark.sql import functions as F
from aeroprism.plans import evaluation, features, modeling
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_prior_rates_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(features.prior_cancellation_rates(spark, path), path, features.PRIOR_CANCELLATION_RATES_SQL)


def test_prior_rates_never_see_their_own_label(spark, small_dir, tmp_path):
    for name in ("airport_master", "alpha_codes", "numeric_codes", "carriers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    flights = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    # Made up: records loaded long before their flights, and one exactly at midnight.
    early = F.to_timestamp_ntz(F.lit("2020-05-01 00:00:00"))
    few = flights.where("MONTH = 5").dropDuplicates(["record_id"]).limit(60).withColumn("loaded_at", early).toPandas()
    own = few["record_id"][0]
    found = []
    for flip in (False, True):
        rows = few.copy()
        rows.loc[0, "Flight_Status"] = rows.loc[0, "Flight_Status"] ^ int(flip)
        spark.createDataFrame(rows, flights.schema).write.mode("overwrite").parquet(f"{tmp_path}/flight_records.parquet")
        table = features.prior_cancellation_rates(spark, str(tmp_path))
        assert_same(table, str(tmp_path), features.PRIOR_CANCELLATION_RATES_SQL.replace("FROM flight_records", f"FROM read_parquet('{tmp_path}/flight_records.parquet/*.parquet')"))
        found.append({r.record_id: tuple(r) for r in table.collect()})
    assert found[0][own] == found[1][own] and found[0] != found[1]


def test_thresholds_match_sql(spark, small_dir):
    assert_same(evaluation.decision_thresholds(spark, small_dir), small_dir, evaluation.DECISION_THRESHOLDS_SQL)


def test_later_months_leave_an_earlier_fold_alone(spark, small_dir, tmp_path):
    folds = ((4, 6),)
    for name in ("airport_master", "alpha_codes", "numeric_codes", "carriers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    flights = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    (flights.withColumn("Flight_Status", F.when(F.col("MONTH") > 6, 1 - F.col("Flight_Status")).otherwise(F.col("Flight_Status")))
     .where("MONTH < 11").coalesce(1).write.parquet(f"{tmp_path}/flight_records.parquet"))
    first, = modeling.backtest_model(spark, small_dir, folds).collect()
    assert (first.train_flights, first.test_flights) == (flights.where("MONTH < 4").count(), flights.where("MONTH between 4 and 6").count())
    assert first.test_cancelled == flights.where("MONTH between 4 and 6 and Flight_Status = 1").count()
    again, = modeling.backtest_model(spark, str(tmp_path), folds).collect()
    assert again == first
