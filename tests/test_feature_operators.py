"""Airport features, encoding and feature checks on hand-made rows with known answers."""
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.functions.geo import geodesic_km
from aeroprism.operators.airports import add_airport_features
from aeroprism.operators.encoding import OneHotVocabulary
from aeroprism.operators.features import FeatureModel, FeaturePreparation
from aeroprism.plans import features as fe
from aeroprism.plans.cleaning import clean_flights
from aeroprism.session import named_path
from aeroprism.sources.tables import read_flight_records

CENTRES = [(0, 0.0, 0.0), (1, 0.0, 2.0), (2, 50.0, 50.0)]


def test_known_distances():
    lat1, lon1, lat2, lon2 = np.array([
        [0, 0, 0, 1], [-37.9510334167, 144.4248678889, -37.6528211389, 143.9264955278]]).T
    assert geodesic_km(lat1, lon1, lat2, lon2) == pytest.approx([111.319491, 54.972271], abs=1e-6)


def test_airport_features_of_known_flights(spark):
    flights = spark.createDataFrame([
        (1, "AAA", "BBB", 0.0, 0.0, 0.0, 1.0, "alpha", "beta", "ca", "CA"),
        (1, "AAA", "BBB", 0.0, 0.0, 0.0, 1.0, "alpha", "beta", "ca", "CA"),
        (2, "BBB", "CCC", 0.0, 1.0, 49.0, 50.0, "beta", "gamma", "CA", "ny"),
        (3, "ZZZ", "ZZZ", 0.0, 1.5, 0.0, 1.5, None, None, "UNKNOWN", "UNKNOWN"),
    ], "record_id long, ORIGIN_AIRPORT_CODE string, DESTINATION_AIRPORT_CODE string, ORIGIN_LAT double,"
       "ORIGIN_LON double, DEST_LAT double, DEST_LON double, ORIGIN_AIRPORT_NORMALIZED string,"
       "DESTINATION_AIRPORT_NORMALIZED string, ORIGIN_STATE string, DESTINATION_STATE string")
    tiers = spark.createDataFrame([("alpha", "large"), ("beta", "medium")], "airport_name string, tier string")
    rows = add_airport_features(flights, CENTRES, tiers).orderBy("record_id").collect()
    found = [(r.record_id, r.ORIGIN_CLUSTER, r.DEST_CLUSTER, r.ORIGIN_IMPORTANCE, r.DEST_IMPORTANCE,
              r.ORIGIN_STATE, r.DESTINATION_STATE, r.SAME_STATE) for r in rows]
    # (0, 1) is as near to centre 0 as to centre 1; the smaller id wins.
    first = (1, 0, 0, "large", "medium", "CA", "CA", 1)
    assert found == [first, first, (2, 0, 2, "medium", "small", "CA", "NY", 0),
                     (3, 1, 1, "small", "small", "UNKNOWN", "UNKNOWN", 1)]
    assert [rows[0].DISTANCE_KM, rows[3].DISTANCE_KM] == pytest.approx([111.319491, 0], abs=1e-6)


def test_airport_features_read_the_flights_once(spark, small_dir):
    found = fe.airport_features(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "FLIGHT_NUMBER" in line for line in plan.splitlines()) == 1
    assert found.count() == spark.read.parquet(os.path.join(small_dir, "flight_records.parquet")).count()


def test_one_hot_columns_and_unseen_levels(spark, tmp_path):
    rows = spark.createDataFrame([(1, "b", 10), (2, "a", 9), (3, None, None), (4, "C", 2)], "id int, c string, n int")
    vocabulary = OneHotVocabulary.fit(rows, ["c", "n"])
    vocabulary.save(spark, str(tmp_path / "levels"))
    other = spark.createDataFrame([(1, "b", 10), (2, "C", 2), (3, "new", 9), (4, None, None)], "id int, c string, n int")
    found = OneHotVocabulary.load(spark, str(tmp_path / "levels")).transform(other)
    assert found.columns == ["id", "c_a", "c_b", "n_9", "n_10"]
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (1, 0, 1, 0, 1), (2, 0, 0, 0, 0), (3, 0, 0, 1, 0), (4, 0, 0, 0, 0)]


def test_encoded_flights_follow_their_levels(spark, small_dir):
    found = fe.encode_features(spark, small_dir)
    codes = sorted(r[0] for r in spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
                   .select("AIRLINE").distinct().collect() if r[0] is not None)
    assert found.columns == [schemas.ID, *(f"AIRLINE_{c}" for c in codes[1:]),
                             "ORIGIN_IMPORTANCE_medium", "ORIGIN_IMPORTANCE_small", "DEST_IMPORTANCE_medium",
                             "DEST_IMPORTANCE_small", "SEASON_2", "SEASON_3", "SEASON_4"]
    saved = OneHotVocabulary.load(spark, named_path(spark, small_dir, "vocabulary"))
    assert saved.output_columns() == found.columns[1:]


def test_feature_table_is_rebuilt_by_its_saved_state(spark, small_dir):
    table = fe.build_feature_table(spark, small_dir)
    cleaned = clean_flights(spark, small_dir)
    state = FeatureModel.load(spark, named_path(spark, small_dir, "feature_state"))
    again = state.encode(state.transform(cleaned))
    assert table.columns == [schemas.ID, *state.feature_columns(), schemas.LABEL]
    assert table.count() == cleaned.count()
    assert table.exceptAll(again).isEmpty()


def test_a_missing_flight_column_is_an_error(spark, small_dir, tmp_path):
    path = str(tmp_path / "flight_records.parquet")
    spark.read.parquet(os.path.join(small_dir, "flight_records.parquet")).drop("AIRLINE").write.parquet(path)
    with pytest.raises(ValueError, match="AIRLINE"):
        read_flight_records(spark, path)


def test_preparation_never_keeps_whole_rows(spark, small_dir, monkeypatch):
    cleaned, kept, own = clean_flights(spark, small_dir), [], type(spark.range(1)).persist
    monkeypatch.setattr(type(cleaned), "persist", lambda df, *a: kept.append(len(df.columns)) or own(df, *a))
    FeaturePreparation("A").fit(cleaned)
    assert all(n <= 3 for n in kept)
