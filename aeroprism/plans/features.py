"""Feature jobs: airport traffic, tiers, points, clusters, routes, airline and
date features, encoding and the model-ready feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.functions.calendar import flight_date
from aeroprism.operators import airports as ap
from aeroprism.operators.airlines import airline_stats as airline_stats_op
from aeroprism.operators.airlines import with_airline_names
from aeroprism.operators.cleaning import airport_code_mapping, lookup_airport_names, resolve_code_conflicts
from aeroprism.operators.dates import add_date_features
from aeroprism.operators.encoding import OneHotVocabulary
from aeroprism.operators.features import FeaturePreparation
from aeroprism.operators.history import prior_rates
from aeroprism.operators.impute import MissingValueImputer
from aeroprism.plans.cleaning import write_cleaned_flights
from aeroprism.plans.common import CLEANED_CTE, CODE_MAPPING_CTE, FILLS_CTE, IMPUTED_CTE, cleaned_flights, raw_tables
from aeroprism.session import named_path, persist, scratch_path, stored_output


def _imputed(spark, folder):
    cleaned = cleaned_flights(spark, folder)
    model = MissingValueImputer("A").fit(cleaned)
    return cleaned, model, model.transform(cleaned)


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and traffic per normalized airport name."""
    _, _, imputed = _imputed(spark, folder)
    return ap.airport_traffic(imputed)


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rank and large / medium / small tier per airport name."""
    return ap.airport_importance(airport_traffic(spark, folder))


def _points(spark, folder):
    cleaned, model, imputed = _imputed(spark, folder)
    return cleaned, model, imputed, ap.distinct_airport_points(
        ap.airport_point_candidates(cleaned, model.fills))


def distinct_airport_points(spark: SparkSession, folder: str) -> DataFrame:
    """One coordinate point per airport name, real before imputed coordinates."""
    return _points(spark, folder)[3]


def fit_clusters(spark: SparkSession, folder: str, k: int = 100, seed: int = 42):
    """(centres, points) fitted over the distinct airport points."""
    points = _points(spark, folder)[3].persist()
    return ap.fit_airport_clusters(points, k=k, seed=seed), points


def airport_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """100 k-means centres over the airport points, saved for reuse."""
    return stored_output(spark, folder, "airport_centres", lambda: ap.cluster_table(spark, *fit_clusters(spark, folder)))


def route_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    """WGS-84 distance once per distinct route of the imputed flights."""
    _, _, imputed = _imputed(spark, folder)
    return ap.route_distance_km(imputed)


def airport_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters, tiers, distance, upper-cased states and SAME_STATE per flight."""
    cleaned, model, imputed = _imputed(spark, folder)
    points = ap.distinct_airport_points(ap.airport_point_candidates(cleaned, model.fills))
    centres = ap.fit_airport_clusters(points)
    tiers = persist(ap.airport_importance(ap.airport_traffic(imputed)), spark, "tiers")
    out = ap.add_airport_features(imputed, centres, tiers)
    return out.select(schemas.ID, "ORIGIN_CLUSTER", "DEST_CLUSTER", "ORIGIN_IMPORTANCE",
                      "DEST_IMPORTANCE", "DISTANCE_KM", "ORIGIN_STATE", "DESTINATION_STATE",
                      "SAME_STATE")


def airline_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate and flight count per carrier code, with its name."""
    t = raw_tables(spark, folder)
    return with_airline_names(airline_stats_op(t.flights), t.carriers)


def prior_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rates of each flight's airline and origin, from records loaded before its day.

    One row per record id; a flight's own label never counts."""
    t = raw_tables(spark, folder)
    resolved = resolve_code_conflicts(airport_code_mapping(t.airports, t.alpha_codes, t.numeric_codes))
    once = t.flights.select(schemas.ID, "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", schemas.LABEL,
                            flight_date("MONTH", "DAY").alias("day"),
                            F.to_date("loaded_at").alias("loaded")).dropDuplicates([schemas.ID])
    named = persist(lookup_airport_names(once, resolved).select(
        schemas.ID, "AIRLINE", F.col("ORIGIN_AIRPORT_NORMALIZED").alias("origin"), schemas.LABEL, "day", "loaded"),
        spark, "flights-once")
    rated = prior_rates(named, "AIRLINE", "day", "loaded", schemas.LABEL, "airline")
    return prior_rates(rated, "origin", "day", "loaded", schemas.LABEL, "origin").select(
        schemas.ID, "airline_prior_flights", "airline_prior_rate", "origin_prior_flights", "origin_prior_rate")


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """YEAR, weekday, season and weekend flag of every flight."""
    t = raw_tables(spark, folder)
    return add_date_features(t.flights.select(schemas.ID, "MONTH", "DAY")).select(
        schemas.ID, "MONTH", "DAY", "YEAR", "DAY_OF_WEEK", "SEASON", "IS_WEEKEND")


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of airline, both tiers and season, vocabulary fitted and saved."""
    cleaned, model, imputed = _imputed(spark, folder)
    tiers = persist(ap.airport_importance(ap.airport_traffic(imputed)), spark, "tiers")
    df = add_date_features(ap.add_tiers_and_states(imputed, tiers))
    vocab = OneHotVocabulary.fit(df, schemas.CATEGORICAL_FEATURES)
    vocab.save(spark, named_path(spark, folder, "vocabulary"))
    return vocab.transform(df, keep=[schemas.ID])


def build_feature_table(spark: SparkSession, folder: str, state_path: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Whole preprocessing job (preset A): fit all state on the written cleaned
    table, save it, and write the encoded feature table with the label."""
    def table() -> DataFrame:
        cleaned = write_cleaned_flights(spark, folder)
        model = FeaturePreparation("A").fit(cleaned)
        model.save(spark, state_path or named_path(spark, folder, "feature_state"))
        return model.encode(model.transform(cleaned))

    if output is None and state_path is None:
        return stored_output(spark, folder, "feature_table", table)
    output = output or scratch_path(spark, "feature_table")
    table().write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


AIRPORT_TRAFFIC_SQL = f"""
WITH {IMPUTED_CTE},
ends AS (
    SELECT ORIGIN_AIRPORT_NORMALIZED AS airport_name, 1 AS dep FROM imputed
    UNION ALL SELECT DESTINATION_AIRPORT_NORMALIZED, 0 FROM imputed
)
SELECT airport_name, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(1 - dep) AS BIGINT) AS arrivals,
       CAST(count(*) AS BIGINT) AS traffic
FROM ends GROUP BY airport_name"""

AIRPORT_IMPORTANCE_SQL = f"""
WITH t AS ({AIRPORT_TRAFFIC_SQL}),
r AS (SELECT airport_name, traffic,
             CAST(row_number() OVER (ORDER BY traffic DESC, airport_name ASC) AS INTEGER) AS importance_rank
      FROM t)
SELECT airport_name, traffic, importance_rank,
       CASE WHEN importance_rank <= 20 THEN 'large' WHEN importance_rank <= 100 THEN 'medium'
            ELSE 'small' END AS tier
FROM r"""

DISTINCT_AIRPORT_POINTS_SQL = f"""
WITH {CLEANED_CTE}{FILLS_CTE},
cand AS (
    SELECT coalesce(ORIGIN_AIRPORT_NORMALIZED, 'UNKNOWN') AS airport_name,
           coalesce(ORIGIN_LAT, fills.o_lat) AS latitude, coalesce(ORIGIN_LON, fills.o_lon) AS longitude,
           (ORIGIN_LAT IS NULL OR ORIGIN_LON IS NULL) AS imputed, 0 AS role FROM cleaned, fills
    UNION ALL
    SELECT coalesce(DESTINATION_AIRPORT_NORMALIZED, 'UNKNOWN'),
           coalesce(DEST_LAT, fills.d_lat), coalesce(DEST_LON, fills.d_lon),
           (DEST_LAT IS NULL OR DEST_LON IS NULL), 1 FROM cleaned, fills
)
SELECT airport_name, latitude, longitude, imputed FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_name
                                 ORDER BY imputed, role, latitude, longitude) AS rn FROM cand)
WHERE rn = 1"""

AIRLINE_STATS_SQL = """
SELECT f.AIRLINE, c.AIRLINE AS AIRLINE_NAME, avg(f.Flight_Status) AS airline_cancellation_rate,
       CAST(count(f.Flight_Status) AS BIGINT) AS airline_flight_count
FROM flight_records f LEFT JOIN carriers c ON f.AIRLINE = c.IATA_CODE
WHERE f.AIRLINE IS NOT NULL
GROUP BY f.AIRLINE, c.AIRLINE"""

DATE_FEATURES_SQL = """
SELECT record_id, MONTH, DAY, 2020 AS YEAR,
       CAST(isodow(make_date(2020, MONTH, DAY)) - 1 AS INTEGER) AS DAY_OF_WEEK,
       CAST((MONTH % 12 + 3) // 3 AS INTEGER) AS SEASON,
       CAST(CASE WHEN isodow(make_date(2020, MONTH, DAY)) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS IS_WEEKEND
FROM flight_records"""


PRIOR_CANCELLATION_RATES_SQL = f"""
WITH {CODE_MAPPING_CTE},
once AS (SELECT DISTINCT record_id, AIRLINE, airport_name AS origin, Flight_Status AS label, loaded_at,
                CAST(make_date(2020, MONTH, DAY) AS TIMESTAMP) AS midnight
         FROM flight_records LEFT JOIN resolved_codes ON ORIGIN_AIRPORT = code)
SELECT f.record_id,
       count(h.record_id) FILTER (h.AIRLINE = f.AIRLINE) AS airline_prior_flights,
       avg(CAST(h.label = 1 AS INTEGER)) FILTER (h.AIRLINE = f.AIRLINE) AS airline_prior_rate,
       count(h.record_id) FILTER (h.origin = f.origin) AS origin_prior_flights,
       avg(CAST(h.label = 1 AS INTEGER)) FILTER (h.origin = f.origin) AS origin_prior_rate
FROM once f LEFT JOIN once h
  ON h.record_id <> f.record_id AND h.loaded_at < f.midnight AND (h.AIRLINE = f.AIRLINE OR h.origin = f.origin)
GROUP BY f.record_id"""
