"""The fitted feature preparation for flight modelling.

``FeaturePreparation.fit`` learns, from whatever rows it is given (all rows,
or train rows only): imputation fill values, k-means airport centres,
airport importance tiers, airline statistics and the one-hot vocabulary.
``FeatureModel.transform`` applies that state to any cleaned frame without
refitting, and ``encode`` produces the model-ready numeric table. All state is
small (bounded by airports, carriers and categorical levels) and is saved as
files under one folder so a later run scores with exactly the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.operators.airlines import add_airline_features, airline_stats
from aeroprism.operators.airports import (
    add_airport_features,
    add_tiers_and_states,
    airport_importance,
    airport_point_candidates,
    airport_traffic,
    distinct_airport_points,
    fit_airport_clusters,
)
from aeroprism.operators.dates import add_date_features
from aeroprism.operators.encoding import OneHotVocabulary
from aeroprism.operators.impute import MissingValueImputer, MissingValueModel

NUMERIC_FEATURES_A = [
    "MONTH", "DAY", "DAY_OF_WEEK", "IS_WEEKEND", "SCHEDULED_TIME", "DISTANCE_KM",
    "airline_cancellation_rate", "airline_flight_count",
    "ORIGIN_CLUSTER", "DEST_CLUSTER", "SAME_STATE",
]
NUMERIC_FEATURES_B = [*NUMERIC_FEATURES_A[:6], "DISTANCE", *NUMERIC_FEATURES_A[6:]]

TIER_SCHEMA = T.StructType([
    T.StructField("airport_name", T.StringType()), T.StructField("traffic", T.LongType()),
    T.StructField("importance_rank", T.IntegerType()), T.StructField("tier", T.StringType())])
AIRLINE_SCHEMA = T.StructType([
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("airline_cancellation_rate", T.DoubleType()),
    T.StructField("airline_flight_count", T.LongType())])
CENTRE_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()), T.StructField("centre_lat", T.DoubleType()),
    T.StructField("centre_lon", T.DoubleType())])


def _small(spark: SparkSession, df: DataFrame, schema: T.StructType) -> DataFrame:
    """Materialise a bounded fitted table as driver-held state."""
    rows = df.select(*schema.fieldNames()).collect()
    return spark.createDataFrame(rows, schema)


class FeatureModel:
    def __init__(self, preset: str, imputer: MissingValueModel, centres, tiers: DataFrame,
                 airlines: DataFrame, vocabulary: OneHotVocabulary | None):
        self.preset = preset
        self.imputer = imputer
        self.centres = [tuple(c) for c in centres]
        self.tiers = tiers
        self.airlines = airlines
        self.vocabulary = vocabulary

    @property
    def numeric_features(self) -> list[str]:
        return NUMERIC_FEATURES_B if self.preset == "B" else NUMERIC_FEATURES_A

    def transform(self, cleaned: DataFrame) -> DataFrame:
        """Imputed flights with airport, airline and date features (not encoded)."""
        out = self.imputer.transform(cleaned)
        out = add_airport_features(out, self.centres, self.tiers)
        out = add_airline_features(out, self.airlines)
        return add_date_features(out, keep_date=self.preset == "B")

    def encode(self, featured: DataFrame, label: str | None = schemas.LABEL,
               carry: tuple = ()) -> DataFrame:
        """record_id, numeric features, indicator columns, the label last
        (then any ``carry`` columns such as a split marker)."""
        keep = [schemas.ID, *self.numeric_features]
        extra = [label] if label and label in featured.columns else []
        return featured.select(*keep, *self.vocabulary.indicators(), *extra, *carry)

    def feature_columns(self) -> list[str]:
        return [*self.numeric_features, *self.vocabulary.output_columns()]

    def save(self, spark: SparkSession, path: str) -> None:
        base = path.rstrip("/")
        self.imputer.save(spark, f"{base}/imputer")
        spark.createDataFrame([(int(i), float(a), float(b)) for i, a, b in self.centres],
                              CENTRE_SCHEMA).write.mode("overwrite").parquet(f"{base}/centres")
        self.tiers.write.mode("overwrite").parquet(f"{base}/tiers")
        self.airlines.write.mode("overwrite").parquet(f"{base}/airlines")
        self.vocabulary.save(spark, f"{base}/vocabulary")
        spark.createDataFrame([(self.preset,)], "preset string") \
             .write.mode("overwrite").json(f"{base}/preset")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        base = path.rstrip("/")
        preset = spark.read.json(f"{base}/preset").first()["preset"]
        centres = [(r["cluster_id"], r["centre_lat"], r["centre_lon"])
                   for r in spark.read.parquet(f"{base}/centres").collect()]
        tiers = _small(spark, spark.read.parquet(f"{base}/tiers"), TIER_SCHEMA)
        airlines = _small(spark, spark.read.parquet(f"{base}/airlines"), AIRLINE_SCHEMA)
        return cls(preset, MissingValueModel.load(spark, f"{base}/imputer"), centres,
                   tiers, airlines, OneHotVocabulary.load(spark, f"{base}/vocabulary"))


class FeaturePreparation:
    """Estimator of all flight feature state (preset A or B)."""

    def __init__(self, preset: str = "A", n_clusters: int = 100, seed: int = 42):
        self.preset = preset
        self.n_clusters = n_clusters
        self.seed = seed

    def fit(self, cleaned: DataFrame) -> FeatureModel:
        spark = cleaned.sparkSession
        imputer = MissingValueImputer(self.preset).fit(cleaned)
        # Each statistic reads the few columns that it needs; the whole rows are never kept.
        imputed = imputer.transform(cleaned)
        points = distinct_airport_points(airport_point_candidates(cleaned, imputer.fills))
        centres = fit_airport_clusters(points, k=self.n_clusters, seed=self.seed)
        tiers = _small(spark, airport_importance(airport_traffic(imputed)), TIER_SCHEMA)
        airlines = _small(spark, airline_stats(imputed), AIRLINE_SCHEMA)
        levels = add_date_features(add_tiers_and_states(imputed, tiers))
        vocabulary = OneHotVocabulary.fit(levels, schemas.CATEGORICAL_FEATURES)
        return FeatureModel(self.preset, imputer, centres, tiers, airlines, vocabulary)
