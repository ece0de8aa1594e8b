"""Split and rebalancing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroprism import schemas
from aeroprism.operators import sampling as sm
from aeroprism.plans.cleaning import clean_flights
from aeroprism.plans.common import flights
from aeroprism.session import stored_output

TEST_SIZE, SEED = 0.2, 42


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled flight rows with their split, written once and reused by later jobs."""
    def split() -> DataFrame:
        rows = flights(spark, folder).select(schemas.ID, schemas.LABEL, "MONTH", "DAY")
        return sm.stratified_split(rows, schemas.LABEL, schemas.ID, TEST_SIZE, SEED)

    return stored_output(spark, folder, "split_assignment", split)


def split_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned flights with the same split, written once for all training jobs."""
    return stored_output(spark, folder, "split_flights", lambda: sm.stratified_split(
        clean_flights(spark, folder), schemas.LABEL, schemas.ID, TEST_SIZE, SEED))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split with exact per-class test quotas, seed 42."""
    return split_assignment(spark, folder).select(schemas.ID, schemas.LABEL, sm.SPLIT)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return sm.balanced_weights(flights(spark, folder), schemas.LABEL)


def random_oversample(spark: SparkSession, folder: str) -> DataFrame:
    rows = flights(spark, folder).select(schemas.ID, schemas.LABEL)
    return sm.random_oversample(rows, schemas.LABEL, schemas.ID, SEED)


BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT Flight_Status, count(*) AS n FROM flight_records
           WHERE Flight_Status IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total, count(*) AS k, max(CASE WHEN Flight_Status = 0 THEN n END) AS n0,
             max(CASE WHEN Flight_Status = 1 THEN n END) AS n1 FROM c)
SELECT Flight_Status, n AS rows, total / (k * n) AS balanced_weight, n0 / n1 AS positive_ratio,
       CASE WHEN Flight_Status = 1 THEN total / (k * n) * (n0 / n1) ELSE total / (k * n) END
           AS combined_weight
FROM c, t"""
