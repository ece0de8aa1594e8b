"""Jobs that watch the feed as it grows: its profile by loading day, and drift by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aeroprism import schemas
from aeroprism.operators.cleaning import CLEANED_COLUMNS, project_flights
from aeroprism.operators.drift import period_drift
from aeroprism.operators.loading_profile import extend_profile
from aeroprism.plans.cleaning import clean_flights
from aeroprism.plans.common import CLEANED_CTE, cleaned_rows, flights
from aeroprism.session import lasting_path, persist

# Columns whose distribution is compared from month to month.
COMPARED_COLUMNS = [c for c in CLEANED_COLUMNS if c not in (schemas.ID, "MONTH", "DAY")]


def profile_new_days(spark: SparkSession, folder: str, through: dt.date | None = None) -> DataFrame:
    """Extend the lasting profile of the feed by the loading days since the last run, and return it.

    Only the flights of new days are read. ``through`` is the last day to take in."""
    table = lasting_path(spark, folder, "loading_profile")
    return extend_profile(spark, flights(spark, folder), "loaded_at", table, through)


def monthly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's cleaned flights depart from all earlier months, column by column.

    A re-delivered flight counts once. A large distance says that a model trained
    on the earlier months may need new training.

    Re-deliveries are dropped once for all columns, and before names and places
    are attached, so that only the flights' own columns are shuffled."""
    own = project_flights(clean_flights(spark, folder))
    once = persist(own.dropDuplicates([schemas.ID]), spark, "flights-once")
    return period_drift(cleaned_rows(spark, folder, once), "MONTH", COMPARED_COLUMNS)


def _drift_sql(column: str) -> str:
    number = column in ("FLIGHT_NUMBER", "SCHEDULED_TIME", "Flight_Status", "DISTANCE", *schemas.DELAY_COLUMNS,
                        "ORIGIN_LAT", "ORIGIN_LON", "DEST_LAT", "DEST_LON")
    running = "OVER (PARTITION BY m ORDER BY v)" if number else ""
    distance = "max(abs(own - earlier))" if number else "sum(abs(own - earlier)) / 2"
    return f"""
SELECT s.m AS MONTH, '{column}' AS column_name, s.null_share, s.earlier_null_share, d.distance
FROM (SELECT m, avg(CAST({column} IS NULL AS INTEGER)) FILTER (MONTH = m) AS null_share,
             avg(CAST({column} IS NULL AS INTEGER)) FILTER (MONTH < m) AS earlier_null_share
      FROM once, months WHERE MONTH <= m GROUP BY m) s
LEFT JOIN (
    SELECT m, CASE WHEN max(n) > 0 AND max(n_earlier) > 0 THEN {distance} END AS distance
    FROM (SELECT m, n, n_earlier, {f'sum(a) {running}' if number else 'a'} / n AS own,
                 {f'sum(b) {running}' if number else 'b'} / n_earlier AS earlier
          FROM (SELECT *, sum(a) OVER (PARTITION BY m) AS n, sum(b) OVER (PARTITION BY m) AS n_earlier
                FROM (SELECT m, {column} AS v, count(*) FILTER (MONTH = m) AS a, count(*) FILTER (MONTH < m) AS b
                      FROM once, months WHERE MONTH <= m AND {column} IS NOT NULL GROUP BY m, v)))
    GROUP BY m) d ON s.m = d.m"""


MONTHLY_DRIFT_SQL = f"""
WITH {CLEANED_CTE},
once AS (SELECT DISTINCT ON (record_id) * FROM cleaned),
months AS (SELECT DISTINCT MONTH AS m FROM once WHERE MONTH > (SELECT min(MONTH) FROM once))
""" + "\nUNION ALL\n".join(map(_drift_sql, COMPARED_COLUMNS))
