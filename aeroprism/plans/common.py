"""Shared inputs of the flight jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroprism.operators.cleaning import clean_flights as clean_plan
from aeroprism.sources.tables import RawTables, load_raw_tables, read_flight_scores


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return load_raw_tables(spark, folder)


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return raw_tables(spark, folder).flights


def cleaned_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning plan over the raw tables (lazy, not written)."""
    return cleaned_rows(spark, folder, flights(spark, folder))


def cleaned_rows(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """The cleaning plan over some flight ``rows`` and the folder's other tables (lazy)."""
    t = raw_tables(spark, folder)
    return clean_plan(rows, t.carriers, t.airports, t.alpha_codes, t.numeric_codes)


def stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_flight_scores(spark, f"{folder.rstrip('/')}/flight_scores.parquet")


# DuckDB views of the same tables are registered under the table names; these
# common table expressions restate the cleaning plan in SQL.
WHITESPACE_CLASS_SQL = (
    r"[\x{09}\x{0A}\x{0B}\x{0C}\x{0D}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CODE_MAPPING_CTE = f"""
code_sources AS (
    SELECT IATA_CODE AS code, AIRPORT AS name, 1 AS src FROM airport_master
    UNION ALL SELECT code, description, 2 FROM alpha_codes
    UNION ALL SELECT CAST(code AS VARCHAR), description, 3 FROM numeric_codes
),
code_mapping AS (
    SELECT code,
           lower(regexp_replace(name, '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g'))
               AS airport_name,
           CAST(min(src) AS INTEGER) AS first_source
    FROM code_sources WHERE name IS NOT NULL
    GROUP BY 1, 2
),
resolved_codes AS (
    SELECT code, airport_name FROM (
        SELECT *, row_number() OVER (PARTITION BY code
                                     ORDER BY first_source DESC, airport_name DESC) AS rn
        FROM code_mapping) WHERE rn = 1
)"""

CLEANED_CTE = CODE_MAPPING_CTE + """,
cleaned AS (
    SELECT f.record_id, f.MONTH, f.DAY, f.AIRLINE, f.FLIGHT_NUMBER, f.TAIL_NUMBER,
           f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT, f.SCHEDULED_TIME, f.Flight_Status,
           f.CANCELLATION_REASON, f.AIR_SYSTEM_DELAY, f.SECURITY_DELAY, f.AIRLINE_DELAY,
           f.LATE_AIRCRAFT_DELAY, f.WEATHER_DELAY, f.DISTANCE,
           c.AIRLINE AS AIRLINE_NAME,
           f.ORIGIN_AIRPORT AS ORIGIN_AIRPORT_CODE, f.DESTINATION_AIRPORT AS DESTINATION_AIRPORT_CODE,
           ro.airport_name AS ORIGIN_AIRPORT_NORMALIZED,
           rd.airport_name AS DESTINATION_AIRPORT_NORMALIZED,
           ao.IATA_CODE AS ORIGIN_IATA_CODE, ao.CITY AS ORIGIN_CITY, ao.STATE AS ORIGIN_STATE,
           ao.LATITUDE AS ORIGIN_LAT, ao.LONGITUDE AS ORIGIN_LON,
           ad.IATA_CODE AS DEST_IATA_CODE, ad.CITY AS DESTINATION_CITY,
           ad.STATE AS DESTINATION_STATE, ad.LATITUDE AS DEST_LAT, ad.LONGITUDE AS DEST_LON
    FROM flight_records f
    LEFT JOIN carriers c ON f.AIRLINE = c.IATA_CODE
    LEFT JOIN resolved_codes ro ON f.ORIGIN_AIRPORT = ro.code
    LEFT JOIN resolved_codes rd ON f.DESTINATION_AIRPORT = rd.code
    LEFT JOIN airport_master ao ON f.ORIGIN_AIRPORT = ao.IATA_CODE
    LEFT JOIN airport_master ad ON f.DESTINATION_AIRPORT = ad.IATA_CODE
)"""

FILLS_CTE = """,
fills AS (
    SELECT median(ORIGIN_LAT) AS o_lat, avg(ORIGIN_LON) AS o_lon,
           median(DEST_LAT) AS d_lat, avg(DEST_LON) AS d_lon,
           median(SCHEDULED_TIME) AS sched
    FROM cleaned
)"""

IMPUTED_CTE = CLEANED_CTE + FILLS_CTE + """,
imputed AS (
    SELECT record_id, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, coalesce(TAIL_NUMBER, 'UNKNOWN') AS TAIL_NUMBER,
           ORIGIN_AIRPORT, DESTINATION_AIRPORT, coalesce(SCHEDULED_TIME, fills.sched) AS SCHEDULED_TIME,
           Flight_Status, coalesce(CANCELLATION_REASON, 'N') AS CANCELLATION_REASON,
           coalesce(AIR_SYSTEM_DELAY, 0) AS AIR_SYSTEM_DELAY, coalesce(SECURITY_DELAY, 0) AS SECURITY_DELAY,
           coalesce(AIRLINE_DELAY, 0) AS AIRLINE_DELAY,
           coalesce(LATE_AIRCRAFT_DELAY, 0) AS LATE_AIRCRAFT_DELAY,
           coalesce(WEATHER_DELAY, 0) AS WEATHER_DELAY, DISTANCE,
           ORIGIN_AIRPORT_CODE, DESTINATION_AIRPORT_CODE,
           coalesce(ORIGIN_AIRPORT_NORMALIZED, 'UNKNOWN') AS ORIGIN_AIRPORT_NORMALIZED,
           coalesce(DESTINATION_AIRPORT_NORMALIZED, 'UNKNOWN') AS DESTINATION_AIRPORT_NORMALIZED,
           coalesce(ORIGIN_IATA_CODE, 'UNKNOWN') AS ORIGIN_IATA_CODE,
           coalesce(ORIGIN_CITY, 'UNKNOWN') AS ORIGIN_CITY, coalesce(ORIGIN_STATE, 'UNKNOWN') AS ORIGIN_STATE,
           coalesce(ORIGIN_LAT, fills.o_lat) AS ORIGIN_LAT, coalesce(ORIGIN_LON, fills.o_lon) AS ORIGIN_LON,
           coalesce(DEST_IATA_CODE, 'UNKNOWN') AS DEST_IATA_CODE,
           coalesce(DESTINATION_CITY, 'UNKNOWN') AS DESTINATION_CITY,
           coalesce(DESTINATION_STATE, 'UNKNOWN') AS DESTINATION_STATE,
           coalesce(DEST_LAT, fills.d_lat) AS DEST_LAT, coalesce(DEST_LON, fills.d_lon) AS DEST_LON
    FROM cleaned, fills
)"""
