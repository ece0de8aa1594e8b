"""Cleaning and imputation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.operators import cleaning as ops
from aeroprism.operators.impute import MissingValueImputer
from aeroprism.operators.profile import mean_of
from aeroprism.operators.quantiles import scanned_quantiles
from aeroprism.plans.common import (
    CLEANED_CTE,
    CODE_MAPPING_CTE,
    FILLS_CTE,
    IMPUTED_CTE,
    WHITESPACE_CLASS_SQL,
    cleaned_flights,
    raw_tables,
)
from aeroprism.session import lasting_path, stored_output
from aeroprism.sources.sinks import export_csv
from aeroprism.sources.tables import load_raw_tables, read_table
from aeroprism.streaming.ingest import ingested_flights, start_ingest


def project_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The record id and the sixteen flight columns, read with a declared schema."""
    return ops.project_flights(raw_tables(spark, folder).flights)


def airport_code_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (code, normalized name) pairs with their first source."""
    t = raw_tables(spark, folder)
    return ops.airport_code_mapping(t.airports, t.alpha_codes, t.numeric_codes)


def resolve_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """One normalized airport name per code."""
    return ops.resolve_code_conflicts(airport_code_mapping(spark, folder))


def join_airline_names(spark: SparkSession, folder: str) -> DataFrame:
    t = raw_tables(spark, folder)
    return ops.join_airline_names(t.flights, t.carriers).select(
        schemas.ID, "AIRLINE", "AIRLINE_NAME")


def lookup_airport_names(spark: SparkSession, folder: str) -> DataFrame:
    t = raw_tables(spark, folder)
    resolved = ops.resolve_code_conflicts(
        ops.airport_code_mapping(t.airports, t.alpha_codes, t.numeric_codes))
    return ops.lookup_airport_names(t.flights, resolved).select(
        schemas.ID, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        "ORIGIN_AIRPORT_NORMALIZED", "DESTINATION_AIRPORT_NORMALIZED")


def enrich_geodata(spark: SparkSession, folder: str) -> DataFrame:
    t = raw_tables(spark, folder)
    out = ops.enrich_geodata(t.flights, t.airports, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    return out.select(schemas.ID, "ORIGIN_IATA_CODE", "ORIGIN_CITY", "ORIGIN_STATE",
                      "ORIGIN_LAT", "ORIGIN_LON", "DEST_IATA_CODE", "DESTINATION_CITY",
                      "DESTINATION_STATE", "DEST_LAT", "DEST_LON")


def write_cleaned_flights(spark: SparkSession, folder: str, output: str | None = None,
                          csv_output: str | None = None) -> DataFrame:
    """The cleaned table, written and read back. ``csv_output`` adds a headed
    delimited-text copy.

    Without ``output`` it has its place among the stored outputs and is written
    only if the input has changed; ``output`` is written anew every time."""
    if output is None:
        written = stored_output(spark, folder, "cleaned_flights", lambda: cleaned_flights(spark, folder))
    else:
        cleaned_flights(spark, folder).write.mode("overwrite").parquet(output)
        written = spark.read.parquet(output)
    if csv_output:
        export_csv(written, csv_output)
    return written


def clean_text_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The cleaning job from text files to a text file: ``<folder>/<table>.csv`` in,
    ``output`` out (replacing earlier contents), read back with its types."""
    t = load_raw_tables(spark, folder, "csv")
    cleaned = ops.clean_flights(t.flights, t.carriers, t.airports, t.alpha_codes, t.numeric_codes)
    export_csv(cleaned, output)
    return read_table(spark, output, cleaned.schema, fmt="csv")


def ingest_flight_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Add the flight records that have landed since the last run to the lasting
    cleaned table, each id once, and return that table."""
    table = lasting_path(spark, folder, "flight_feed")
    start_ingest(spark, f"{folder.rstrip('/')}/flight_records.parquet", raw_tables(spark, folder), table).awaitTermination()
    return ingested_flights(spark, table)


def sorted_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """The first cleaned flights by record id."""
    return cleaned_flights(spark, folder).orderBy(schemas.ID).limit(rows)


def zero_fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric column of the cleaned flights, with 0 for null."""
    cleaned = cleaned_flights(spark, folder)
    numeric = [f.name for f in cleaned.schema if isinstance(f.dataType, T.NumericType)]
    return cleaned.select(numeric).fillna(0)


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cleaning job; the result is the written table read back."""
    return write_cleaned_flights(spark, folder)


def repair_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned flights with numeric and other unknown airport codes traced back to
    their airports, written as a table that can stand in for the cleaned one."""
    t = raw_tables(spark, folder)
    return stored_output(spark, folder, "repaired_flights", lambda: ops.repair_codes(
        t.flights, t.carriers, t.airports, t.alpha_codes, t.numeric_codes))


def _imputed(spark, folder, preset):
    cleaned = cleaned_flights(spark, folder)
    model = MissingValueImputer(preset).fit(cleaned)
    return cleaned, model


def impute_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Preset A imputation of the cleaned flights."""
    cleaned, model = _imputed(spark, folder, "A")
    return model.transform(cleaned)


def impute_missing_values_leak_free(spark: SparkSession, folder: str) -> DataFrame:
    """Preset B: leaky columns dropped, the rest filled."""
    cleaned, model = _imputed(spark, folder, "B")
    return model.transform(cleaned)


def imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned column: preset A action, fill value and measured null count."""
    cleaned, model = _imputed(spark, folder, "A")
    return model.report(spark, [c for c in cleaned.columns if c != schemas.ID])


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, non_null, min, median, max, mean, std): one wide aggregate
    for the moments plus the exact-median rounds."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n::{c}"), F.min(c).cast("double").alias(f"min::{c}"),
                 F.max(c).cast("double").alias(f"max::{c}"), mean_of(df, c).alias(f"mean::{c}"),
                 F.stddev_samp(c).alias(f"std::{c}")]
    row = df.agg(*aggs).first()
    med = scanned_quantiles(df, columns, probs=(0.5,))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("non_null", T.LongType()),
        T.StructField("min", T.DoubleType()), T.StructField("median", T.DoubleType()),
        T.StructField("max", T.DoubleType()), T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType())])
    rows = [(c, row[f"n::{c}"], row[f"min::{c}"], med[c].get(0.5), row[f"max::{c}"],
             row[f"mean::{c}"], row[f"std::{c}"]) for c in columns]
    return spark.createDataFrame(rows, schema)


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact min, median, max, mean and std of every numeric cleaned column."""
    cleaned = cleaned_flights(spark, folder)
    cols = [f.name for f in cleaned.schema.fields
            if f.name != schemas.ID and schemas.is_numeric(f.dataType)]
    return numeric_summary(cleaned, cols)


PROJECT_FLIGHTS_SQL = """
SELECT record_id, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT,
       DESTINATION_AIRPORT, SCHEDULED_TIME, Flight_Status, CANCELLATION_REASON,
       AIR_SYSTEM_DELAY, SECURITY_DELAY, AIRLINE_DELAY, LATE_AIRCRAFT_DELAY,
       WEATHER_DELAY, DISTANCE
FROM flight_records"""

AIRPORT_CODE_MAPPING_SQL = f"WITH {CODE_MAPPING_CTE} SELECT * FROM code_mapping"

RESOLVED_CODES_SQL = f"WITH {CODE_MAPPING_CTE} SELECT * FROM resolved_codes"

AIRLINE_NAMES_SQL = """
SELECT f.record_id, f.AIRLINE, c.AIRLINE AS AIRLINE_NAME
FROM flight_records f LEFT JOIN carriers c ON f.AIRLINE = c.IATA_CODE"""

AIRPORT_NAME_LOOKUP_SQL = f"""
WITH {CODE_MAPPING_CTE}
SELECT f.record_id, f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT,
       ro.airport_name AS ORIGIN_AIRPORT_NORMALIZED, rd.airport_name AS DESTINATION_AIRPORT_NORMALIZED
FROM flight_records f
LEFT JOIN resolved_codes ro ON f.ORIGIN_AIRPORT = ro.code
LEFT JOIN resolved_codes rd ON f.DESTINATION_AIRPORT = rd.code"""

GEODATA_SQL = """
SELECT f.record_id, ao.IATA_CODE AS ORIGIN_IATA_CODE, ao.CITY AS ORIGIN_CITY,
       ao.STATE AS ORIGIN_STATE, ao.LATITUDE AS ORIGIN_LAT, ao.LONGITUDE AS ORIGIN_LON,
       ad.IATA_CODE AS DEST_IATA_CODE, ad.CITY AS DESTINATION_CITY,
       ad.STATE AS DESTINATION_STATE, ad.LATITUDE AS DEST_LAT, ad.LONGITUDE AS DEST_LON
FROM flight_records f
LEFT JOIN airport_master ao ON f.ORIGIN_AIRPORT = ao.IATA_CODE
LEFT JOIN airport_master ad ON f.DESTINATION_AIRPORT = ad.IATA_CODE"""

CLEANED_FLIGHTS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

_REPAIRED_CTE = CLEANED_CTE.replace("FROM flight_records f", "FROM repaired f").replace(
    "f.ORIGIN_AIRPORT AS ORIGIN_AIRPORT_CODE, f.DESTINATION_AIRPORT AS", "f.origin AS ORIGIN_AIRPORT_CODE, f.destination AS")

REPAIRED_FLIGHTS_SQL = f"""
WITH listed AS (
    SELECT code, description FROM alpha_codes UNION ALL SELECT CAST(code AS VARCHAR), description FROM numeric_codes),
names AS (
    SELECT code, lower(regexp_replace(regexp_replace(description, '^(?s:.+?), [A-Za-z]{{2}}: ', ''),
                                      '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g')) AS name
    FROM listed WHERE description IS NOT NULL AND code NOT IN (SELECT IATA_CODE FROM airport_master)),
traced AS (
    SELECT code, min(IATA_CODE) AS airport FROM names JOIN airport_master
      ON name = lower(regexp_replace(AIRPORT, '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g'))
    GROUP BY code HAVING count(DISTINCT IATA_CODE) = 1),
repaired AS (
    SELECT f.* REPLACE (coalesce(o.airport, f.ORIGIN_AIRPORT) AS ORIGIN_AIRPORT,
                        coalesce(d.airport, f.DESTINATION_AIRPORT) AS DESTINATION_AIRPORT),
           f.ORIGIN_AIRPORT AS origin, f.DESTINATION_AIRPORT AS destination
    FROM flight_records f LEFT JOIN traced o ON f.ORIGIN_AIRPORT = o.code LEFT JOIN traced d ON f.DESTINATION_AIRPORT = d.code),
{_REPAIRED_CTE}
SELECT * FROM cleaned"""

IMPUTED_FLIGHTS_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"

IMPUTED_LEAK_FREE_SQL = f"""
WITH {IMPUTED_CTE}
SELECT record_id, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT,
       DESTINATION_AIRPORT, SCHEDULED_TIME, Flight_Status, DISTANCE, ORIGIN_AIRPORT_CODE,
       DESTINATION_AIRPORT_CODE, ORIGIN_AIRPORT_NORMALIZED, DESTINATION_AIRPORT_NORMALIZED,
       ORIGIN_CITY, ORIGIN_STATE, ORIGIN_LAT, ORIGIN_LON, DESTINATION_CITY, DESTINATION_STATE,
       DEST_LAT, DEST_LON
FROM imputed"""

_NUMERIC_CLEANED = ["MONTH", "DAY", "FLIGHT_NUMBER", "SCHEDULED_TIME", "Flight_Status",
                    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY",
                    "WEATHER_DELAY", "DISTANCE", "ORIGIN_LAT", "ORIGIN_LON", "DEST_LAT", "DEST_LON"]

COLUMN_STATS_SQL = f"WITH {CLEANED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, CAST(max({c}) AS DOUBLE) AS max, "
    f"avg({c}) AS mean, stddev_samp({c}) AS std FROM cleaned"
    for c in _NUMERIC_CLEANED)

_REPORT_ROWS = (
    [("AIRLINE_NAME", "dropped", "NULL")]
    + [(c, "filled_0", "'0'") for c in schemas.DELAY_COLUMNS]
    + [("CANCELLATION_REASON", "filled_N", "'N'")]
    + [("ORIGIN_LAT", "geo_imputed", "CAST(fills.o_lat AS VARCHAR)"),
       ("ORIGIN_LON", "geo_imputed", "CAST(fills.o_lon AS VARCHAR)"),
       ("DEST_LAT", "geo_imputed", "CAST(fills.d_lat AS VARCHAR)"),
       ("DEST_LON", "geo_imputed", "CAST(fills.d_lon AS VARCHAR)")]
    + [(c, "text_imputed", "'UNKNOWN'") for c in schemas.TEXT_FILL_COLUMNS]
    + [("SCHEDULED_TIME", "single_impute", "CAST(fills.sched AS VARCHAR)")]
    + [(c, "complete", "NULL") for c in
       ["MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        "Flight_Status", "DISTANCE", "ORIGIN_AIRPORT_CODE", "DESTINATION_AIRPORT_CODE"]]
)

IMPUTATION_REPORT_SQL = f"WITH {CLEANED_CTE}{FILLS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{a}' AS action, {v} AS fill_value, "
    f"(SELECT CAST(count(*) - count({c}) AS BIGINT) FROM cleaned) AS null_count FROM fills"
    for c, a, v in _REPORT_ROWS)

