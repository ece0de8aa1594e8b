"""Declared schemas of the raw flight tables and the flight column preset."""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("FLIGHT_NUMBER", T.IntegerType()),
    T.StructField("TAIL_NUMBER", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("SCHEDULED_DEPARTURE", T.IntegerType()),
    T.StructField("SCHEDULED_TIME", T.DoubleType()),
    T.StructField("DEPARTURE_DELAY", T.DoubleType()),
    T.StructField("ARRIVAL_DELAY", T.DoubleType()),
    T.StructField("DIVERTED", T.IntegerType()),
    T.StructField("Flight_Status", T.IntegerType()),
    T.StructField("CANCELLATION_REASON", T.StringType()),
    T.StructField("AIR_SYSTEM_DELAY", T.DoubleType()),
    T.StructField("SECURITY_DELAY", T.DoubleType()),
    T.StructField("AIRLINE_DELAY", T.DoubleType()),
    T.StructField("LATE_AIRCRAFT_DELAY", T.DoubleType()),
    T.StructField("WEATHER_DELAY", T.DoubleType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CARRIERS = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRLINE", T.StringType()),
])

AIRPORT_MASTER = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
])

# Code lists are (code, name) pairs; codes are always read as text so that
# five-digit numeric codes keep matching the flight feed.
CODE_LIST = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
])

FLIGHT_SCORES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("probability", T.DoubleType()),
])

# The sixteen flight columns that the cleaning job keeps, in order.
FLIGHT_COLUMNS = [
    "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_TIME",
    "Flight_Status", "CANCELLATION_REASON",
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY", "DISTANCE",
]

ID = "record_id"
LABEL = "Flight_Status"

DELAY_COLUMNS = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Text columns filled with 'UNKNOWN' by the imputer (preset A).
TEXT_FILL_COLUMNS = [
    "ORIGIN_IATA_CODE", "DEST_IATA_CODE", "DESTINATION_CITY", "DESTINATION_STATE",
    "ORIGIN_CITY", "ORIGIN_STATE", "ORIGIN_AIRPORT_NORMALIZED",
    "DESTINATION_AIRPORT_NORMALIZED", "TAIL_NUMBER",
]

# Columns that reveal the label: join keys, delay causes and the reason.
LEAKY_COLUMNS = ["ORIGIN_IATA_CODE", "DEST_IATA_CODE", *DELAY_COLUMNS, "CANCELLATION_REASON"]

# Model inputs that are one-hot encoded.
CATEGORICAL_FEATURES = ["AIRLINE", "ORIGIN_IMPORTANCE", "DEST_IMPORTANCE", "SEASON"]


def short_type(data_type: T.DataType) -> str:
    """SQL short form of a Spark type ('bigint', 'int', 'double', ...)."""
    name = data_type.simpleString()
    return {"timestamp_ntz": "timestamp"}.get(name, name)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.StringType)
