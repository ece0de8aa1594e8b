"""Table readers with declared schemas.

Every reader checks that the file holds the required columns (a missing one is
an error, never a silent column of nulls), then casts to the declared type.
Airport codes are always text: numeric code lists are cast to their decimal
text so that they match the codes written in the flight feed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with a header row, every column as text, values unchanged.

    Nothing between two delimiters is null, a pair of quotes an empty text.
    Quoted values may hold delimiters, doubled quotes and line breaks, so a file
    is read by one task; large tables should come in many files.
    """
    empty = uuid.uuid4().hex  # what stands for an empty text until it is put back; no value equals it
    raw = spark.read.options(header="true", multiLine="true", escape='"', emptyValue=empty, inferSchema="false",
                             ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    columns = {c: F.col(f"`{c}`") for c in raw.columns}
    return raw.select(*(F.when(v != empty, v).when(v == empty, "").alias(c) for c, v in columns.items()))


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return read_delimited(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               required: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return the declared columns with the declared types.

    ``required`` lists the columns that must exist (default: all declared);
    declared but optional columns that are absent come back as nulls. Extra
    columns in the file are dropped. For ``fmt='csv'`` the header row names
    the columns; a text that isn't a value of the declared type is an error.
    """
    raw = _read(spark, path, fmt)
    required = list(required) if required is not None else schema.fieldNames()
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path}: required columns missing: {missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_flight_records(spark, path, fmt="parquet", required=None):
    """Raw flight feed; the sixteen cleaning columns and the id are required."""
    need = required if required is not None else [schemas.ID, *schemas.FLIGHT_COLUMNS]
    return read_table(spark, path, schemas.FLIGHT_RECORDS, need, fmt)


def read_carriers(spark, path, fmt="parquet"):
    return read_table(spark, path, schemas.CARRIERS, fmt=fmt)


def read_airport_master(spark, path, fmt="parquet"):
    return read_table(spark, path, schemas.AIRPORT_MASTER, fmt=fmt)


def read_code_list(spark, path, code_col: str = "code", name_col: str = "description",
                   fmt: str = "parquet") -> DataFrame:
    """A two-column code list as (code string, description string).

    Integral codes are written in plain decimal; any other type is cast to text.
    In text files the first two columns count, whatever their headers.
    """
    raw = _read(spark, path, fmt)
    if fmt == "csv" and len(raw.columns) > 1:
        code_col, name_col = raw.columns[:2]
    missing = [c for c in (code_col, name_col) if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: required columns missing: {missing}")
    return raw.select(
        F.col(code_col).cast("string").alias("code"),
        F.col(name_col).cast("string").alias("description"),
    )


def read_flight_scores(spark, path, fmt="parquet"):
    return read_table(spark, path, schemas.FLIGHT_SCORES, fmt=fmt)


@dataclass
class RawTables:
    """The five raw tables of the cleaning job (plus stored model scores)."""

    flights: DataFrame
    carriers: DataFrame
    airports: DataFrame
    alpha_codes: DataFrame
    numeric_codes: DataFrame


def load_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Read ``<folder>/<table>.<fmt>`` for the five raw flight tables."""
    base = folder.rstrip("/")
    return RawTables(
        flights=read_flight_records(spark, f"{base}/flight_records.{fmt}", fmt),
        carriers=read_carriers(spark, f"{base}/carriers.{fmt}", fmt),
        airports=read_airport_master(spark, f"{base}/airport_master.{fmt}", fmt),
        alpha_codes=read_code_list(spark, f"{base}/alpha_codes.{fmt}", fmt=fmt),
        numeric_codes=read_code_list(spark, f"{base}/numeric_codes.{fmt}", fmt=fmt),
    )
