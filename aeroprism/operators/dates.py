"""Calendar features from a month and a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroprism.functions.calendar import (
    DEFAULT_YEAR,
    day_of_week,
    flight_date,
    is_weekend,
    season,
)


def default_year(df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add ``YEAR`` when the table has none (the feed keeps no year)."""
    if "YEAR" in df.columns:
        return df
    return df.withColumn("YEAR", F.lit(year).cast("int"))


def add_date_features(df: DataFrame, year: int = DEFAULT_YEAR, use_year_column: bool = False,
                      keep_date: bool = False) -> DataFrame:
    """YEAR, DAY_OF_WEEK (Monday 0), SEASON and IS_WEEKEND; optionally DATE.

    The date is built with ``year`` (default 2020, a leap year, since the feed
    has none); ``use_year_column`` takes the YEAR column instead. An invalid
    month and day fails the query.
    """
    out = default_year(df, year)
    y = F.col("YEAR") if use_year_column else year
    out = out.withColumn("DATE", flight_date("MONTH", "DAY", y))
    out = out.withColumns({
        "DAY_OF_WEEK": day_of_week("DATE"),
        "SEASON": season("MONTH"),
    }).withColumn("IS_WEEKEND", is_weekend("DAY_OF_WEEK"))
    return out if keep_date else out.drop("DATE")
