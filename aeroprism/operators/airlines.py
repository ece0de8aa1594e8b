"""Airline statistics and the airline features they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroprism.operators.joins import bounded_broadcast


def airline_stats(flights: DataFrame, label: str = "Flight_Status",
                  key: str = "AIRLINE") -> DataFrame:
    """Mean label and labelled-row count per carrier code (null codes left out).

    A hash aggregate with map-side combine: a carrier holding a large share
    of all flights is reduced inside each task before the shuffle.
    """
    return (flights.where(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.avg(label).alias("airline_cancellation_rate"),
                        F.count(label).alias("airline_flight_count")))


def with_airline_names(stats: DataFrame, carriers: DataFrame, key: str = "AIRLINE") -> DataFrame:
    names = bounded_broadcast(carriers.select(F.col("IATA_CODE").alias("_code"),
                                              F.col("AIRLINE").alias("AIRLINE_NAME")))
    return (stats.join(names, stats[key] == names["_code"], "left").drop("_code")
                 .select(key, "AIRLINE_NAME", "airline_cancellation_rate", "airline_flight_count"))


def add_airline_features(flights: DataFrame, stats: DataFrame, key: str = "AIRLINE") -> DataFrame:
    """Join the airline statistics; an unseen carrier gets the unweighted mean
    of the carrier rates and a count of 1."""
    mean_rate = stats.agg(F.avg("airline_cancellation_rate")).first()[0]
    side = bounded_broadcast(stats.select(
        F.col(key).alias("_airline"), "airline_cancellation_rate", "airline_flight_count"))
    out = flights.join(side, flights[key] == side["_airline"], "left").drop("_airline")
    return out.withColumns({
        "airline_cancellation_rate": F.coalesce(
            "airline_cancellation_rate", F.lit(mean_rate).cast("double")),
        "airline_flight_count": F.coalesce("airline_flight_count", F.lit(1)).cast("long"),
    })
