"""Cleaning: project the feed, unify airport codes, attach names and geodata.

The fact table is only ever joined to bounded dimensions (carriers, the
resolved code map, the airport master), so the whole cleaning plan is one
scan of the flights with broadcast hash joins and no shuffle of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.functions.text import normalize_name
from aeroprism.operators.joins import bounded_broadcast

CLEANED_COLUMNS = [
    schemas.ID, *schemas.FLIGHT_COLUMNS, "AIRLINE_NAME",
    "ORIGIN_AIRPORT_CODE", "DESTINATION_AIRPORT_CODE",
    "ORIGIN_AIRPORT_NORMALIZED", "DESTINATION_AIRPORT_NORMALIZED",
    "ORIGIN_IATA_CODE", "ORIGIN_CITY", "ORIGIN_STATE", "ORIGIN_LAT", "ORIGIN_LON",
    "DEST_IATA_CODE", "DESTINATION_CITY", "DESTINATION_STATE", "DEST_LAT", "DEST_LON",
]


def project_flights(flights: DataFrame, keep_id: bool = True) -> DataFrame:
    """The sixteen flight columns later stages use (plus the record id).

    A missing required column raises ``ValueError``; extra columns are dropped.
    """
    need = ([schemas.ID] if keep_id else []) + schemas.FLIGHT_COLUMNS
    missing = [c for c in need if c not in flights.columns]
    if missing:
        raise ValueError(f"flight table lacks required columns: {missing}")
    return flights.select(*need)


def airport_code_mapping(airports: DataFrame, alpha_codes: DataFrame,
                         numeric_codes: DataFrame) -> DataFrame:
    """Distinct (code, normalized name) pairs over the three code sources.

    Sources are numbered in priority order (1 master list, 2 alphabetic list,
    3 numeric list); ``first_source`` is the smallest source of each pair.
    Null names are ignored; codes compare exactly.
    """
    sources = [
        airports.select(F.col("IATA_CODE").alias("code"), F.col("AIRPORT").alias("name"),
                        F.lit(1).alias("source")),
        alpha_codes.select(F.col("code").cast("string").alias("code"),
                           F.col("description").alias("name"), F.lit(2).alias("source")),
        numeric_codes.select(F.col("code").cast("string").alias("code"),
                             F.col("description").alias("name"), F.lit(3).alias("source")),
    ]
    union = sources[0].unionByName(sources[1]).unionByName(sources[2])
    return (union.where(F.col("name").isNotNull())
                 .select("code", normalize_name("name").alias("airport_name"), "source")
                 .groupBy("code", "airport_name")
                 .agg(F.min("source").cast("int").alias("first_source")))


def resolve_code_conflicts(mapping: DataFrame) -> DataFrame:
    """One name per code: the pair from the latest source wins, then the
    greatest name in code-point order."""
    best = F.max(F.struct("first_source", "airport_name"))
    return (mapping.groupBy("code")
                   .agg(best["airport_name"].alias("airport_name")))


def join_airline_names(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add AIRLINE_NAME by exact carrier code; unknown carriers get null."""
    names = bounded_broadcast(carriers.select(
        F.col("IATA_CODE").alias("_carrier_code"), F.col("AIRLINE").alias("AIRLINE_NAME")))
    return (flights.join(names, flights["AIRLINE"] == names["_carrier_code"], "left")
                   .drop("_carrier_code"))


def add_role_codes(flights: DataFrame) -> DataFrame:
    """Keep copies of the raw codes for the geodata joins."""
    return flights.withColumns({
        "ORIGIN_AIRPORT_CODE": F.col("ORIGIN_AIRPORT"),
        "DESTINATION_AIRPORT_CODE": F.col("DESTINATION_AIRPORT"),
    })


def lookup_airport_names(flights: DataFrame, resolved: DataFrame) -> DataFrame:
    """Origin and destination codes -> resolved normalized airport names."""
    side = bounded_broadcast(resolved.select("code", "airport_name"))
    o = side.select(F.col("code").alias("_o_code"),
                    F.col("airport_name").alias("ORIGIN_AIRPORT_NORMALIZED"))
    d = side.select(F.col("code").alias("_d_code"),
                    F.col("airport_name").alias("DESTINATION_AIRPORT_NORMALIZED"))
    out = flights.join(o, flights["ORIGIN_AIRPORT"] == o["_o_code"], "left")
    out = out.join(d, out["DESTINATION_AIRPORT"] == d["_d_code"], "left")
    return out.drop("_o_code", "_d_code")


def enrich_geodata(flights: DataFrame, airports: DataFrame,
                   origin_key: str = "ORIGIN_AIRPORT_CODE",
                   dest_key: str = "DESTINATION_AIRPORT_CODE") -> DataFrame:
    """City, state and coordinates of both ends, matched on the raw codes."""
    geo = bounded_broadcast(airports.select(
        "IATA_CODE", "CITY", "STATE", "LATITUDE", "LONGITUDE"))
    o = geo.select(F.col("IATA_CODE").alias("ORIGIN_IATA_CODE"),
                   F.col("CITY").alias("ORIGIN_CITY"), F.col("STATE").alias("ORIGIN_STATE"),
                   F.col("LATITUDE").alias("ORIGIN_LAT"), F.col("LONGITUDE").alias("ORIGIN_LON"))
    d = geo.select(F.col("IATA_CODE").alias("DEST_IATA_CODE"),
                   F.col("CITY").alias("DESTINATION_CITY"),
                   F.col("STATE").alias("DESTINATION_STATE"),
                   F.col("LATITUDE").alias("DEST_LAT"), F.col("LONGITUDE").alias("DEST_LON"))
    out = flights.join(o, flights[origin_key] == o["ORIGIN_IATA_CODE"], "left")
    return out.join(d, out[dest_key] == d["DEST_IATA_CODE"], "left")


def traced_codes(airports: DataFrame, alpha_codes: DataFrame, numeric_codes: DataFrame) -> DataFrame:
    """``(code, airport_code)`` for codes that the master list lacks but whose names lead to one airport.

    The code lists' names count without a beginning like 'City, ST: '. A code whose
    names fit no airport or several is left out.
    """
    lists = alpha_codes.select("code", "description").union(numeric_codes.select("code", "description"))
    name = F.regexp_replace("description", r"^(?s:.+?), [A-Za-z]{2}: ", "")
    named = lists.select("code", normalize_name(name).alias("airport_name")).where(F.col("airport_name").isNotNull())
    known = airports.select(F.col("IATA_CODE").alias("airport_code"), normalize_name("AIRPORT").alias("airport_name"))
    found = named.join(airports.select(F.col("IATA_CODE").alias("code")), "code", "left_anti").join(known, "airport_name")
    return (found.groupBy("code").agg(F.countDistinct("airport_code").alias("n"), F.min("airport_code").alias("airport_code"))
            .where("n = 1").drop("n"))


def repair_codes(flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                 alpha_codes: DataFrame, numeric_codes: DataFrame) -> DataFrame:
    """The cleaning plan with unknown airport codes traced back to their airports.

    ``ORIGIN_AIRPORT_CODE`` and ``DESTINATION_AIRPORT_CODE`` keep the codes as delivered.
    """
    traced = bounded_broadcast(traced_codes(airports, alpha_codes, numeric_codes))
    rows = project_flights(flights)
    for role in ("ORIGIN", "DESTINATION"):
        side = traced.select(F.col("code").alias(f"{role}_traced"), F.col("airport_code").alias(f"{role}_found"))
        rows = rows.join(side, rows[f"{role}_AIRPORT"] == side[f"{role}_traced"], "left").withColumns({
            f"{role}_delivered": F.col(f"{role}_AIRPORT"),
            f"{role}_AIRPORT": F.coalesce(f"{role}_found", f"{role}_AIRPORT")})
    out = _attach_names_and_places(rows, carriers, airports, alpha_codes, numeric_codes)
    return out.withColumns({f"{role}_AIRPORT_CODE": F.col(f"{role}_delivered") for role in ("ORIGIN", "DESTINATION")}).select(
        *CLEANED_COLUMNS)


def clean_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame,
                  alpha_codes: DataFrame, numeric_codes: DataFrame) -> DataFrame:
    """Whole cleaning plan: project, airline names, code lookup, geodata."""
    return _attach_names_and_places(project_flights(flights), carriers, airports, alpha_codes, numeric_codes).select(
        *CLEANED_COLUMNS)


def _attach_names_and_places(projected: DataFrame, carriers: DataFrame, airports: DataFrame,
                             alpha_codes: DataFrame, numeric_codes: DataFrame) -> DataFrame:
    resolved = resolve_code_conflicts(
        airport_code_mapping(airports, alpha_codes, numeric_codes))
    return (projected
            .transform(lambda df: join_airline_names(df, carriers))
            .transform(add_role_codes)
            .transform(lambda df: lookup_airport_names(df, resolved))
            .transform(lambda df: enrich_geodata(df, airports)))
