"""Readers with declared schemas, and delimited-text export."""

from aeroprism.sources.tables import (
    RawTables,
    load_raw_tables,
    read_airport_master,
    read_carriers,
    read_code_list,
    read_delimited,
    read_flight_records,
    read_flight_scores,
    read_table,
)
from aeroprism.sources.sinks import export_csv

__all__ = [
    "RawTables", "load_raw_tables", "read_airport_master", "read_carriers",
    "read_code_list", "read_flight_records", "read_flight_scores", "read_table",
    "export_csv", "read_delimited",
]
