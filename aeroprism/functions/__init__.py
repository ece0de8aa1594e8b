"""Column-level helpers, all built from Spark SQL expressions (no Python UDFs)."""

from aeroprism.functions.calendar import (
    day_of_week,
    flight_date,
    is_weekend,
    month_name,
    season,
)
from aeroprism.functions.text import normalize_name, same_value_flag

__all__ = [
    "day_of_week", "flight_date", "is_weekend", "month_name", "season",
    "normalize_name", "same_value_flag",
]
