"""Join helpers: broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (carriers, airports, code lists, fitted lookup tables) are
# broadcast when they hold at most this many rows; larger ones are joined with
# a shuffle so that executors never receive an unbounded hash table.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``limit``, else ``df``.

    The count runs on the small side only. Above the limit the join falls back
    to a shuffle join that adaptive execution may still convert.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
