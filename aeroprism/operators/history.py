"""What was known of a group before a day: running totals over two clocks.

A record counts from the day on which it was loaded, and is asked for by the day
of its own event. Both meet in one small table per group and day, so no record
is ever joined to the records before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroprism.operators.joins import bounded_broadcast


def prior_rates(records: DataFrame, key: str, day: str, loaded: str, label: str, prefix: str) -> DataFrame:
    """``records`` with ``<prefix>_prior_flights`` and ``<prefix>_prior_rate``.

    They count the other records of the same ``key`` whose ``loaded`` date is
    before this record's ``day``, and the share of them with label 1. The count
    is 0 and the rate null where there is none, or where the key is null. Each
    record must occur once.
    """
    known = records.where(F.col(key).isNotNull())
    hit = F.when(F.col(label) == 1, 1).otherwise(0)
    loads = known.groupBy(key, F.col(loaded).alias("at_")).agg(F.count("*").alias("n_"), F.sum(hit).alias("hits_"))
    asked = known.groupBy(key, F.col(day).alias("at_")).agg(F.lit(0).cast("long").alias("n_"), F.lit(0).cast("long").alias("hits_"))
    each = loads.unionByName(asked).groupBy(key, "at_").agg(F.sum("n_").alias("n_"), F.sum("hits_").alias("hits_"))
    # At most one row per day that occurs, however many records a key has.
    before = Window.partitionBy(key).orderBy("at_").rowsBetween(Window.unboundedPreceding, -1)
    totals = each.select(F.col(key).alias("key_"), "at_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"),
                         F.coalesce(F.sum("hits_").over(before), F.lit(0)).alias("hits_before_"))
    found = records.join(bounded_broadcast(totals), (F.col(key) == F.col("key_")) & (F.col(day) == F.col("at_")), "left")
    own = F.when(F.col(loaded) < F.col(day), 1).otherwise(0)  # a record is no history of its own
    n = F.coalesce(F.col("before_") - own, F.lit(0)).cast("long")
    hits = F.col("hits_before_") - own * hit
    return found.select(*records.columns, n.alias(f"{prefix}_prior_flights"),
                        F.when(n > 0, hits / n).alias(f"{prefix}_prior_rate"))
