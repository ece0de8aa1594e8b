"""Exact running sums and ranks without an unpartitioned window.

A window ordered over a whole class (98% of the rows) would run in one task.
Instead rows are put into ordered buckets (a monotone function of the sort
key), bucket totals are prefix-summed over the small (group, bucket) table,
and only the rows inside one bucket are sorted together. Buckets of a hash
key or of a score range spread any class evenly over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroprism.operators.joins import bounded_broadcast

HASH_BUCKET_BITS = 16
SCORE_BUCKETS = 1 << 16


def hash_bucket(key_col: str, bits: int = HASH_BUCKET_BITS):
    """Top ``bits`` bits of a signed 64-bit key: monotone in the key."""
    return F.shiftright(F.col(key_col), 64 - bits).cast("int")


def score_bucket(score_col: str, buckets: int = SCORE_BUCKETS):
    """Equal-width buckets of a score in [0, 1], monotone in the score."""
    return F.least(F.greatest(F.floor(F.col(score_col) * buckets), F.lit(0)),
                   F.lit(buckets - 1)).cast("int")


def bucket_offsets(df: DataFrame, group_cols: list[str], bucket_col: str,
                   value_cols: list[str]) -> DataFrame:
    """Per (group, bucket): the sum of each value over all earlier buckets."""
    totals = df.groupBy(*group_cols, bucket_col).agg(
        *[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    earlier = (Window.partitionBy(*group_cols).orderBy(bucket_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    return totals.select(*group_cols, bucket_col, *[
        F.coalesce(F.sum(f"_bt_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
        for v in value_cols] + [F.col(f"_bt_{v}") for v in value_cols])


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 bucket, value_cols: list[str]) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over the group's rows up to and
    including this row in ``order_cols`` order. ``bucket`` must be a column
    expression that never decreases along that order."""
    with_b = df.withColumn("_bucket", bucket)
    offsets = bounded_broadcast(bucket_offsets(with_b, group_cols, "_bucket", value_cols)
                                .drop(*[f"_bt_{v}" for v in value_cols]))
    joined = with_b.join(offsets, [*group_cols, "_bucket"])
    inside = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.withColumns({f"cum_{v}": F.col(f"_off_{v}") + F.sum(v).over(inside)
                              for v in value_cols})
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def exact_rank(df: DataFrame, group_cols: list[str], key_col: str, tie_cols: list[str],
               bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row within its group when
    ordered by (``key_col``, ``tie_cols``). ``key_col`` is a 64-bit hash."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_sums(ones, group_cols, [key_col, *tie_cols], hash_bucket(key_col, bits),
                          ["_one"])
    return ranked.withColumn("_rank", F.col("cum__one") - 1).drop("_one", "cum__one")
