"""Exact quantiles without sending a whole column through one task.

Values are first reduced to (value, count) pairs, so heavy ties cost nothing.
For each target rank the candidate value range is then narrowed by rounds of
approximate bucket bounds over the distinct values still in range, until at
most ``distinct_limit`` distinct values remain; only those are sorted. Every
round is a filtered aggregate; only per-target bounds reach the driver.

Quantiles interpolate linearly at position (n - 1) * p of the sorted values,
so 1, 2, 3, 10 give 1.75, 2.5 and 4.75 for the quartiles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)


def to_long(df: DataFrame, columns: list[str], name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """(column_name, value double) rows for the given numeric columns."""
    if not columns:
        raise ValueError("no columns to unpivot")
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([], columns, name_col, value_col)


def exact_quantiles(long_df: DataFrame, key: str, value: str, probs, distinct_limit: int = 1_000_000,
                    buckets: int = 100, count: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``key``.

    Returns (key, p, quantile) for every key with at least one non-null value.
    ``count`` names a column that says how often each row's value occurs.
    """
    out = [(k, p, low + frac * (high - low)) for k, p, low, high, frac in
           _neighbours(long_df, key, value, probs, distinct_limit, buckets, count)]
    schema = T.StructType([T.StructField(key, long_df.schema[key].dataType), T.StructField("p", T.DoubleType()),
                           T.StructField("quantile", T.DoubleType())])
    return long_df.sparkSession.createDataFrame(out, schema)


def _neighbours(long_df: DataFrame, key: str, value: str, probs, distinct_limit: int = 1_000_000,
                buckets: int = 100, count: str | None = None) -> list[tuple]:
    """(key, p, lower value, upper value, way between them) of each quantile."""
    spark = long_df.sparkSession
    probs = [float(p) for p in probs]
    vals = (long_df.where(F.col(value).isNotNull())
                   .groupBy(key, value).agg((F.sum(count) if count else F.count(F.lit(1))).alias("_cnt"))
                   .persist())
    sizes = vals.groupBy(key).agg(F.sum("_cnt").alias("_n"),
                                  F.count(F.lit(1)).alias("_d")).collect()
    key_type = long_df.schema[key].dataType

    targets = {}      # (key, rank) -> (low, high, below, distinct)
    plan = []         # (key, p, lo_rank, hi_rank, frac)
    for row in sizes:
        k, n, d = row[key], row["_n"], row["_d"]
        for p in probs:
            pos = (n - 1) * p
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            plan.append((k, p, lo, hi, pos - lo))
            for r in (lo, hi):
                targets.setdefault((k, r), (float("-inf"), float("inf"), 0, d))

    key_field, below_field = T.StructField(key, key_type), T.StructField("_below", T.LongType())
    span_schema = T.StructType([key_field, below_field, T.StructField("_low", T.DoubleType()),
                                T.StructField("_high", T.DoubleType())])
    rank_schema = T.StructType([key_field, below_field, T.StructField("_rank", T.LongType())])

    def candidates(items):
        """Values still in range. Ranks of a key that share a range share its rows;
        ranges never overlap, so the number of rows below tells them apart."""
        spans = {(k, below, lo, hi) for (k, _), (lo, hi, below, _) in items}
        joined = vals.join(F.broadcast(spark.createDataFrame(list(spans), span_schema)), key)
        return joined.where((F.col(value) >= F.col("_low")) & (F.col(value) <= F.col("_high")))

    def holding_ranks(counted, items, order):
        """Rows of ``counted`` in which the ranks lie, ``_prev`` rows of the range being before them."""
        ranks = spark.createDataFrame([(k, below, r) for (k, r), (_, _, below, _) in items], rank_schema)
        cum = F.sum("_cnt").over(Window.partitionBy(key, "_below").orderBy(order))
        return (counted.withColumn("_prev", F.col("_below") + cum - F.col("_cnt"))
                       .join(F.broadcast(ranks), [key, "_below"])
                       .where((F.col("_prev") <= F.col("_rank")) & (F.col("_rank") < F.col("_prev") + F.col("_cnt")))
                       .collect())

    split_probs = [i / buckets for i in range(1, buckets)]
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    # How many bounds are smaller than the value, by binary search.
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_bounds", at + step - 1) < F.col(value), at + step).otherwise(at))
    # Distinct values count once here, so every round splits the range.
    while big := [(t, s) for t, s in targets.items() if s[3] > distinct_limit]:
        cand = candidates(big)
        bounds = cand.groupBy(key, "_below").agg(
            F.percentile_approx(value, split_probs, 10 * buckets).alias("_bounds"))
        stats = (cand.join(F.broadcast(bounds), [key, "_below"])
                     .groupBy(key, "_below", bucket.alias("_bucket")).agg(
                         F.sum("_cnt").alias("_cnt"), F.count(F.lit(1)).alias("_distinct"),
                         F.min(value).alias("_vmin"), F.max(value).alias("_vmax")))
        for row in holding_ranks(stats, big, "_bucket"):
            targets[row[key], row["_rank"]] = (row["_vmin"], row["_vmax"], row["_prev"], row["_distinct"])

    every = list(targets.items())
    found = holding_ranks(candidates(every), every, value) if every else []
    vals.unpersist()
    at = {(row[key], row["_rank"]): row[value] for row in found}
    return [(k, p, at[(k, lo)], at[(k, hi)], frac) for k, p, lo, hi, frac in plan]


def column_quantiles(df: DataFrame, columns: list[str], probs=QUARTILES,
                     **kwargs) -> dict[str, dict[float, float]]:
    """{column: {p: exact quantile}} for numeric columns of ``df`` (fitted state)."""
    if not columns:
        return {}
    res = exact_quantiles(to_long(df, columns), "column_name", "value", probs, **kwargs)
    out: dict[str, dict[float, float]] = {c: {} for c in columns}
    for row in res.collect():
        out[row["column_name"]][row["p"]] = row["quantile"]
    return out


def scanned_quantiles(df: DataFrame, columns: list[str], probs=QUARTILES,
                      accuracy: int = 10_000) -> dict[str, dict[float, float]]:
    """As :func:`column_quantiles`, for tables with very many distinct values.

    A first scan finds approximate bounds around each quantile. In a second one,
    all values between two such ranges count as one, which keeps every rank, so
    that only values close to a quantile are shuffled. A column whose bounds
    turn out to miss a quantile is done again over all of its values.
    """
    if not columns:
        return {}
    probs, spread = sorted(float(p) for p in probs), 5 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-spread, spread)]
    wide = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    sizes = wide.agg(*[F.count(c).alias(c) for c in wide.columns],
                     *[F.percentile_approx(c, edges, accuracy).alias(f"{c}_at") for c in wide.columns]).first()
    coarse, gaps = [], {}
    for c in wide.columns:
        value, at = F.col(c), sizes[f"{c}_at"]
        if sizes[c] * spread < 2:
            coarse.append(value)
            continue
        kept, gap = F.when(value.isNull(), None), -math.inf
        gaps[c] = {gap}
        for low, high in zip(at[::2], at[1::2]):
            kept = kept.when(value < low, F.lit(gap)).when(value <= high, value)
            gap = math.nextafter(high, math.inf)
            gaps[c].add(gap)
        coarse.append(kept.otherwise(F.lit(gap)).alias(c))
    out: dict[str, dict[float, float]] = {c: {} for c in columns}
    missed = set()
    for name, p, low, high, way in _neighbours(to_long(wide.select(*coarse), wide.columns), "column_name", "value", probs):
        column = columns[int(name[1:])]
        out[column][p] = low + way * (high - low)
        if gaps.get(name, set()) & {low, high}:
            missed.add(column)
    return out | column_quantiles(df, sorted(missed), probs)
