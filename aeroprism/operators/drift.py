"""How far each period's rows depart from all earlier ones, column by column.

Every column is reduced to one row per distinct value with its count in each
period, in one pass for all periods. Numbers are compared by the largest gap between
the two distribution functions, from running sums over ordered buckets, so that
no column is sorted in one task; texts by half the summed differences of their
values' shares. Both lie between 0 (alike) and 1 (nothing in common).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.operators.ranking import running_sums
from aeroprism.session import persist

VALUE_BUCKETS = 256


def _period_counts(df: DataFrame, period: str, periods: list, columns: list[str], target: str) -> DataFrame:
    """(column_name, value, n0, n1, ...): each non-null value's rows per period."""
    wide = df.select(F.col(period).alias("_period"), *[F.col(c).cast(target).alias(c) for c in columns])
    long = wide.unpivot(["_period"], columns, "column_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        *[F.count_if(F.col("_period") == p).alias(f"n{i}") for i, p in enumerate(periods)])


def _gap(own: list[str], all_: list[str], i: int) -> Column:
    """Difference between a value's share in period ``i`` and in all earlier ones."""
    def share(number, total):
        return F.try_divide(number.cast("double"), total.cast("double"))

    def earlier(names):
        return sum((F.col(n) for n in names[1:i]), F.col(names[0]))

    return F.abs(share(F.col(own[i]), F.col(all_[i])) - share(earlier(own), earlier(all_)))


def _distances(counts: DataFrame, periods: int, numeric: bool) -> dict[str, tuple[list, list]]:
    """{column: (non-null rows per period, distance per period but the first)}."""
    own, all_ = [f"n{i}" for i in range(periods)], [f"all{i}" for i in range(periods)]
    totals = counts.groupBy("column_name").agg(*[F.sum(n).alias(a) for n, a in zip(own, all_)])
    if numeric:
        counts = running_sums(counts, ["column_name"], ["value"], F.col("bucket"), own)
        own, reduce_ = [f"cum_{n}" for n in own], F.max
    else:
        def reduce_(gap):
            return F.sum(gap) / 2
    # One row per column of the table.
    each = counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.array(*[F.first(a) for a in all_]).alias("known"),
        F.array(*[reduce_(_gap(own, all_, i)) for i in range(1, periods)]).alias("distances"))
    return {r["column_name"]: (r["known"], r["distances"]) for r in each.collect()}


def _with_buckets(counts: DataFrame) -> DataFrame:
    """Number ranges of about equally many distinct values per column."""
    bounds = counts.groupBy("column_name").agg(F.percentile_approx(
        "value", [i / VALUE_BUCKETS for i in range(1, VALUE_BUCKETS)], 10 * VALUE_BUCKETS).alias("_bounds"))
    return counts.join(F.broadcast(bounds), "column_name").withColumn(
        "bucket", F.size(F.filter("_bounds", lambda b: b < F.col("value")))).drop("_bounds")


def period_drift(df: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """(period, column_name, null_share, earlier_null_share, distance) for every period but the first.

    ``distance`` is null where either side has no non-null value. Rows without
    a period don't count. There may be a few dozen periods, such as months.
    """
    spark = df.sparkSession
    sizes = dict(sorted((r[0], r[1]) for r in df.where(F.col(period).isNotNull()).groupBy(period).count().collect()))
    periods, found = list(sizes), {}
    numbers = [c for c in columns if schemas.is_numeric(df.schema[c].dataType)]
    texts = [c for c in columns if c not in numbers]
    if len(periods) > 1 and numbers:
        # Written, since approximate bounds may differ when a lost task runs again.
        counts = persist(_with_buckets(_period_counts(df, period, periods, numbers, "double")), spark, "number-counts")
        found |= _distances(counts, len(periods), numeric=True)
    if len(periods) > 1 and texts:
        counts = persist(_period_counts(df, period, periods, texts, "string"), spark, "text-counts")
        found |= _distances(counts, len(periods), numeric=False)
    rows = []
    for i in range(1, len(periods)):
        size, before = sizes[periods[i]], sum(sizes[p] for p in periods[:i])
        for c in columns:
            known, distances = found.get(c, ([0] * len(periods), [None] * len(periods)))
            rows.append((periods[i], c, (size - known[i]) / size, (before - sum(known[:i])) / before, distances[i - 1]))
    return spark.createDataFrame(rows, f"`{period}` {df.schema[period].dataType.simpleString()}, column_name string, "
                                       "null_share double, earlier_null_share double, distance double")
