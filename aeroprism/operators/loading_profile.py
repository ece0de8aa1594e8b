"""A column profile that grows by loading day without reading earlier days again.

Counts and extremes add up exactly. Distinct values are kept as HyperLogLog
sketches and ranks as KLL sketches, which merge like sums. Each run summarises
the rows of new days only, adds the summaries to those of the last known day and
writes one row per new day and column. Only a run's last day keeps its sketches,
since no other day is ever extended.

One run at a time may extend a table. A run that fails leaves nothing behind that
counts: its rows are read only once all of them are written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.session import finished_outputs

DAY = "loading_day"
# Sizes of the sketches: about 1.6% standard error of distinct counts, and ranks
# within 0.25% of the rows in 99 of 100 cases.
DISTINCT_BITS, RANK_SIZE = 12, 2000
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
PROFILE_COLUMNS = [DAY, "column_name", "row_count", "null_count", "approx_distinct", "min", *QUARTILES, "max"]


def _column_summary(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    number = value.cast("double")
    if schemas.is_numeric(field.dataType):
        numeric = [F.kll_sketch_agg_double(number, RANK_SIZE), F.min(number), F.max(number)]
    else:
        numeric = [F.lit(None).cast(t) for t in ("binary", "double", "double")]
    # The hash takes equal numbers as equal (0.0 and -0.0 too), texts byte by byte.
    distinct = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS)
    return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                    F.count_if(value.isNull()).alias("null_count"), distinct.alias("distinct_sketch"),
                    *(c.alias(n) for c, n in zip(numeric, ("rank_sketch", "min", "max"))))


def day_summaries(rows: DataFrame, loaded_at: str) -> DataFrame:
    """One row per loading day and column of ``rows``, with mergeable sketches."""
    each = rows.groupBy(F.to_date(loaded_at).alias(DAY)).agg(
        F.array(*[_column_summary(f) for f in rows.schema]).alias("summaries"))
    return each.select(DAY, F.inline("summaries"))


def _running(summaries: DataFrame) -> DataFrame:
    """The same rows, each covering all days up to its own."""
    upto = Window.partitionBy("column_name").orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = {"row_count": F.sum, "null_count": F.sum, "distinct_sketch": F.hll_union_agg,
              "rank_sketch": F.kll_merge_agg_double, "min": F.min, "max": F.max}
    return summaries.select(DAY, "column_name", *(merge(c).over(upto).alias(c) for c, merge in merged.items()))


def extend_profile(spark: SparkSession, rows: DataFrame, loaded_at: str, table: str,
                   through: dt.date | None = None) -> DataFrame:
    """Add the loading days after the last known one to the profile in ``table``; returns all of it.

    A day is taken in once, so name the last complete day as ``through`` while
    the present one is still being loaded. Rows without a loading time belong to
    no day. Quartiles and extremes are null for columns that aren't numeric.
    """
    time_type, one_day = rows.schema[loaded_at].dataType, dt.timedelta(days=1)
    known = finished_outputs(spark, table)
    stored = spark.read.parquet(*known) if known else None
    last = stored.agg(F.max(DAY)).first()[0] if known else None
    fresh = rows.where(F.col(loaded_at).isNotNull())
    if last:
        fresh = fresh.where(F.col(loaded_at) >= F.lit(str(last + one_day)).cast(time_type))
    if through:
        fresh = fresh.where(F.col(loaded_at) < F.lit(str(through + one_day)).cast(time_type))
    newest = fresh.agg(F.to_date(F.max(loaded_at))).first()[0]
    if newest:
        summaries = day_summaries(fresh, loaded_at)
        if last:
            summaries = summaries.unionByName(stored.where(F.col(DAY) == last).select(summaries.columns))
        running = _running(summaries)
        if last:
            running = running.where(F.col(DAY) > last)
        filled = F.kll_sketch_get_n_double("rank_sketch") > 0
        quartiles = {n: F.when(filled, F.kll_sketch_get_quantile_double("rank_sketch", F.lit(p)))
                     for n, p in QUARTILES.items()}
        kept = {c: F.when(F.col(DAY) == newest, F.col(c)) for c in ("distinct_sketch", "rank_sketch")}
        profile = running.withColumns({"approx_distinct": F.hll_sketch_estimate("distinct_sketch"), **quartiles})
        profile.withColumns(kept).write.parquet(f"{table}/{uuid.uuid4().hex[:12]}")
    written = finished_outputs(spark, table)
    if not written:
        raise ValueError(f"{table}: no row with a loading time to profile yet")
    return spark.read.parquet(*written).select(PROFILE_COLUMNS)
