"""Data-quality profiling of any table.

Wide statistics come from one aggregate over all columns. Value-level
statistics (distinct counts, modes, shares, samples) come from per-column
value counts: the table is unpivoted by type family and reduced to
(column, value, count) with map-side combining, so a value that holds a third
of all rows is reduced inside each task before the shuffle. Per-column top-k
selections use ``row_number`` filters, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle. Only per-column results (one row per
column, or a few) reach the driver, where they are formatted.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.operators.joins import bounded_broadcast
from aeroprism.operators.quantiles import QUARTILES, scanned_quantiles

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def family(data_type: T.DataType) -> str:
    if isinstance(data_type, INTEGRAL):
        return "integral"
    if isinstance(data_type, FRACTIONAL):
        return "fractional"
    if isinstance(data_type, T.StringType):
        return "text"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return "other"


_FAMILY_TYPE = {"integral": "bigint", "fractional": "double", "text": "string",
                "time": "timestamp_ntz"}


def mean_of(df: DataFrame, c: str):
    """Mean column; integral columns are summed exactly before the final
    rounding to double, so large ids keep their precision."""
    if isinstance(df.schema[c].dataType, INTEGRAL[:3]):
        return F.sum(c).cast("double") / F.count(c)
    if isinstance(df.schema[c].dataType, T.LongType):
        return F.sum(F.col(c).cast("decimal(38,0)")).cast("double") / F.count(c)
    return F.avg(c)


def columns_by_family(df: DataFrame) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for f in df.schema.fields:
        out.setdefault(family(f.dataType), []).append(f.name)
    return out


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if schemas.is_numeric(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if schemas.is_text(f.dataType)]


def format_value(value) -> str | None:
    """Text form of a typed value: integers plain, doubles shortest round trip
    with a fractional digit, timestamps 'yyyy-MM-dd HH:mm:ss'."""
    if value is None:
        return None
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return repr(value)
        return np.format_float_positional(value, unique=True, trim="0")
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def value_counts(df: DataFrame, columns: list[str], fam: str) -> DataFrame:
    """(column_name, value, count) over non-null values of same-family columns."""
    target = _FAMILY_TYPE[fam]
    wide = df.select(*[F.col(c).cast(target).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "value")
    return (long.where(F.col("value").isNotNull())
                .groupBy("column_name", "value")
                .agg(F.count(F.lit(1)).alias("count")))


def counted_values(counts: DataFrame) -> dict[str, tuple]:
    """{column: (distinct values, most frequent value, its count)} from :func:`value_counts`.

    Ties go to the smallest value. Values that occur equally often are reduced
    first: there are few such counts, so millions of distinct values aren't sorted.
    """
    alike = counts.groupBy("column_name", "count").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("value"))
    found = alike.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.min(F.struct((-F.col("count")).alias("neg"), "value")).alias("b"))
    return {r["column_name"]: (r["n"], r["b"]["value"], -r["b"]["neg"]) for r in found.collect()}


def _families(df, columns=None):
    fams = columns_by_family(df.select(*columns) if columns else df)
    return {f: cols for f, cols in fams.items() if f in _FAMILY_TYPE}


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """(row count, {column: null count}) from one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row["__rows"], {c: row[c] for c in df.columns}


def table_overview(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows, nulls = null_counts(df)
    data = [(f.name, schemas.short_type(f.dataType), rows - nulls[f.name], rows, len(df.columns))
            for f in df.schema.fields]
    return spark.createDataFrame(data, "column_name string, data_type string, non_null bigint, "
                                       "row_count bigint, column_count int")


def missing_report(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows, nulls = null_counts(df)
    items = [(c, n, 100.0 * n / rows) for c, n in nulls.items() if n > 0]
    items.sort(key=lambda t: (-t[2], t[0]))
    data = [(c, n, p, i + 1) for i, (c, n, p) in enumerate(items)]
    return spark.createDataFrame(data, "column_name string, null_count bigint, "
                                       "null_percent double, missing_rank int")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column; numbers compare by value."""
    spark = df.sparkSession
    result = {c: 0 for c in df.columns}
    for fam, cols in _families(df).items():
        for r in value_counts(df, cols, fam).groupBy("column_name").count().collect():
            result[r["column_name"]] = r["count"]
    return spark.createDataFrame([(c, result[c]) for c in df.columns],
                                 "column_name string, distinct_values bigint")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts; one aggregate, order- and copy-insensitive."""
    spark = df.sparkSession
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in df.columns]).first()
    return spark.createDataFrame([(c, row[c]) for c in df.columns],
                                 "column_name string, approx_distinct bigint")


def column_modes(df: DataFrame, columns=None) -> dict[str, tuple]:
    """{column: (typed mode value, count)}; ties go to the smallest value."""
    out = {}
    for fam, cols in _families(df, columns).items():
        for c, (_, value, count) in counted_values(value_counts(df, cols, fam)).items():
            out[c] = (value, count)
    return out


def value_summary(df: DataFrame) -> tuple[dict[str, int], dict[str, tuple], dict[str, float]]:
    """Distinct counts, modes and medians per column.

    Each type family is unpivoted and reduced to value counts once.
    """
    distinct, modes, numbers = dict.fromkeys(df.columns, 0), {}, []
    for fam, cols in _families(df).items():
        for c, (n, value, count) in counted_values(value_counts(df, cols, fam)).items():
            distinct[c], modes[c] = n, (value, count)
        if fam in ("integral", "fractional"):
            numbers += cols
    medians = {c: q[0.5] for c, q in scanned_quantiles(df, numbers, (0.5,)).items() if q}
    return distinct, modes, medians


def column_mode(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    modes = column_modes(df)
    data = [(c, format_value(modes[c][0]) if c in modes else None,
             modes[c][1] if c in modes else 0) for c in df.columns]
    return spark.createDataFrame(data, "column_name string, mode_value string, mode_count bigint")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each identical group (nulls compare equal).

    Rows are first counted by a 64-bit hash of all columns, which takes little
    memory and reduces large groups of copies before the shuffle. Only rows whose
    hash occurs again can have copies, so only they are compared in full.
    """
    key = F.xxhash64(*df.columns)
    repeated = (df.groupBy(key.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_hash").persist())
    alike = df.withColumn("_hash", key).join(bounded_broadcast(repeated), "_hash", "left_semi")
    groups = alike.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    copies = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).first()[0]
    repeated.unpersist()
    total = df.count()
    return df.sparkSession.createDataFrame([(total, total - copies, copies)],
                                           "total_rows bigint, distinct_rows bigint, duplicate_rows bigint")


def _batch_moments(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Count, both means and centred products of every pair of columns.

    Values are shifted by the first known one of their column before they are
    multiplied, which keeps precision and makes a constant column exactly flat.
    """
    first = known.argmax(axis=0)
    shift = np.where(known.any(axis=0), values[first, np.arange(values.shape[1])], 0.0)
    y = np.where(known, values - shift, 0.0)
    m = known.astype(float)
    n = m.T @ m
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(n > 0, (y.T @ m) / n, 0.0)
    squares = (y * y).T @ m - n * mean * mean
    return np.stack([n, mean + shift[:, None], mean.T + shift[None, :], squares, squares.T,
                     y.T @ y - n * mean * mean.T])


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together."""
    n = a[0] + b[0]
    share = np.divide(b[0], n, out=np.zeros_like(n), where=n > 0)
    dx = np.where((a[0] > 0) & (b[0] > 0), b[1] - a[1], 0.0)
    dy = np.where((a[0] > 0) & (b[0] > 0), b[2] - a[2], 0.0)
    both = a[0] * share
    return np.stack([n, np.where(a[0] > 0, a[1] + dx * share, b[1]), np.where(a[0] > 0, a[2] + dy * share, b[2]),
                     a[3] + b[3] + dx * dx * both, a[4] + b[4] + dy * dy * both, a[5] + b[5] + dx * dy * both])


def pair_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(moments array<double>)``: one row for all rows of ``df``, none if it is empty.

    The flattened array holds, for each ordered pair of columns, the moments of
    the rows where both are known. One pass over the table: every task reduces
    its rows to one such array, and partial arrays are merged in two steps.
    """
    k = len(columns)

    def reduce_rows(batches):
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            values = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
            found = _batch_moments(values, known)
            total = found if total is None else _merge_moments(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["moments"])

    def merge(batches):
        total = None
        for batch in batches:
            for row in batch.column(0).to_pylist():
                found = np.array(row).reshape(6, k, k)
                total = found if total is None else _merge_moments(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["moments"])

    schema = "moments array<double>"
    doubles = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    partial = doubles.mapInArrow(reduce_rows, schema)
    return partial.repartition(64).mapInArrow(merge, schema).repartition(1).mapInArrow(merge, schema)


def correlation_matrix(df: DataFrame, columns=None) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair; null for
    fewer than two complete rows or zero variance."""
    spark = df.sparkSession
    cols = columns or numeric_columns(df)
    if len(cols) < 2:
        raise ValueError("a correlation matrix needs at least two numeric columns")
    k = len(cols)
    row = pair_moments(df, cols).first()
    n, _, _, xx, yy, xy = np.array(row["moments"]).reshape(6, k, k) if row else np.zeros((6, k, k))
    data = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if n[i, j] >= 2 and xx[i, j] > 0 and yy[i, j] > 0:
                r = float(max(-1.0, min(1.0, xy[i, j] / math.sqrt(xx[i, j]) / math.sqrt(yy[i, j]))))
            data.append((a, b, r))
    return spark.createDataFrame(data, "column_a string, column_b string, correlation double")


def describe_numeric(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """{column: count, mean, std, min, q25, median, q75, max} (exact quartiles)."""
    row = {}
    # The code of one aggregate over many columns is too long to be compiled, so few go together.
    for at in range(0, len(columns), 4):
        aggs = []
        for c in columns[at:at + 4]:
            aggs += [F.count(c).alias(f"n::{c}"), mean_of(df, c).alias(f"mean::{c}"),
                     F.stddev_samp(c).alias(f"std::{c}"), F.min(c).cast("double").alias(f"min::{c}"),
                     F.max(c).cast("double").alias(f"max::{c}")]
        row |= df.agg(*aggs).first().asDict()
    q = scanned_quantiles(df, columns, QUARTILES)
    out = {}
    for c in columns:
        n = row[f"n::{c}"]
        out[c] = {"count": n, "mean": row[f"mean::{c}"], "std": row[f"std::{c}"],
                  "min": row[f"min::{c}"], "max": row[f"max::{c}"],
                  "q25": q[c].get(0.25), "median": q[c].get(0.5), "q75": q[c].get(0.75)}
    return out


DESCRIBE_SCHEMA = ("column_name string, count bigint, mean double, std double, min double, "
                   "q25 double, median double, q75 double, max double")


def describe(df: DataFrame, columns: list[str], summary: dict[str, dict] | None = None) -> DataFrame:
    """One row per column; ``summary`` is what ``describe_numeric`` found, if it is known already."""
    spark = df.sparkSession
    d = summary or describe_numeric(df, columns)
    keys = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]
    return spark.createDataFrame([(c, *[d[c][k] for k in keys]) for c in columns], DESCRIBE_SCHEMA)


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric summaries for numbers; count, unique, top and freq for text;
    count only for other types."""
    spark = df.sparkSession
    num = numeric_columns(df)
    txt = text_columns(df)
    d = describe_numeric(df, num)
    rows, nulls = null_counts(df)
    uniq, top = {}, {}
    if txt:
        for c, (n, value, count) in counted_values(value_counts(df, txt, "text")).items():
            uniq[c], top[c] = n, (value, count)
    data = []
    for c in df.columns:
        if c in d:
            s = d[c]
            data.append((c, s["count"], s["mean"], s["std"], s["min"], s["q25"], s["median"],
                         s["q75"], s["max"], None, None, None))
        elif c in txt:
            t = top.get(c, (None, None))
            data.append((c, rows - nulls[c], None, None, None, None, None, None, None,
                         uniq.get(c, 0), t[0], t[1]))
        else:
            data.append((c, rows - nulls[c], *([None] * 10)))
    return spark.createDataFrame(data, DESCRIBE_SCHEMA + ", unique bigint, top string, freq bigint")


def histogram_bins(n: int, lo: float, hi: float, q25: float, q75: float) -> int:
    """Bin count: the smaller of the Sturges and Freedman-Diaconis widths."""
    rng = hi - lo
    if rng == 0:
        return 1
    sturges = rng / (math.log2(n) + 1)
    iqr = q75 - q25
    width = sturges if iqr == 0 else min(sturges, 2 * iqr * n ** (-1 / 3))
    return max(1, int(math.ceil(rng / width)))


BIN_STRETCH = 100_000


def histogram(df: DataFrame, columns=None, summary: dict[str, dict] | None = None) -> DataFrame:
    """Equal-width bins per numeric column, empty bins included; ``summary`` as in :func:`describe`."""
    spark = df.sparkSession
    cols = columns or numeric_columns(df)
    d = summary or describe_numeric(df, cols)
    params = []
    for c in cols:
        s = d[c]
        if not s["count"]:
            continue
        params.append((c, histogram_bins(s["count"], s["min"], s["max"], s["q25"], s["q75"]),
                       s["min"], s["max"]))
    pdf = spark.createDataFrame(params, "column_name string, bins bigint, lo double, hi double")
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").where(F.col("value").isNotNull())
    joined = long.join(F.broadcast(pdf), "column_name")
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    raw = F.floor((F.col("value") - F.col("lo")) / width).cast("long")

    def edge(i):
        return F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.col("bins")

    i0 = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1))
    adj = (F.when((i0 > 0) & (F.col("value") < edge(i0)), i0 - 1)
            .when((i0 < F.col("bins") - 1) & (F.col("value") >= edge(i0 + 1)), i0 + 1)
            .otherwise(i0))
    counts = joined.withColumn("bin", adj).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    # An outlier can ask for billions of bins, so tasks enumerate them in stretches.
    last = F.col("bins") - 1
    grid = (pdf.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(BIN_STRETCH))))
            .repartition("column_name", "start")
            .withColumn("bin", F.explode(F.sequence("start", F.least(last, F.col("start") + BIN_STRETCH - 1))))
            .select("column_name", "bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper")))
    return (grid.join(counts, ["column_name", "bin"], "left")
                .withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
                .select("column_name", F.col("bin").cast("int").alias("bin"), "lower", "upper", "count"))


def log_density(df: DataFrame, columns: list[str], grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density of ln(1 + value) on a grid, per column.

    Scott's bandwidth h = s * n^(-1/5). The distinct (x, count) pairs are
    spread over tasks; each task adds its kernel sums for every grid point in
    NumPy and emits one partial row per (column, grid point); a final sum
    combines the partials. No (value, grid point) pairs are ever emitted.
    """
    spark = df.sparkSession
    long = (df.select(*[F.log1p(F.col(c).cast("double")).alias(c) for c in columns])
              .unpivot([], columns, "column_name", "x").where(F.col("x").isNotNull()))
    stats = {r["column_name"]: r for r in long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    params = {}
    for c, r in stats.items():
        if r["n"] < 2 or not r["s"] or r["s"] <= 0:
            continue
        h = r["s"] * r["n"] ** (-1 / 5)
        grid = np.linspace(r["lo"] - 3 * h, r["hi"] + 3 * h, grid_points)
        params[c] = (h, r["n"], grid)
    schema = "column_name string, grid_index int, x double, density double"
    if not params:
        return spark.createDataFrame([], schema)
    counts = (long.where(F.col("column_name").isin(list(params)))
                  .groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("cnt")))

    def partial(batches):
        acc = {}
        for pdf in batches:
            for c, part in pdf.groupby("column_name"):
                h, _, grid = params[c]
                x = part["x"].to_numpy()[:, None]
                w = part["cnt"].to_numpy()[:, None].astype(float)
                s = (w * np.exp(-((grid[None, :] - x) ** 2) / (2 * h * h))).sum(axis=0)
                acc[c] = acc.get(c, 0) + s
        for c, s in acc.items():
            yield pd.DataFrame({"column_name": c, "grid_index": np.arange(len(s), dtype="int32"),
                                "s": s})

    parts = counts.mapInPandas(partial, "column_name string, grid_index int, s double")
    sums = parts.groupBy("column_name", "grid_index").agg(F.sum("s").alias("s"))
    norm = [(c, int(i), float(g), h, n) for c, (h, n, grid) in params.items()
            for i, g in enumerate(grid)]
    grid_df = spark.createDataFrame(norm, "column_name string, grid_index int, x double, "
                                          "h double, n bigint")
    return (grid_df.join(sums, ["column_name", "grid_index"], "left")
                   .withColumn("density", F.coalesce("s", F.lit(0.0))
                               / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
                   .select("column_name", "grid_index", "x", "density"))


def categorical_profile(df: DataFrame, columns=None, full_below: int = 20, top: int = 5) -> DataFrame:
    """Value shares per text column: all values when it has fewer than
    ``full_below`` distinct values, else the ``top`` most frequent."""
    cols = columns or text_columns(df)
    vc = value_counts(df, cols, "text")
    per_col = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"),
                                            F.sum("count").alias("_nonnull"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = vc.withColumn("value_rank", F.row_number().over(w)).where(
        F.col("value_rank") <= full_below)
    out = ranked.join(F.broadcast(per_col), "column_name")
    out = out.where((F.col("_distinct") < full_below) | (F.col("value_rank") <= top))
    return out.select("column_name", "value", "count",
                      (F.col("count") / F.col("_nonnull")).alias("share"),
                      F.col("value_rank").cast("int").alias("value_rank"))


DRAW_SLOTS = 64


def _draw_key(seed: int, name, row_id: list, value):
    return F.xxhash64(F.lit(seed), name, *row_id, value)


def drawable_values(df: DataFrame, id_col: str | None, sample_size: int, seed: int) -> list[DataFrame]:
    """``(column_name, _key, value, count)`` per type family: the values that can be among the drawn ones.

    The smallest keys are drawn. A first pass finds the smallest key of each of
    ``DRAW_SLOTS`` sets of rows; no drawn key is beyond the ``sample_size``-th
    smallest of these, so only the few rows up to it are kept.
    """
    fams = _families(df)
    row_id = [id_col] if id_col and id_col in df.columns else []
    typed = {c: F.col(c).cast(_FAMILY_TYPE[fam]) for fam, cols in fams.items() for c in cols}
    keys = {c: F.when(F.col(c).isNotNull(), _draw_key(seed, F.lit(c), [F.col(i) for i in row_id], value))
            for c, value in typed.items()}
    slots = df.groupBy(F.pmod(F.monotonically_increasing_id(), F.lit(DRAW_SLOTS)).alias("_slot")).agg(
        *[F.min(key).alias(c) for c, key in keys.items()]).collect() if keys else []
    found = []
    for cols in fams.values():
        wide = [F.col(i).alias("_row_id") for i in row_id]
        for c in cols:
            smallest = sorted(r[c] for r in slots if r[c] is not None)[:sample_size]
            near = keys[c] <= smallest[-1] if len(smallest) == sample_size else F.lit(True)
            wide.append(F.when(near, typed[c]).alias(c))
        ids = ["_row_id"] if row_id else []
        long = df.select(*wide).unpivot(ids, cols, "column_name", "value").where(F.col("value").isNotNull())
        key = _draw_key(seed, F.col("column_name"), ids, F.col("value"))
        found.append(long.groupBy("column_name", key.alias("_key"), "value").agg(F.count(F.lit(1)).alias("count")))
    return found


def sample_values(df: DataFrame, id_col: str | None = schemas.ID, sample_size: int = 5,
                  seed: int = 42) -> DataFrame:
    """Up to ``sample_size`` seeded pseudo-random non-null values per column.

    A row's draw key is a hash of the seed, the column and the row's values,
    so the choice does not depend on partitioning or order.
    """
    spark = df.sparkSession
    picks: dict[str, list] = {c: [] for c in df.columns}
    w = Window.partitionBy("column_name").orderBy("_key", "value")
    for values in drawable_values(df, id_col, sample_size, seed):
        chosen = values.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size)
        for r in sorted(chosen.collect(), key=lambda r: r["_r"]):
            picks[r["column_name"]] += [r["value"]] * min(r["count"], sample_size)
    data = [(c, [format_value(v) for v in picks[c][:sample_size]] or ["ALL_NULL"]) for c in df.columns]
    return spark.createDataFrame(data, "column_name string, samples array<string>")


def approx_quantiles(df: DataFrame, columns=None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles by Greenwald-Khanna sketches: rank error at most 1/accuracy of n,
    each result an actual value of the column. One aggregate pass."""
    spark = df.sparkSession
    cols = columns or numeric_columns(df)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy)
                   .alias(c) for c in cols]).first()
    data = [(c, *(row[c] if row[c] else [None] * 3)) for c in cols]
    return spark.createDataFrame(data, "column_name string, q25 double, median double, q75 double")
