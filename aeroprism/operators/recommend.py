"""Missing-value profile, imputation recommendations and fill expressions.

The recommendation is a fixed rule list over per-column statistics (first
match wins); each recommendation maps to a Spark SQL expression that
``apply_fill_expressions`` can run. All statistics come from aggregates over
the table; only one row per column reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroprism import schemas
from aeroprism.operators.profile import (
    column_modes,
    format_value,
    numeric_columns,
    sample_values,
    text_columns,
    value_counts,
    value_summary,
)
from aeroprism.operators.quantiles import scanned_quantiles

NO_MISSING = "no missing values"
DROP = "drop_column (all null)"
MOST_FREQUENT = "most_frequent (categorical)"
FREE_TEXT = "constant '' (free-text)"
CHECK_DTYPE = "check_dtype (non-numeric)"
BINARY = "constant 0 (binary)"
PERCENTAGE = "median (percentage-like)"
LARGE_COUNTS = "median (large counts)"
ROBUST = "median (robust to outliers)"
NORMAL = "mean (normal distribution)"


def column_statistics(df: DataFrame, distinct: dict[str, int] | None = None) -> dict[str, dict]:
    """Per column: type, rows, nulls, distinct (text), min, max, std, binary flag.

    Known ``distinct`` counts save counting them again.
    """
    num = numeric_columns(df)
    txt = text_columns(df)
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"nulls::{c}") for c in df.columns]).first().asDict()
    # The code of one aggregate over many columns is too long to be compiled, so few go together.
    for at in range(0, len(num), 4):
        aggs = []
        for c in num[at:at + 4]:
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"min::{c}"), F.max(v).alias(f"max::{c}"),
                     F.stddev_samp(v).alias(f"std::{c}"), F.avg(v).alias(f"mean::{c}"),
                     F.count_if(~v.isin(0.0, 1.0)).alias(f"nonbin::{c}")]
        row |= df.agg(*aggs).first().asDict()
    if distinct is None:
        distinct = {}
        for r in value_counts(df, txt, "text").groupBy("column_name").count().collect() if txt else ():
            distinct[r["column_name"]] = r["count"]
    out = {}
    for f in df.schema.fields:
        c = f.name
        s = {"type": f.dataType, "rows": row["__rows"], "nulls": row[f"nulls::{c}"],
             "numeric": c in num, "text": c in txt, "distinct": distinct.get(c, 0)}
        if c in num:
            s.update(min=row[f"min::{c}"], max=row[f"max::{c}"], std=row[f"std::{c}"],
                     mean=row[f"mean::{c}"], binary=row[f"nonbin::{c}"] == 0)
        out[c] = s
    return out


def recommend(s: dict) -> str:
    """The first matching rule of the fixed list."""
    if s["nulls"] == 0:
        return NO_MISSING
    if s["nulls"] == s["rows"]:
        return DROP
    if s["text"]:
        return MOST_FREQUENT if s["distinct"] <= 10 else FREE_TEXT
    if not s["numeric"]:
        return CHECK_DTYPE
    if s["binary"]:
        return BINARY
    lo, hi, std = s["min"], s["max"], s["std"]
    if lo >= 0 and hi <= 100:
        return PERCENTAGE
    if lo >= 0:
        return LARGE_COUNTS
    if lo < 0 and std is not None and (hi - lo) > 10 * std:
        return ROBUST
    return NORMAL


def recommend_imputation(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    stats = column_statistics(df)
    data = [(c, stats[c]["nulls"], recommend(stats[c])) for c in df.columns]
    return spark.createDataFrame(data, "column_name string, null_count bigint, recommendation string")


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal(value, data_type) -> str:
    if isinstance(value, str):
        return sql_string(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return f"CAST({sql_string(repr(value))} AS DOUBLE)"
        return f"CAST({format_value(value)} AS {data_type.simpleString()})"
    return f"CAST({sql_string(format_value(value))} AS {data_type.simpleString()})"


def fill_expressions(df: DataFrame, stats: dict | None = None, modes: dict[str, tuple] | None = None,
                     medians: dict[str, float] | None = None) -> list[tuple]:
    """[(column, recommendation, fill value text, Spark SQL expression or None)].

    The expression yields the filled column; None means the column is dropped
    (all null) or needs a manual type decision. Known modes and medians aren't
    computed again.
    """
    stats = stats or column_statistics(df)
    recs = {c: recommend(stats[c]) for c in df.columns}
    if modes is None:
        need = [c for c, r in recs.items() if r == MOST_FREQUENT]
        modes = column_modes(df, need) if need else {}
    if medians is None:
        need = [c for c, r in recs.items() if r in (PERCENTAGE, LARGE_COUNTS, ROBUST)]
        medians = {c: q.get(0.5) for c, q in scanned_quantiles(df, need, probs=(0.5,)).items()}
    out = []
    for f in df.schema.fields:
        c, r = f.name, recs[f.name]
        q = f"`{c.replace('`', '``')}`"
        if r == NO_MISSING:
            out.append((c, r, None, q))
        elif r in (DROP, CHECK_DTYPE):
            out.append((c, r, None, None))
        elif r == MOST_FREQUENT:
            v = modes[c][0]
            out.append((c, r, format_value(v), f"coalesce({q}, {_literal(v, f.dataType)})"))
        elif r == FREE_TEXT:
            out.append((c, r, "", f"coalesce({q}, '')"))
        elif r == BINARY:
            out.append((c, r, "0", f"coalesce({q}, CAST(0 AS {f.dataType.simpleString()}))"))
        elif r == NORMAL:
            v = stats[c]["mean"]
            out.append((c, r, format_value(v), f"coalesce({q}, {_literal(v, f.dataType)})"))
        else:
            v = medians[c]
            out.append((c, r, format_value(v), f"coalesce({q}, {_literal(v, f.dataType)})"))
    return out


def imputation_expressions(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(fill_expressions(df), "column_name string, recommendation string, "
                                                      "fill_value string, expression string")


def apply_fill_expressions(df: DataFrame, expressions: DataFrame | list) -> DataFrame:
    """Apply (column, ..., expression) rows: fill, keep, or drop a column."""
    rows = expressions.collect() if isinstance(expressions, DataFrame) else expressions
    exprs = {r[0]: r[-1] for r in rows}
    cols = []
    for c in df.columns:
        if c not in exprs:
            cols.append(F.col(c))
        elif exprs[c] is not None:
            cols.append(F.expr(exprs[c]).cast(df.schema[c].dataType).alias(c))
    return df.select(*cols)


def missing_value_profile(df: DataFrame, sample_size: int = 5, seed: int = 42) -> DataFrame:
    """Per column: type, missing share, distinct count, range, mode, samples,
    recommendation and a fill expression, worst columns first."""
    spark = df.sparkSession
    uniq, modes, medians = value_summary(df)
    stats = column_statistics(df, uniq)
    num = numeric_columns(df)
    samples = {r["column_name"]: r["samples"] for r in
               sample_values(df, schemas.ID, sample_size, seed).collect()}
    exprs = {c: (r, v, e) for c, r, v, e in fill_expressions(df, stats, modes, medians)}
    items = []
    for f in df.schema.fields:
        c, s = f.name, stats[f.name]
        pct = 100.0 * s["nulls"] / s["rows"] if s["rows"] else 0.0
        items.append([c, schemas.short_type(f.dataType), s["nulls"], pct, uniq.get(c, 0),
                      s.get("min") if c in num else None, medians.get(c) if c in num else None,
                      s.get("max") if c in num else None,
                      format_value(modes[c][0]) if c in modes else None,
                      samples.get(c), exprs[c][0], exprs[c][2]])
    items.sort(key=lambda t: (-t[3], t[0]))
    data = [(*t, i + 1) for i, t in enumerate(items)]
    return spark.createDataFrame(data, "column_name string, data_type string, missing_count bigint, "
                                       "missing_percent double, unique_count bigint, min double, "
                                       "median double, max double, mode string, "
                                       "samples array<string>, recommendation string, "
                                       "example string, profile_rank int")
