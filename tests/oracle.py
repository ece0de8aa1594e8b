"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os
import re

import duckdb

TABLES = ["flight_records", "carriers", "airport_master", "alpha_codes", "numeric_codes",
          "flight_scores"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


FLOAT_TEXT = re.compile(r"-?\d+\.\d+(e[-+]?\d+)?")


def _norm(v, digits):
    if isinstance(v, str) and FLOAT_TEXT.fullmatch(v):
        # A double rendered as text (a report's fill value): the last digits
        # depend on summation order, so it is compared like any double.
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same(spark_df, folder: str, sql: str, digits: int = 6, columns=None):
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if columns is None:
        assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:5]
