"""One-hot encoding with a vocabulary fitted on the data.

Each column's vocabulary is its distinct non-null values in sorted order (text
by code point, numbers numerically). The first level is dropped and every other
level ``v`` becomes an int column ``<COLUMN>_<v>``; null or unseen values give
all zeros. Fitting is one distinct aggregate over the categorical columns; only
the vocabulary reaches the driver and it can be saved and reloaded, so every
frame encodes to the same columns.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OneHotVocabulary:
    def __init__(self, levels: dict[str, list]):
        self.levels = {c: list(v) for c, v in levels.items()}

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "OneHotVocabulary":
        """Distinct non-null levels of every column from one aggregate job."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                    for c in columns]))
        found = (df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull())
                   .distinct().collect())
        raw: dict[str, list[str]] = {c: [] for c in columns}
        for r in found:
            raw[r["c"]].append(r["v"])
        levels = {}
        for c in columns:
            dtype = df.schema[c].dataType
            if isinstance(dtype, T.IntegralType):
                levels[c] = sorted(int(v) for v in raw[c])
            elif isinstance(dtype, T.FractionalType):
                levels[c] = sorted(float(v) for v in raw[c])
            else:
                levels[c] = sorted(raw[c])
        return cls(levels)

    def output_columns(self) -> list[str]:
        return [f"{c}_{v}" for c, vals in self.levels.items() for v in vals[1:]]

    def indicators(self) -> list:
        cols = []
        for c, vals in self.levels.items():
            for v in vals[1:]:
                cols.append(F.coalesce(F.col(c) == F.lit(v), F.lit(False))
                            .cast("int").alias(f"{c}_{v}"))
        return cols

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns (default: all non-encoded) followed by the indicators."""
        base = keep if keep is not None else [c for c in df.columns if c not in self.levels]
        return df.select(*base, *self.indicators())

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.levels),)], "state string") \
             .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotVocabulary":
        return cls(json.loads(spark.read.json(path).first()["state"]))
