"""Rule-driven missing-value treatment with two presets.

Preset ``"A"`` keeps every cleaned column: delay causes become 0, the
cancellation reason 'N', coordinates take the exact median (latitudes) or the
mean (longitudes), text columns 'UNKNOWN' and the scheduled time its exact
median. Preset ``"B"`` first drops the columns that give the label away (join
keys, delay causes, reason) and fills the rest the same way.

``MissingValueImputer.fit`` runs one aggregate over the table (plus the exact
median rounds); only the fill values reach the driver. The fitted model can be
saved and loaded so other frames are filled with the same values.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism import schemas
from aeroprism.operators.quantiles import scanned_quantiles

MEDIAN_COLUMNS = ["ORIGIN_LAT", "DEST_LAT"]
MEAN_COLUMNS = ["ORIGIN_LON", "DEST_LON"]
SINGLE_MEDIAN = "SCHEDULED_TIME"

PRESETS = {
    "A": {"drop": ["AIRLINE_NAME"], "zero": schemas.DELAY_COLUMNS,
          "reason": "CANCELLATION_REASON", "text": schemas.TEXT_FILL_COLUMNS},
    "B": {"drop": ["AIRLINE_NAME", *schemas.LEAKY_COLUMNS], "zero": [], "reason": None,
          "text": [c for c in schemas.TEXT_FILL_COLUMNS if c not in schemas.LEAKY_COLUMNS]},
}


def _fmt(value) -> str | None:
    if value is None:
        return None
    return repr(float(value))


class MissingValueModel:
    """Fitted fill values; ``transform`` applies them to any cleaned frame."""

    def __init__(self, preset: str, fills: dict, null_counts: dict | None = None):
        self.preset = preset
        self.fills = dict(fills)
        self.null_counts = dict(null_counts or {})

    @property
    def rules(self) -> dict:
        return PRESETS[self.preset]

    def transform(self, df: DataFrame) -> DataFrame:
        rules = self.rules
        out = df.drop(*[c for c in rules["drop"] if c in df.columns])
        values = {}
        for c in rules["zero"]:
            values[c] = 0.0
        if rules["reason"]:
            values[rules["reason"]] = "N"
        for c in rules["text"]:
            values[c] = "UNKNOWN"
        for c, v in self.fills.items():
            if v is not None:
                values[c] = v
        present = {c: v for c, v in values.items() if c in out.columns}
        fills = {c: F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType))
                 for c, v in present.items()}
        return out.withColumns(fills)

    def report(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """(column_name, action, fill_value, null_count) for the given columns."""
        rules = self.rules
        rows = []
        for c in columns:
            if c in rules["drop"]:
                action, value = "dropped", None
            elif c in rules["zero"]:
                action, value = "filled_0", "0"
            elif c == rules["reason"]:
                action, value = "filled_N", "N"
            elif c in MEDIAN_COLUMNS or c in MEAN_COLUMNS:
                action, value = "geo_imputed", _fmt(self.fills.get(c))
            elif c in rules["text"]:
                action, value = "text_imputed", "UNKNOWN"
            elif c == SINGLE_MEDIAN:
                action, value = "single_impute", _fmt(self.fills.get(c))
            else:
                action, value = "complete", None
            rows.append((c, action, value, self.null_counts.get(c)))
        schema = T.StructType([
            T.StructField("column_name", T.StringType()),
            T.StructField("action", T.StringType()),
            T.StructField("fill_value", T.StringType()),
            T.StructField("null_count", T.LongType()),
        ])
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        payload = json.dumps({"preset": self.preset, "fills": self.fills,
                              "null_counts": self.null_counts})
        spark.createDataFrame([(payload,)], "state string").write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MissingValueModel":
        payload = json.loads(spark.read.json(path).first()["state"])
        return cls(payload["preset"], payload["fills"], payload["null_counts"])


class MissingValueImputer:
    """Estimator for the fill values of one preset."""

    def __init__(self, preset: str = "A"):
        if preset not in PRESETS:
            raise ValueError(f"unknown preset {preset!r}")
        self.preset = preset

    def fit(self, df: DataFrame) -> MissingValueModel:
        means = [c for c in MEAN_COLUMNS if c in df.columns]
        medians = [c for c in [*MEDIAN_COLUMNS, SINGLE_MEDIAN] if c in df.columns]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nulls::{c}") for c in df.columns]
        aggs += [F.avg(c).alias(f"mean::{c}") for c in means]
        row = df.agg(*aggs).first()
        null_counts = {c: row[f"nulls::{c}"] for c in df.columns}
        fills = {c: row[f"mean::{c}"] for c in means}
        q = scanned_quantiles(df, medians, probs=(0.5,))
        for c in medians:
            fills[c] = q[c].get(0.5)
        return MissingValueModel(self.preset, fills, null_counts)
