"""Splitting, class weights and resampling for a rare label.

Randomness is a 64-bit hash of the seed and each row's identity (its id and
its copy number among identical re-delivered rows), so results do not depend
on partitioning or row order. Exact per-class quotas come from ranking rows
by that hash with bucketed prefix sums: only the one bucket per class that
straddles the quota is sorted, every other row is placed by its bucket alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroprism.operators.ranking import bucket_offsets, exact_rank, hash_bucket

SPLIT = "split"


def _orderable(df: DataFrame) -> list[str]:
    bad = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, bad) and f.dataType.typeName() != "vector"]


def add_copy_index(df: DataFrame, id_col: str) -> DataFrame:
    """``_copy``: 1, 2, ... over rows sharing an id (re-delivered copies)."""
    w = Window.partitionBy(id_col).orderBy(*[F.col(c).asc_nulls_first() for c in _orderable(df)])
    return df.withColumn("_copy", F.row_number().over(w))


def with_draw_key(df: DataFrame, id_col: str, seed: int, key: str = "_key") -> DataFrame:
    return add_copy_index(df, id_col).withColumn(
        key, F.xxhash64(F.lit(seed), F.col(id_col), F.col("_copy")))


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in
            df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def test_quotas(counts: dict, test_size: float) -> dict:
    """floor(n_test * n_c / n) per class, the rest to the largest remainders."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    quota = {c: n_test * k // n for c, k in counts.items()}
    remainder = sorted(counts, key=lambda c: (-(n_test * counts[c] % n), c))
    for c in remainder[: n_test - sum(quota.values())]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: float = 0.2,
                     seed: int = 42, out_col: str = SPLIT, names=("train", "test")) -> DataFrame:
    """Rows with a label, each with ``split`` = 'train' or 'test'.

    The test set takes exactly its per-class quota of the rows with the
    smallest draw keys; repeated records are placed independently.
    """
    spark = df.sparkSession
    d = with_draw_key(df.where(F.col(label).isNotNull()), id_col, seed)
    quota = test_quotas(class_counts(d, label), test_size)
    d = d.withColumn("_bucket", hash_bucket("_key")).withColumn("_one", F.lit(1))
    offsets = bucket_offsets(d, [label], "_bucket", ["_one"])
    q = spark.createDataFrame([(k, int(v)) for k, v in quota.items()],
                              T.StructType([T.StructField(label, df.schema[label].dataType),
                                            T.StructField("_quota", T.LongType())]))
    status = (offsets.join(F.broadcast(q), label)
              .withColumn("_status", F.when(F.col("_off__one") + F.col("_bt__one") <= F.col("_quota"),
                                            "test")
                                      .when(F.col("_off__one") >= F.col("_quota"), "train")
                                      .otherwise("edge"))
              .select(label, "_bucket", "_off__one", "_quota", "_status"))
    joined = d.join(F.broadcast(status), [label, "_bucket"])
    train_name, test_name = names
    settled = joined.where(F.col("_status") != "edge").withColumn(
        out_col, F.when(F.col("_status") == "test", test_name).otherwise(train_name))
    w = Window.partitionBy(label, "_bucket").orderBy("_key", "_copy")
    edge = (joined.where(F.col("_status") == "edge")
            .withColumn("_rank", F.col("_off__one") + F.row_number().over(w) - 1)
            .withColumn(out_col, F.when(F.col("_rank") < F.col("_quota"), test_name)
                        .otherwise(train_name))
            .drop("_rank"))
    out = settled.unionByName(edge)
    return out.select(*df.columns, out_col)


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows, n / (k * n_c), n_0 / n_1, and both combined for class 1."""
    spark = df.sparkSession
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    ratio = counts[0] / counts[1] if counts.get(1) and 0 in counts else None
    rows = []
    for c in sorted(counts):
        bw = n / (k * counts[c])
        combined = bw * ratio if c == 1 and ratio is not None else (bw if c != 1 else None)
        rows.append((c, counts[c], bw, ratio, combined))
    return spark.createDataFrame(rows, T.StructType([
        T.StructField(label, df.schema[label].dataType), T.StructField("rows", T.LongType()),
        T.StructField("balanced_weight", T.DoubleType()),
        T.StructField("positive_ratio", T.DoubleType()),
        T.StructField("combined_weight", T.DoubleType())]))


def with_weights(df: DataFrame, label: str, weights: DataFrame, column: str = "balanced_weight",
                 out: str = "weight") -> DataFrame:
    side = F.broadcast(weights.select(label, F.col(column).alias(out)))
    return df.join(side, label, "left")


def random_oversample(df: DataFrame, label: str, id_col: str, seed: int = 42,
                      flag: str = "synthetic") -> DataFrame:
    """All rows (flag 0) plus minority copies drawn with replacement (flag 1)
    until both classes are equally frequent.

    Minority rows get an exact 0..m-1 index by hash rank; each of the d draws
    is a hash of (seed, draw number) modulo m, joined to that index.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    base = df.where(F.col(label).isNotNull()).withColumn(flag, F.lit(0))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c if isinstance(c, int) else 0))
    m, d = counts[minority], counts[majority] - counts[minority]
    if d == 0:
        return base
    rows = with_draw_key(df.where(F.col(label) == minority), id_col, seed)
    indexed = exact_rank(rows, [label], "_key", ["_copy"]).withColumnRenamed("_rank", "_idx")
    draws = spark.range(d).select(F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(m))
                                  .alias("_idx"))
    added = (draws.join(indexed, "_idx").drop("_idx", "_key", "_copy")
             .withColumn(flag, F.lit(1)))
    return base.unionByName(added.select(*base.columns))


def _unit_draw(seed: int, col: str):
    """A repeatable uniform number in [0, 1) from a hash of (seed, col)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(col)), 11)
    return bits.cast("double") / float(1 << 53)


def smote_oversample(df: DataFrame, label: str, id_col: str, feature_cols: list[str],
                     k: int = 5, seed: int = 42, flag: str = "synthetic") -> DataFrame:
    """All labelled rows (flag 0) plus synthetic minority rows (flag 1) until
    both classes are equally frequent.

    Each synthetic row starts from a minority row drawn with replacement and
    moves a uniform fraction u in [0, 1) of the way to one of its k nearest
    minority neighbours (exact Euclidean search over the unscaled features,
    see :mod:`aeroprism.operators.neighbours`): x + u * (neighbour - x).
    Indicator columns therefore come out fractional. Synthetic rows have a
    null id; columns other than the label and the features are null too.
    """
    from aeroprism.operators import neighbours as nb

    spark = df.sparkSession
    counts = class_counts(df, label)
    base = df.where(F.col(label).isNotNull()).withColumn(flag, F.lit(0))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c if isinstance(c, int) else 0))
    m, d = counts[minority], counts[majority] - counts[minority]
    if d == 0:
        return base
    if m < 2:
        raise ValueError("synthetic rows need at least two minority rows")
    k = min(k, m - 1)
    vec = F.array(*[F.col(c).cast("double") for c in feature_cols])
    rows = with_draw_key(df.where(F.col(label) == minority), id_col, seed)
    indexed = (exact_rank(rows, [label], "_key", ["_copy"]).withColumnRenamed("_rank", "_idx")
               .select("_idx", vec.alias(nb.VEC)))
    points = nb.distinct_points(df.where(F.col(label) == minority), feature_cols).persist()
    near = nb.nearest_neighbours(points, k)
    starts = indexed.join(points.select(nb.PID, nb.VEC), nb.VEC).select("_idx", nb.PID)
    draws = spark.range(d).select(
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(m)).alias("_idx"),
        F.pmod(F.xxhash64(F.lit(seed + 2), F.col("id")), F.lit(k)).cast("int").alias("_slot"),
        _unit_draw(seed + 3, "id").alias("_u"))
    vectors = points.select(F.col(nb.PID).alias("_nid"), F.col(nb.VEC).alias("_to"))
    # (row index, slot) -> (row vector, neighbour vector): m * k rows, so the
    # d draws meet it in a single join.
    pairs = (starts.join(near.select(nb.PID, "_slot", "_nid"), nb.PID)
             .join(vectors, "_nid")
             .join(points.select(nb.PID, F.col(nb.VEC).alias("_from")), nb.PID)
             .select("_idx", "_slot", "_from", "_to"))
    made = (draws.join(pairs, ["_idx", "_slot"])
            .select(F.zip_with("_from", "_to", lambda a, b: a + F.col("_u") * (b - a))
                    .alias("_new")))
    fields = {f.name: f.dataType for f in base.schema.fields}
    added = made.select(*[
        (F.lit(minority).cast(fields[c]) if c == label
         else F.lit(1).alias(flag) if c == flag
         else F.col("_new")[feature_cols.index(c)].alias(c) if c in feature_cols
         else F.lit(None).cast(fields[c])).alias(c)
        for c in base.columns])
    return base.unionByName(added)
