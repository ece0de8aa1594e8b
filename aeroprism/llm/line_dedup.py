"""Removal of lines that repeat across documents.

Normalised lines are exploded and hashed, distinct documents are counted per
hash, lines over the threshold are dropped everywhere but in the document with
the largest id, and the rest is put together again by position. Everything is
DataFrame functions. Only hashes and ids are grouped; texts move at most once,
and not at all while the list of changed documents is small enough for Spark to
broadcast. A line found in a third of all documents is pre-aggregated before
the shuffle, and its joins are equi-joins that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.session import persist

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Space and the control characters U+0009 to U+000D.
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without outer blanks, with A-Z (and no other letter) lowered."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Pure ASCII lines take the much faster built-in lower().
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


def _hash(key: Column) -> Column:
    """128 bits, so that no two different lines are taken for one."""
    return F.struct(F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2"))


def drop_repeated_lines(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id",
                        text_col: str = "text", min_length: int = 20,
                        min_documents: int = 3) -> DataFrame:
    """``docs`` with ``text_col`` cleaned, plus ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``; a null or empty text is one empty line. Keys shorter
    than ``min_length`` code points are never dropped. Rows that share an id
    count as one document; rows without an id are no document, so their lines
    neither count nor go. Repeated rows are treated alike. A document that
    loses all lines keeps its row, with an empty text. Other columns pass
    through; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    ids = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), text.alias("text"))

    keys = (ids.select("id", F.explode(F.array_distinct(F.transform(
                F.split("text", "\n", -1), line_key))).alias("key"))
            .where(F.length("key") >= min_length).select("id", _hash(F.col("key")).alias("h")))
    repeated = persist(
        keys.groupBy("h").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("h", "keeper"), spark, "repeated-lines")

    places = (ids.select("id", F.xxhash64("text").alias("row"),
                         F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
              .withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
              .select("id", "row", "pos", _hash(F.col("key")).alias("h")))
    dropped = persist(
        places.join(repeated, "h").where(F.col("id") != F.col("keeper"))
        .groupBy(F.col("id").alias("drop_id"), F.col("row").alias("drop_row"))
        .agg(F.collect_set("pos").alias("drop_at")), spark, "dropped-lines")

    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    # Packed, so that no name of theirs meets one used here.
    packed = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    split = docs.select(packed.alias("others"), F.col(id_col).alias("id"), lines.alias("all_lines_"),
                        F.xxhash64(text).alias("row_hash_"))
    joined = split.join(dropped, (F.col("id") == F.col("drop_id")) & (F.col("row_hash_") == F.col("drop_row")), "left")
    every = F.sequence(F.lit(0), F.size("all_lines_") - 1)
    kept = F.when(F.col("drop_at").isNull(), F.array_join("all_lines_", "\n")).otherwise(
        F.array_join(F.transform(F.array_except(every, F.col("drop_at")),
                                 lambda i: F.get(F.col("all_lines_"), i)), "\n"))
    cleaned = joined.select("others", kept.alias("kept"), F.size("all_lines_").cast("long").alias("n_lines"),
                            F.coalesce(F.size("drop_at"), F.lit(0)).cast("long").alias("n_dropped"))
    rest = [F.col("others")[f"c{i}"].alias(c) for i, c in enumerate(others)]
    return cleaned.select(*rest, F.col("kept").alias(text_col), "n_lines", "n_dropped")
