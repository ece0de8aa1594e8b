"""A training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before kept, and its output is
written before the next one starts, so a lost executor never sends the job back
to the beginning. The last stage returns where each document lies in the packed
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.llm.jobs import held_out, packed_documents, table
from aeroprism.llm.language_id import keep_identified
from aeroprism.llm.line_dedup import drop_repeated_lines
from aeroprism.llm.simhash import keep_one_per_group
from aeroprism.llm.toxicity import fit_toxicity, toxicity
from aeroprism.session import persist


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels, spark)
    return docs.where(toxicity(model, spark, F.col("text")) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the known languages."""
    return keep_identified(docs, spark)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars`` follows the text."""
    found = drop_repeated_lines(docs, spark)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs, spark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every part of every document in the training sequences."""
    return packed_documents(docs, spark)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("repeated lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
