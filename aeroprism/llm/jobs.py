"""The operators applied to whole tables, each a function of (spark, folder).

``folder`` holds ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.llm.byte_bpe import decode_tokens, encode_texts
from aeroprism.llm.chat_format import format_conversations, read_back
from aeroprism.llm.embedding_dedup import link_vectors
from aeroprism.llm.fill_middle import fill_in_middle, restored
from aeroprism.llm.html_extract import extract_main_text
from aeroprism.llm.language_id import identify_languages
from aeroprism.llm.line_dedup import drop_repeated_lines
from aeroprism.llm.maxent_lm import score_texts
from aeroprism.llm.packing import pack_documents
from aeroprism.llm.simhash import near_duplicates
from aeroprism.llm.topk_search import top_inner_products
from aeroprism.llm.toxicity import fit_toxicity, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of near-equal embeddings of one label, and which vector of a group stays."""
    found = link_vectors(table(spark, folder, "embeddings"), spark)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is left for evaluation."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels, spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(model, spark, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(docs: DataFrame, spark: SparkSession) -> DataFrame:
    """Documents as byte sequences of 8,192 with an end mark after each.

    No sequence holds two near copies, whatever their case.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = docs.select(F.struct("doc_id", "source", size.alias("size")).alias("doc"), F.lower("text").alias("text"))
    grouped = near_duplicates(rows, spark, "doc").select("doc.*", "component_id")
    return pack_documents(grouped, F.col("size"), F.col("source"), F.col("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every part of every document lies in the packed training sequences."""
    return packed_documents(table(spark, folder, "documents"), spark)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations and their loss masks hold."""
    formatted = format_conversations(turns)
    found = read_back(formatted)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, and a digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, spark).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), spark)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page from its text, markup, suffix and host."""
    pages = table(spark, folder, "pages")
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1)
    texts = extract_main_text(pages.select("page_id", F.struct(
        host.alias("host"), F.regexp_extract(host, r"([^.]+)\.?$", 1).alias("suffix"),
        declared.alias("declared")).alias("url"), "html"))
    return identify_languages(texts.select("page_id", "text", "url.*"), spark, "page_id", "text",
                              "declared", "host", "suffix")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_texts(table(spark, folder, "documents"))
    return decode_tokens(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, spark)


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    return fill_in_middle(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    # Another fifth than the one held out of the toxicity labels.
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    keyed = docs.select(F.struct("doc_id", unseen.alias("held_out")).alias("doc"), "text")
    return score_texts(keyed, ~F.col("doc.held_out"), spark, "doc").select("doc.*", "*").drop("doc")
