"""Packing of documents into sequences of fixed length.

Bins are ordered by residual space and carry bitmaps of the sources and the
duplicate clusters they hold. From the smallest residual that fits, the search
goes on to its successors until a bin without a conflict is found, which then is
the tightest compatible one. Items are dealt evenly to shards of bounded size,
and each shard is packed by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroprism.session import persist

SHARD_ITEMS = 16_384


def _bits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Word and bit of each code, and the number of words of a bitmap."""
    return codes >> 6, np.uint64(1) << (codes & 63).astype(np.uint64), int(codes.max(initial=0) // 64 + 1)


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest items first.

    ``sources`` and ``clusters`` are small codes; no bin gets one twice. Every
    length is between 0 and ``capacity``.
    """
    n = len(lengths)
    marks = [_bits(np.unique(codes, return_inverse=True)[1]) for codes in (sources, clusters)]
    held = [np.zeros((n, words), np.uint64) for _, _, words in marks]
    room, order = np.empty(n, np.int64), np.empty(n, np.int64)  # ascending residuals, and whose they are
    bins, offsets, used = np.empty(n, np.int64), np.empty(n, np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at, step, place = int(np.searchsorted(room[:used], length)), 32, -1
        while at < used:
            near = order[at:min(at + step, used)]
            clash = np.zeros(len(near), np.uint64)
            for (word, bit, _), bitmap in zip(marks, held):
                clash |= bitmap[near, word[item]] & bit[item]
            free = clash == 0
            if free.any():
                place = at + int(free.argmax())
                break
            at, step = at + step, step * 2
        if place < 0:
            place, left, which = used, capacity, used
            used += 1
        else:
            left, which = int(room[place]), int(order[place])
        bins[item], offsets[item] = which, capacity - left
        for (word, bit, _), bitmap in zip(marks, held):
            bitmap[which, word[item]] |= bit[item]
        to = int(np.searchsorted(room[:place], left - length))
        room[to + 1:place + 1] = room[to:place].copy()
        order[to + 1:place + 1] = order[to:place].copy()
        room[to], order[to] = left - length, which
    return bins, offsets


def pack_documents(docs: DataFrame, length: Column, source: Column, cluster: Column,
                   id_col: str = "doc_id", capacity: int = 8192, per_source: int = 4) -> DataFrame:
    """Where every part of every document goes.

    Returns ``(bin_id, bin_offset, id_col, start, length)``: a document longer
    than ``capacity`` is cut into parts, each with its ``start``. No bin holds
    two documents of one cluster, or more than ``per_source`` of one source: each
    source is dealt into so many parts, and no bin gets one part twice. A null length counts as 0, a
    null source or cluster conflicts with nothing. Repeated rows are packed each.
    """
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long")
    # Numbered in the written table: a task that runs again can't change the numbers.
    items = persist(docs.select(
        F.col(id_col).alias("id"), size.alias("size"), F.xxhash64(source).alias("source"), source.isNull().alias("alone"),
        F.xxhash64(cluster).alias("cluster"), cluster.isNull().alias("single"),
        F.monotonically_increasing_id().alias("row")), docs.sparkSession, "items-to-pack")
    # A row without a source or cluster gets a code of its own.
    part_of_source = F.xxhash64("source", F.pmod(F.xxhash64("row"), F.lit(per_source)))
    items = items.select("id", "size", "row", F.when(F.col("alone"), -F.col("row") - 1).otherwise(part_of_source).alias("source"),
                         F.when(F.col("single"), -F.col("row") - 1).otherwise(F.col("cluster")).alias("cluster"))
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0)).cast("long")
    parts = items.select("id", "row", "source", "cluster", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), last)).alias("part"))
    total = items.agg(F.sum(last + 1)).first()[0] or 0
    shards = max(1, -(-total // SHARD_ITEMS))
    dealt = parts.select(
        F.pmod(F.xxhash64("row", "part"), F.lit(shards)).alias("shard"), "id",
        (F.col("part") * capacity).alias("start"),
        F.least(F.col("size") - F.col("part") * capacity, F.lit(capacity)).alias("length"), "source", "cluster")
    schema = dealt.select(F.col("shard").alias("bin_id"), F.col("start").alias("bin_offset"),
                          F.col("id").alias(id_col), "start", "length").schema

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit(lengths, table["source"].to_numpy(), table["cluster"].to_numpy(), capacity)
        return pa.table([pa.array(bins + (table["shard"][0].as_py() << 32)), pa.array(offsets),
                         table["id"], table["start"], table["length"]], names=schema.names)

    return dealt.groupBy("shard").applyInArrow(pack, schema)
