"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are compared exactly, in tiles, with exclusive-or and bit
counts. Two fingerprints within a radius also have population counts within it,
so a tile pair whose counts differ by more is skipped. The counts are taken per
quarter of the fingerprint, which skips far more pairs than one total would:
the sum of the four differences is at most the bit distance. Each tile belongs
to one combination of four counts, of which there are at most 17**4.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.llm.arrow import map_rows
from aeroprism.llm.components import connected_components, spanning_links
from aeroprism.session import persist

SEED = 42
TILE_ROWS = 8192
STEP = 1 << 18


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the word shingles of one UTF-8 text, as an unsigned integer.

    A-Z is lowered, words are separated by ASCII blanks, shingles keep their
    repeats. A bit is 1 if more than half the XXH64 values have it.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    total = len(tokens) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, STEP):
        n = min(STEP, total - at)
        shingles = map(b" ".join, zip(*(tokens[at + i:at + i + n] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(id, fp)`` per row; ``fp`` holds the 64 bits as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("fp")).schema

    def start():
        def row(key, text):
            value = fingerprint(text, words)
            return key, value - (1 << 64) if value >> 63 else value
        return row

    return map_rows(rows, schema, start)


def _cell() -> Column:
    """The four population counts of ``fp`` as one number in base 32."""
    counts = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(65535)))
              for i in range(4)]
    return sum(c * 32 ** i for i, c in enumerate(counts)).cast("int")


def _neighbours(radius: int) -> list[int]:
    """Half of the differences between cells that hold pairs within the radius."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4)
             if 0 < sum(map(abs, s)) <= radius]
    return sorted(d for s in steps if (d := sum(x * 32 ** i for i, x in enumerate(s))) > 0)


def close_pairs(home: np.ndarray, guests: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of a tile's rows with each other and with its guests."""
    for at in range(0, len(home), 512):
        block = home[at:at + 512, None]
        for other, own in ((home[at:], True), (guests, False)):
            for b in range(0, len(other), TILE_ROWS):
                part = other[b:b + TILE_ROWS]
                i, j = np.nonzero(np.bitwise_count(block ^ part[None, :]) <= radius)
                if own:
                    i, j = i[i < j + b], j[i < j + b]
                yield from zip(block[i, 0].tolist(), part[j].tolist())


def linked_fingerprints(distinct: DataFrame, spark: SparkSession, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits.

    ``distinct`` holds every ``fp`` once. A dense group gives one link per
    member, not all its pairs. Cells above ``TILE_ROWS`` rows are cut into
    blocks, and each pair of blocks is one task's work.
    """
    cells = distinct.select("fp", _cell().alias("cell"))
    # At most 17**4 rows, whatever the input.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    sizes = persist(sizes, spark, "cell-sizes")
    steps = F.array(F.lit(0), *map(F.lit, _neighbours(radius)))
    widest = (sizes.select(F.explode(F.transform(steps, lambda s: F.col("cell") - s)).alias("cell"),
                           F.col("blocks").alias("guests"))
              .groupBy("cell").agg(F.max("guests").alias("guests")))
    homes = F.broadcast(sizes.join(F.broadcast(widest), "cell"))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    own = (cells.join(homes, "cell")
           .select("cell", block.alias("i"), "guests", "fp", F.lit(True).alias("home"))
           .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("guests") - 1))))
    # A guest meets every block of each neighbouring cell, and of its own cell
    # the blocks before its own.
    guest = (cells.join(F.broadcast(sizes), "cell")
             .select("fp", F.col("cell").alias("from"), block.alias("j"),
                     F.explode(F.transform(steps, lambda s: F.col("cell") - s)).alias("cell"))
             .join(homes, "cell")
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where((F.col("from") != F.col("cell")) | (F.col("i") < F.col("j")))
             .select("cell", "i", "j", "fp", F.lit(False).alias("home")))
    tiles = own.select("cell", "i", "j", "fp", "home").union(guest)
    schema = distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).schema

    def compare(table: pa.Table) -> pa.Table:
        fp = table["fp"].to_numpy().view(np.uint64)
        home = table["home"].to_numpy()
        links = spanning_links(close_pairs(fp[home], fp[~home], radius))
        signed = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": signed[:, 0], "b": signed[:, 1]})

    return tiles.groupBy("cell", "i", "j").applyInArrow(compare, schema)


def near_duplicates(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id",
                    text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per input row.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id``
    is the smallest id reachable over links, itself included. A null text is
    empty; texts without a word have fingerprint zero and link like any other.
    Rows without an id take part, and ``component_id`` is null only where no
    row of the component has an id. Other columns are not read.
    """
    each = persist(fingerprints(docs, id_col, text_col, words), spark, "fingerprints")
    groups = persist(each.groupBy("fp").agg(F.min("id").alias("first")), spark, "fingerprint-groups")
    links = persist(linked_fingerprints(groups.select("fp"), spark, radius), spark, "near-fingerprints")
    found = connected_components(links, spark).withColumnRenamed("node", "fp")
    rooted = groups.join(found, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = persist(rooted.join(smallest, "root").select("fp", "component_id"), spark, "fingerprint-components")
    return each.join(component, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id",
                       text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group.

    The row with the smallest id stays; if several texts have that id, one of them,
    and of equal rows one. Texts that share an id but aren't near copies all
    stay. Rows without an id can't be named as the one to keep: they are compared
    with none and all stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    named = docs.where(F.col(id_col).isNotNull())
    found = near_duplicates(named.select(key.alias("row"), text.alias("text")), spark, "row", "text", words, radius)
    keepers = persist(found.where(F.col("row") == F.col("component_id"))
                      .groupBy(F.col("row").alias("keep_row")).agg(F.count("*").alias("rows_")),
                      spark, "kept-documents")
    once, often = keepers.where("rows_ = 1").select("keep_row"), keepers.where("rows_ > 1").select("keep_row")
    kept = named.join(once, key == F.col("keep_row"), "left_semi")
    if not often.isEmpty():
        again = named.join(often, key == F.col("keep_row"), "left_semi")
        kept = kept.unionByName(again.dropDuplicates([id_col, text_col]))
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
