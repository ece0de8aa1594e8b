"""Byte-level BPE encoding and decoding of whole texts.

A segment tree over the byte positions of a piece holds the leftmost pair of
lowest rank. A merge updates the two neighbouring pairs and removes one, each in
logarithmic time, so a piece of n bytes takes O(n log n), however long it is.
Nodes have up to ``FAN_OUT`` children: most words fit into one node.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_ENTRIES = 350_000
FAN_OUT = 32
NONE = 1 << 62


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of lowest rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    pairs = [NONE if (rank := rank_of(piece[i:i + 2])) is None else rank * n + i for i in range(n)]
    pairs[-1] = NONE
    upper, top = [], pairs
    while len(top) > FAN_OUT:
        top = [min(top[i:i + FAN_OUT]) for i in range(0, len(top), FAN_OUT)]
        upper.append(top)

    def put(i: int, rank: int | None) -> None:
        pairs[i] = NONE if rank is None else rank * n + i
        below = pairs
        for level in upper:
            i //= FAN_OUT
            level[i] = min(below[i * FAN_OUT:(i + 1) * FAN_OUT])
            below = level

    after = list(range(1, n + 1))
    before = list(range(-1, n))
    while (lowest := min(top)) < NONE:
        i = lowest % n
        gone = after[i]
        end = after[gone]
        after[i] = end
        before[end] = i
        put(gone, None)
        put(i, rank_of(piece[i:after[end]]) if end < n else None)
        if i:
            prior = before[i]
            put(prior, rank_of(piece[prior:end]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Memo(dict):
    """Packed 32-bit ids of the pieces seen so far; unseen ones are merged.

    The memo has two generations. When the young one is full it replaces the old
    one, so memory is bounded and frequent pieces stay.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece) or array("i", merge(piece.encode(), self.ranks)).tobytes()
        if len(piece) < 64:
            if len(self) >= MEMO_ENTRIES:
                self.old = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts into packed ids."""

    def __init__(self, path: str):
        self.pieces = regex.compile(SPLIT).findall
        self.memo = Memo(load_ranks(path))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, self.pieces(text)))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: str | None = None) -> DataFrame:
    """``(id_col, token_ids)``, one row per input row.

    A null or empty text has no tokens. No special tokens are recognised or
    added. ``ranks`` is the rank file's path, by default in TOKENIZER_DIR.
    """
    path = ranks or default_ranks()
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = rows.select(id_col, F.array(F.lit(0)).alias("token_ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            packed = list(map(encoder.encode, batch.column(1).to_pylist()))
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                names=[id_col, "token_ids"])

    return rows.mapInArrow(run, schema)


def decode_tokens(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids",
                  ranks: str | None = None) -> DataFrame:
    """``(id_col, ids_col, decoded)``: the bytes that the ids stand for.

    A null list decodes to no bytes; an id outside the vocabulary is an error.
    """
    path = ranks or default_ranks()
    rows = tokens.select(id_col, ids_col)
    schema = rows.withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = load_ranks(path)
        table = sorted(found, key=found.get)
        for batch in batches:
            lists = batch.column(1)
            texts = [b"".join(map(table.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b""
                     for x in lists]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(texts, pa.binary())], names=[id_col, ids_col, "decoded"])

    return rows.mapInArrow(run, schema)
