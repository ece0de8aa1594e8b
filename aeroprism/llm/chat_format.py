"""Conversations as token sequences with a loss mask.

A conversation is rendered whole and encoded once, with offsets. The character
spans of the assistant texts and the tokens' offsets are both sorted, so the
tokens of each span are found by binary search. The control strings that mark
turns are single tokens, hence no token lies across the edge of a text.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from tokenizers import AddedToken, Tokenizer

from aeroprism.llm.arrow import map_rows

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """The text with a backslash more between each ``<`` and ``|``.

    Every control string starts with ``<|``, so none is left.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == "assistant":
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += head, body, END
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that starts inside a span; both lists are sorted."""
    starts = np.array([a for a, _ in offsets], np.int64)
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, edges[:, 0], 1)
    np.add.at(steps, edges[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with the control strings as single tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         tokenizer: str | None = None) -> DataFrame:
    """``(conversation_col, formatted, token_ids, in_loss)`` per conversation.

    Turns are ordered by number, then role and text; repeated rows are turns of
    their own. Null roles and texts are empty. Rows without a conversation id
    form one conversation. A conversation is one training example, hence one row.
    """
    path = tokenizer or default_tokenizer()
    whole = turns.groupBy(F.col(conversation_col).alias("key")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("n"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")))).alias("turns"))
    schema = StructType([
        StructField(conversation_col, whole.schema["key"].dataType),
        StructField("formatted", StringType()),
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("in_loss", ArrayType(BooleanType()))])

    def start():
        encode = chat_tokenizer(path).encode

        def row(key, rows):
            text, spans = render([(t["role"], t["text"]) for t in rows])
            found = encode(text, add_special_tokens=False)
            return key, text, found.ids, loss_mask(found.offsets, spans).tolist()
        return row

    return map_rows(whole, schema, start)


def read_back(formatted: DataFrame, conversation_col: str = "conv_id",
              tokenizer: str | None = None) -> DataFrame:
    """What formatted conversations hold: ``(conversation_col, formatted, turns, loss_texts)``.

    ``turns`` comes from the formatted string, ``loss_texts`` from the tokens
    under the loss mask; both are unescaped.
    """
    path = tokenizer or default_tokenizer()
    rows = formatted.select(conversation_col, "formatted", "token_ids", "in_loss")
    pair = StructType([StructField("role", StringType()), StructField("text", StringType())])
    schema = StructType([rows.schema[conversation_col], rows.schema["formatted"], StructField("turns", ArrayType(pair)),
                         StructField("loss_texts", ArrayType(StringType()))])

    def start():
        decode = chat_tokenizer(path).decode

        def row(key, text, ids, mask):
            turns = [{"role": unescape(r), "text": unescape(t)} for r, t in TURNS.findall(text)]
            edges = np.flatnonzero(np.diff([False, *mask, False])).reshape(-1, 2).tolist()
            return key, text, turns, [unescape(decode(ids[a:b], skip_special_tokens=False)) for a, b in edges]
        return row

    return map_rows(rows, schema, start)
