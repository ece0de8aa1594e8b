"""Documents reordered for fill-in-the-middle training.

A text is cut at two places into prefix, middle and suffix, which are joined
again in another order behind marks. The cuts and the form depend on a hash of
the document's id alone, so a repeated run gives the same output.

The work is done on Arrow arrays, a batch at a time: texts become lists of
units, the units are flattened beside the index of their list, each gets its
ordinal there, units of one role are filtered out and rebuilt as lists, and
joined pieces become the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
UNITS = ("character", "word", "line")
# Bytes of text that are taken apart at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 21


def units(texts: pa.Array, unit: str = "character") -> pa.ListArray:
    """Each text as the list of its units; joined, they are the text again.

    A word brings the blanks behind it, a line its line end. The units share
    the memory of the texts.
    """
    texts = texts.cast(pa.string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1] if ends else np.zeros(1, np.int32)
    chars = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    if unit == "character":
        starts = (chars & 0xC0) != 0x80
    else:
        before = np.concatenate([[10], chars[:-1]])[:len(chars)]
        blank = (before == 32) | (before >= 9) & (before <= 13)
        starts = before == 10 if unit == "line" else blank & (chars != 32) & ((chars < 9) | (chars > 13))
    first = ends[:-1][ends[:-1] < ends[1:]] - ends[0]
    starts[first] = True
    at = np.append(np.flatnonzero(starts), len(chars)).astype(np.int32)
    lists = np.searchsorted(at, ends - ends[0]).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at + ends[0]), data or pa.py_buffer(b""))
    return pa.ListArray.from_arrays(pa.array(lists), flat)


def rearranged(texts: pa.Array, forms: pa.Array, draws: tuple[pa.Array, pa.Array], unit: str) -> list[pa.Array]:
    """``(n, form, prefix length, middle length, output)`` of a slice of a batch."""
    lists = units(texts, unit)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.sort([d.to_numpy(zero_copy_only=False) % (n + 1) for d in draws], axis=0)
    moved = pc.not_equal(forms, "plain").to_numpy(zero_copy_only=False)
    parent = pc.list_parent_indices(lists).to_numpy()
    flat = pc.list_flatten(lists)
    ordinal = np.arange(len(parent)) - lists.offsets.to_numpy()[parent]
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    pieces, lengths = {}, {}
    for k, name in enumerate(("prefix", "middle", "suffix")):
        own = (role == k) & moved[parent]
        ends = np.concatenate([[0], np.cumsum(np.bincount(parent[own], minlength=len(n)))]).astype(np.int32)
        piece = pa.ListArray.from_arrays(pa.array(ends), flat.filter(pa.array(own)))
        pieces[name] = pc.binary_join(piece, "")
        lengths[name] = pc.if_else(pa.array(moved), pc.utf8_length(pieces[name]).cast(pa.int64()), None)
    output = texts
    for form, order in ORDERS.items():
        joined = pc.binary_join_element_wise(*(x for p in order for x in (MARKS[p], pieces[p])), "")
        output = pc.if_else(pc.equal(forms, form), joined, output)
    return [pa.array(n), forms, lengths["prefix"], lengths["middle"], output]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Starts and lengths of runs of rows with about ``SLICE_BYTES`` of text."""
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield at, end - at
        at = end


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "character",
                   rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)``, one row per input row.

    ``n`` counts the text's units: characters, words or lines. ``rate`` of 100
    texts are rearranged, ``suffix_first`` of 100 of them with the suffix in
    front (form ``spm``), the others with the prefix (``psm``). Empty texts and
    those that contain a mark stay ``plain``, with null lengths. A null text is
    empty. Rows with one id are cut by the same draws; a null id draws like an
    empty one. Other columns are not read.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.rlike("|".join(MARKS.values()))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= rate), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    rows = docs.select(F.col(id_col), text.alias("text_"), form.alias("form_"), draw[0].alias("first_"),
                       draw[1].alias("second_"))
    none = F.lit(None).cast("long")
    schema = rows.select(F.col(id_col), F.lit(0).cast("long").alias("n"), F.col("form_").alias("form"),
                         none.alias("prefix_chars"), none.alias("middle_chars"), F.col("text_").alias("output")).schema
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows_ in _slices(batch.column(1)):
                key, texts, forms, *draws = batch.slice(at, rows_).columns
                made = rearranged(texts, forms, tuple(draws), unit)
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([key, *made], target)], schema=target)

    return rows.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(MARKS.values()), -1)
    text = output
    for name, order in ORDERS.items():
        piece = {p: F.get(parts, F.lit(k + 1)) for k, p in enumerate(order)}
        text = F.when(form == name, F.concat(piece["prefix"], piece["middle"], piece["suffix"])).otherwise(text)
    return text
