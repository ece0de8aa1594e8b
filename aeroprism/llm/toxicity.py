"""Toxicity of documents, read through disguised spelling.

Words written with look-alike characters, inserted blanks or stretched letters
are seen as noisy output of plain words. Each becomes a lattice of characters
that could have been meant, and Viterbi decoding picks the path that a
character language model, counted over the whole corpus, finds likeliest. A
logistic regression then scores the restored words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from aeroprism.session import persist

# Letters that a character is used for, and homoglyphs from other alphabets.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
}
ANY_LETTER = "abcdefghijklmnopqrstuvwxyz"
# Nats that a disguise costs against a plain letter.
SWAPPED, MASKED, STRETCHED, SILENT, BROKEN = 1.0, 3.0, 0.5, 1.0, 3.0

BASE, ORDER = 27, 4
STEP = 1 << 22
MEMO_ENTRIES = 400_000
SPACED = re.compile(r"(?<!\S)\S(?:\s{1,2}\S){2,}(?!\S)")
RUNS = re.compile(r"(.)\1*", re.S)
OUTER = ".,;:!?\"'()[]{}«»“”„…-–—*#%&"
# Rows that the classifier is fitted on, at most (in expectation).
TRAINING_ROWS = 12_000


def _letter_table() -> bytes:
    """Latin-1 bytes to 1-26 for letters, accents dropped, and 0 for the rest."""
    folded = dict(zip("àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "aaaaaaaceeeeiiiidnoooooouuuuytys"))
    plain = (folded.get(chr(i), chr(i)) for i in range(256))
    return bytes(ord(c) - 96 if "a" <= c <= "z" else 0 for c in plain)


LETTERS = _letter_table()


def letters(text: str) -> bytes:
    return text.lower().encode("latin-1", "replace").translate(LETTERS)


def count_letters(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(gram, n)``: how often each run of four characters occurs in all texts."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BASE ** ORDER, np.int64)
        for batch in batches:
            codes = np.frombuffer(letters("\n".join(["", *batch.column(0).to_pylist(), ""])), np.uint8)
            for at in range(0, len(codes) - ORDER + 1, STEP):
                part = codes[at:at + STEP + ORDER - 1].astype(np.int32)
                grams = part[:1 - ORDER].copy()
                for i in range(1, ORDER):
                    grams *= BASE
                    grams += part[i:len(part) - ORDER + 1 + i]
                total += np.bincount(grams, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                                         names=["gram", "n"])

    return rows.mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def language_model(counts: DataFrame) -> np.ndarray:
    """Cost in nats of each letter after the three before it (27**4 numbers).

    What stands before a word's start doesn't matter. Sparse contexts lean on
    the letter before alone.
    """
    found = counts.toPandas()
    grams = np.zeros(BASE ** ORDER)
    grams[found["gram"].to_numpy()] = found["n"].to_numpy()
    grams = grams.reshape((BASE,) * ORDER)
    starts, seconds = grams[:, :, 0].sum((0, 1)), grams[:, 0].sum(0)
    grams[:, :, 0] = starts
    grams[:, 0, 1:] = seconds[1:]
    single = grams.sum((0, 1, 2)) + 1
    pairs = grams.sum((0, 1))
    pairs = (pairs + 10 * single / single.sum()) / (pairs.sum(-1, keepdims=True) + 10)
    full = (grams + 5 * pairs) / (grams.sum(-1, keepdims=True) + 5)
    return -np.log(full).astype(np.float32).ravel()


def _choices(char: str, length: int) -> list[tuple[str, float]]:
    """What a run of one character can stand for, with costs."""
    if char.isalpha() and char not in LOOKALIKES:
        if length == 1:
            return [(char, 0.0)]
        return [(char, STRETCHED if length > 2 else 2.0), (char * 2, STRETCHED if length > 2 else 0.0)]
    meant = ANY_LETTER if char == "*" else LOOKALIKES.get(char, "")
    cost = MASKED if char == "*" else SWAPPED
    found = [(c, cost) for c in meant] + ([(c * 2, cost) for c in meant] if length > 1 else [])
    if not char.isdigit() and not char.isalpha():
        found.append(("", SILENT if meant else 0.0))
    return [*found, (" ", BROKEN)]


def decode(text: str, costs: np.ndarray) -> str:
    """The likeliest plain text behind a disguised one (exact Viterbi search)."""
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for run in RUNS.finditer(text.lower()):
        after: dict[int, tuple[float, tuple | None]] = {}
        for meant, price in _choices(run[1], len(run[0])):
            codes = letters(meant)
            for state, (cost, path) in paths.items():
                cost += price
                for code in codes:
                    if code or state % BASE:  # blanks after a blank are free
                        cost += float(costs[state * BASE + code])
                    state = (state * BASE + code) % BASE ** 3 if code else 0
                if state not in after or cost < after[state][0]:
                    after[state] = cost, (path, meant)
        paths = after
    ends = ((cost + float(costs[state * BASE]) * (state > 0), path) for state, (cost, path) in paths.items())
    path, parts = min(ends, key=lambda x: x[0])[1], []
    while path:
        path, meant = path
        parts.append(meant)
    return "".join(reversed(parts))


class Restorer:
    """Splits texts into plain words; disguised ones are decoded."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def plain(self, token: str) -> list[str]:
        bare = token.strip(OUTER).lower()
        if bare.isalpha() and bare.isascii() and not any(len(r) > 2 for r in self._long(bare)):
            return [bare]
        if not any(c.isalpha() for c in token) and (len(token) < 3 or token.isdigit()
                                                    or not all(c in LOOKALIKES or c == "*" for c in token)):
            return []
        if bare.isalpha() and not any(c in LOOKALIKES for c in bare) and not self._long(bare):
            return [bare]
        return decode(token.strip(".,;:?\"'"), self.costs).split()

    @staticmethod
    def _long(word: str) -> list[str]:
        return [m[0] for m in re.finditer(r"(.)\1\1+", word)]

    def spaced(self, text: str) -> list[str]:
        """Words whose letters stand apart."""
        found = {" ".join(m[0].split()) for m in SPACED.finditer(text)}
        return [w for run in found if any(c.isalpha() for c in run) and len(set(run)) > 2
                for w in decode(run, self.costs).split()]


def features(word: str) -> list[str]:
    """The word and its first four and five letters, which inflections share."""
    return [word, *("^" + word[:n] for n in (4, 5) if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Language-model costs, weights of features and the intercept."""

    costs: np.ndarray
    weights: dict[str, float]
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, spark: SparkSession, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled documents; the language model counts all of ``docs``.

    ``labels(id_col, label_col)`` holds 0 or 1; null labels and ids are ignored,
    an id labelled twice takes the higher label. A hash of the id draws about
    ``training_rows`` of them. Without both labels the score is the same for
    all: 0 if no label is 1.
    """
    costs = language_model(count_letters(docs, text_col))
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("known_id")).agg(F.max(label_col).cast("double").alias("label")))
    share = min(1.0, training_rows / max(1, known.count()))
    drawn = persist(known.where(F.pmod(F.xxhash64(F.lit("fit"), "known_id"), F.lit(1_000_000)) < share * 1_000_000),
                    spark, "drawn-labels")
    shared = spark.sparkContext.broadcast(costs)

    def words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(shared.value)
        for batch in texts:
            yield pd.Series([sorted({f for t in set(text.split()) for w in restorer.plain(t) for f in features(w)}
                                    | {f for w in restorer.spaced(text) for f in features(w)})
                             for text in batch])

    split = F.pandas_udf(words, ArrayType(StringType()))
    # Copies of one text count once, so that they don't outweigh other texts.
    texts = docs.select(F.col(id_col).alias("text_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = persist(texts.join(drawn, F.col("text_id") == F.col("known_id")).groupBy("text").agg(F.max("label").alias("label"))
                   .select("label", split("text").alias("words")), spark, "training-words")
    ends = rows.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if ends[0] == ends[1]:
        return ToxicityModel(costs, {}, 20.0 if ends[1] else -20.0)
    vector = CountVectorizer(inputCol="words", outputCol="features", binary=True, minDF=5.0, vocabSize=1 << 17)
    shared_words = rows.select(F.explode("words").alias("word")).groupBy("word").count()
    most = shared_words.agg(F.max("count")).first()[0]
    if most is None:  # no text has a word
        return ToxicityModel(costs, {}, -20.0)
    terms = vector.setMinDF(min(5.0, float(most))).fit(rows)
    # Both labels weigh the same, else one toxic word in a text seldom suffices.
    share = ends[2]
    weighted = terms.transform(rows).withColumn(
        "weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    model = LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.5, standardization=False,
                               weightCol="weight").fit(weighted)
    weights = {t: float(w) for t, w in zip(terms.vocabulary, model.coefficients.toArray()) if w}
    return ToxicityModel(costs, weights, float(model.intercept))


def toxicity(model: ToxicityModel, spark: SparkSession, text: Column) -> Column:
    """Score between 0 and 1 of a text column; a null text is empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = shared.value
        restorer, memo = Restorer(found.costs), {}
        known = found.weights.keys()

        def hits(token: str) -> tuple:
            if len(memo) >= MEMO_ENTRIES:
                memo.clear()
            value = tuple(f for w in restorer.plain(token) for f in features(w) if f in known)
            if len(token) < 64:
                memo[token] = value
            return value

        for batch in texts:
            scores = []
            for text in batch:
                seen = set()
                for token in set(text.split()):
                    seen.update(memo[token] if token in memo else hits(token))
                seen.update(f for w in restorer.spaced(text) for f in features(w) if f in known)
                total = found.intercept + math.fsum(found.weights[f] for f in seen)
                scores.append(1 / (1 + math.exp(-max(-50.0, min(50.0, total)))))
            yield pd.Series(scores, dtype="float64")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))
