"""Language-model scores of texts by a hashed maximum-entropy model.

The next word is predicted in four steps. Words belong to 4,096 classes, which
are written as three digits of base 16, and each digit is one softmax over 16
values. Its scores are sums of weights of the features seen: the word before, the
two before together if both are frequent, and the second and third before alone
(skips), all hashed into one table of bounded size. The 2,048 most frequent words are classes of their
own. The others are classed by their ending, and within a class a word has its
smoothed share of the corpus counts, so that the probabilities of all words and
one for anything unseen add up to 1.

Tasks train on their documents by gradient steps; their changes are averaged, each
weight by how often a task has seen its feature. Counts of rare words never leave
the cluster: they meet the scored documents in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aeroprism.session import persist

DIGITS, WIDTH = 3, 16
CLASSES = WIDTH ** DIGITS
OWN = CLASSES // 2
# A word with at least this share of all tokens is looked up in memory, so there are at most 2**18.
FREQUENT = 1 / (1 << 18)
ROW_BITS = 18
CHUNKS = 64
RATE, BATCH = 0.15, 4096
# A row of the weight table and the number of a step (a digit of a token of a batch) fit in 32 bits.
STEP_BITS = 32 - ROW_BITS
# Pairs of words before are a feature where both are among so many of the most frequent.
PAIRED = 1000
LARGEST = 16.0
# Training tokens that one task takes, where the input has that many.
TASK_TOKENS = 4_000_000
# Shares of the training documents that each round learns from; together all of them.
ROUNDS = (0.1, 0.9)
MERGED = 64
SLICE_BYTES = 1 << 20
COUNTER_WORDS = 500_000
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII blanks, with A-Z lowered, and an end."""
    found = text.lower().split()
    found.append(END)
    return found


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_BYTES`` of text."""
    total = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(total):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield batch.slice(at, end - at)
        at = end


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over a table with the one binary column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > COUNTER_WORDS:
                    yield told()
                    seen.clear()
        yield told()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % (CLASSES - OWN)


@dataclass
class Vocabulary:
    """Frequent words with their counts, and what the classes of the others weigh."""

    words: list[bytes]
    counts: np.ndarray
    class_mass: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.where(F.col("n") >= whole[0] * FREQUENT).toPandas().sort_values(["n", "word"], ascending=[False, True])
        ending = F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(CLASSES - OWN)).cast("int")
        mass = np.full(CLASSES - OWN, 0.5)
        for k, value in counts.groupBy(ending).agg(F.sum(F.col("n") + 0.5)).collect():
            mass[k] += value
        words, n = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64)
        for word, own in zip(words[:OWN], n):
            mass[_ending(word)] -= own + 0.5
        return cls(words, n, mass, int(whole[0]), int(whole[1]))


class Codes(dict):
    """Numbers of words; those of rare words stand for their ending.

    Rare words are also noted down in ``rare``.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__((w, i) for i, w in enumerate(vocabulary.words))
        self.frequent = len(vocabulary.words)
        self.rare: list[bytes] = []
        self.end = self[END]
        self.rare.clear()
        self.classes = np.concatenate([
            np.arange(min(OWN, self.frequent)), [OWN + _ending(w) for w in vocabulary.words[OWN:]],
            np.arange(OWN, CLASSES)]).astype(np.int32)

    def __missing__(self, word: bytes) -> int:
        self.rare.append(word)
        return self.frequent + _ending(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint32) + np.uint32(salt)) * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    return mixed * np.uint32(0x85EBCA6B)


def contexts(codes: np.ndarray, end: int) -> np.ndarray:
    """Hashed features of what stands before each token, one row per feature.

    Texts follow each other; nothing before a text's start counts.
    """
    def before(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[end], values[:-1]]).astype(np.int32)

    first = before(codes)
    second = np.where(first == end, end, before(first))
    third = np.where(second == end, end, before(second))
    one = _mixed(first, 1)
    pair = np.where((first < PAIRED) & (second < PAIRED), one ^ _mixed(second, 3), np.uint32(1))
    return np.stack([np.zeros(len(codes), np.uint32), one, pair, _mixed(second, 2), _mixed(third, 4)])


def _steps(features: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for each digit of each class, and the digits."""
    paths = np.stack([np.zeros_like(classes), 1 + (classes >> 8), 1 + WIDTH + (classes >> 4)])
    digits = np.stack([classes >> 8, classes >> 4 & 15, classes & 15]).ravel()
    rows = _mixed((features[:, None] ^ _mixed(paths, 5)).reshape(len(features), -1), 6)
    return (rows >> np.uint32(32 - ROW_BITS)).astype(np.int32), digits


def _scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the features' weights; ``LARGEST`` keeps their exponentials finite."""
    scores = weights.take(rows[0], axis=0, mode="clip")
    more = np.empty_like(scores)
    for own in rows[1:]:
        scores += weights.take(own, axis=0, out=more, mode="clip")
    return scores


def _sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(WIDTH, values.dtype)


def log_probabilities(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's class."""
    found = np.empty(len(classes))
    for at in range(0, len(classes), BATCH):
        rows, digits = _steps(features[:, at:at + BATCH], classes[at:at + BATCH])
        scores = _scores(weights, rows)
        chosen = scores[np.arange(len(digits)), digits]
        np.exp(scores, out=scores)
        found[at:at + BATCH] = (chosen - np.log(_sums(scores))).reshape(DIGITS, -1).sum(0, dtype=np.float64)
    return found


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the weight table in order, where each begins, how often it occurs, and at which steps.

    Row and step share one 32-bit number, since numbers sort much faster than positions do.
    """
    packed = (rows.astype(np.uint32) << np.uint32(STEP_BITS)) | np.arange(rows.shape[1], dtype=np.uint32)
    packed = np.sort(packed, axis=None)
    ordered = (packed >> np.uint32(STEP_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered, starts, np.diff(starts, append=len(ordered)), (packed & np.uint32((1 << STEP_BITS) - 1)).astype(np.int32)


def _group_sums(values: np.ndarray, found: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values[found]`` over groups that begin at ``starts``; most have one or two members."""
    sums = values.take(found.take(starts), axis=0)
    two, more = np.flatnonzero(lengths == 2), np.flatnonzero(lengths > 2)
    sums[two] += values.take(found.take(starts.take(two) + 1), axis=0)
    if len(more):
        members = values.take(found[np.repeat(lengths > 2, lengths)], axis=0)
        sizes = lengths.take(more)
        sums[more] = np.add.reduceat(members, np.cumsum(sizes) - sizes, axis=0)
    return sums


class Trainer:
    """Gradient steps on all digits of one task's tokens, with a rate for each feature."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.squares = np.full(len(weights), 1e-2, np.float32)
        self.seen = np.zeros(len(weights), np.float32)

    def learn(self, features: np.ndarray, classes: np.ndarray) -> None:
        for at in range(0, len(classes), BATCH):
            rows, digits = _steps(features[:, at:at + BATCH], classes[at:at + BATCH])
            missed = _scores(self.weights, rows)
            np.exp(missed, out=missed)
            missed *= (-1 / _sums(missed))[:, None]
            missed[np.arange(len(digits)), digits] += 1
            ordered, starts, lengths, found = _grouped(rows)
            touched = ordered.take(starts)
            step = _group_sums(missed, found, starts, lengths)
            squares = self.squares.take(touched) + np.einsum("ij,ij->i", step, step) / WIDTH
            self.squares[touched] = squares
            step *= (RATE / np.sqrt(squares))[:, None]
            step += self.weights.take(touched, axis=0)
            self.weights[touched] = np.clip(step, -LARGEST, LARGEST, out=step)
            self.seen[touched] += lengths


def _merged(parts: DataFrame, *by: str) -> DataFrame:
    """Sums of the packed numbers of each group."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.float32) for part in table["packed"])
        return pa.table({"chunk": table["chunk"][:1], "task": pa.array([table["task"][0].as_py() // MERGED], pa.int32()),
                         "packed": pa.array([total.tobytes()], pa.binary())})

    return parts.groupBy(*by).applyInArrow(add, "chunk int, task int, packed binary")


def train(texts: DataFrame, vocabulary: Vocabulary, spark: SparkSession) -> np.ndarray:
    """Weights learned from all rows of ``texts(text, draw)``, ``draw`` being between 0 and 1."""
    weights = np.zeros((1 << ROW_BITS, WIDTH), np.float32)
    known, low = spark.sparkContext.broadcast(vocabulary), 0.0
    for share in ROUNDS:
        shared = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            codes, trainer = Codes(known.value), Trainer(shared.value)
            for batch in batches:
                for part in _slices(batch, 0):
                    found = codes.of([t for text in part.column(0) for t in tokens(text.as_py())])
                    codes.rare.clear()
                    trainer.learn(contexts(found, codes.end), codes.classes[found])
            # What a task has changed weighs as much as what it has seen.
            changed = (trainer.weights - shared.value) * trainer.seen[:, None]
            packed = np.concatenate([changed, trainer.seen[:, None]], axis=1).reshape(CHUNKS, -1)
            if trainer.seen.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(CHUNKS), pa.int32()), pa.array([TaskContext.get().partitionId()] * CHUNKS, pa.int32()),
                     pa.array([p.tobytes() for p in packed], pa.binary())], names=["chunk", "task", "packed"])

        own = texts.where((F.col("draw") >= low) & (F.col("draw") < low + share)).select("text")
        tasks = max(1, round(vocabulary.total * share / TASK_TOKENS))
        parts = own.coalesce(tasks).mapInArrow(run, "chunk int, task int, packed binary")
        while tasks > 1:
            tasks = -(-tasks // MERGED)
            parts = _merged(parts.withColumn("group", F.floor(F.col("task") / MERGED)), "chunk", "group")
        for chunk, _, packed in persist(parts, spark, "weight-changes").collect():
            total = np.frombuffer(packed, np.float32).reshape(-1, WIDTH + 1)
            at = chunk * len(total)
            weights[at:at + len(total)] += total[:, :WIDTH] / np.maximum(total[:, WIDTH:], 1)
        low += share
        weights = weights.copy()
    return weights


def score_texts(docs: DataFrame, learned: Column, spark: SparkSession, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)``, one row per input row.

    Counts and weights are learned from the rows where ``learned`` is true.
    ``score`` is the model's log10 probability of the whole text, its end
    included, and ``base_score`` that of smoothed word counts alone. ``n_known``
    counts tokens that the learned rows hold. A null text is empty, which is just
    an end; repeated rows are scored (and learned) each. Without any learned row
    every token is unknown.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # The cut into rounds depends on the text alone, so it is the same in every run.
    own = docs.where(learned).select(text.alias("text"), (F.pmod(F.xxhash64(text), F.lit(1 << 20)) / (1 << 20)).alias("draw"))
    counts = persist(count_tokens(own.select("text")), spark, "token-counts")
    vocabulary = Vocabulary.of(counts)
    weights = train(own, vocabulary, spark) if vocabulary.total else np.zeros((1 << ROW_BITS, WIDTH), np.float32)
    model = spark.sparkContext.broadcast((vocabulary, weights))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rare = F.array(F.struct(F.lit(b"").alias("word"), F.lit(0).cast("long").alias("times")))
    schema = rows.select("id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("frequent"),
                         F.lit(0.0).alias("frequent_log"), F.lit(0.0).alias("class_log"), rare.alias("rare")).schema
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, table = model.value
        codes = Codes(words)
        logs = np.concatenate([np.log10(words.counts + 0.5), np.zeros(CLASSES - OWN)])
        # Within its class, a word that isn't a class of its own has its share of the counts.
        shares = np.concatenate([np.zeros(min(OWN, codes.frequent)), logs[OWN:codes.frequent], np.zeros(CLASSES - OWN)])
        shares -= np.where(codes.classes >= OWN, np.log10(words.class_mass)[codes.classes - OWN], 0)
        for batch in batches:
            for part in _slices(batch, 1):
                found, starts, rare_words, rare_times, rare_ends = [], [], [], [], [0]
                at = 0
                for text in part.column(1):
                    found.append(codes.of(tokens(text.as_py())))
                    starts.append(at)
                    at += len(found[-1])
                    again = Counter(codes.rare)
                    codes.rare.clear()
                    rare_words += again.keys()
                    rare_times += again.values()
                    rare_ends.append(len(rare_words))
                every = np.concatenate(found)
                classes = codes.classes[every]
                logp = log_probabilities(table, contexts(every, codes.end), classes) / np.log(10) + shares[every]
                sums = [np.add.reduceat(x, starts) for x in (every < codes.frequent, logs[every], logp)]
                pairs = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int64())],
                                                   fields=list(target.field("rare").type.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(f) for f in found], pa.int64()), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pairs).cast(target.field("rare").type)],
                    schema=target)

    # Numbered in the written table, so that they can't change later.
    scored = persist(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), spark, "scored-texts")
    looked_up = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word", "left")
                 .groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
                                     F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log")))
    rest = F.coalesce("log", F.lit(0.0))
    space = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rest - F.col("n_tokens") * space).alias("base_score"),
        (F.col("class_log") + rest).alias("score"))
