"""Words of a corpus that differ from another by one letter, and their usual spelling.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half. Words are therefore dealt out by both halves, so that
such a pair meets in a task. There, all words between delimiters form one text
with a bidirectional FM-index. A search matches one half exactly and extends
across the other, allowing one error, with the ranks of the suffixes that begin
with what was matched so far.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.session import persist

# Words are runs of the Latin-1 letters' block; A-Z is lowered.
LETTERS = rb"a-z\xc0-\xff"
# Different words that a task counts before it passes them on.
COUNTER_WORDS = 50_000
# Words in one index, about.
INDEX_WORDS = 16_384
# Words searched at once, at most.
SEARCHED_WORDS = 2_048
DELIMITER = 1


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough, over whole texts."""
    runs = re.compile(rb"[%s]{%d,}" % (LETTERS, min_length))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()),
                                               pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes are code points here; characters beyond U+00FF become '?'.
                seen.update(runs.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(seen) > COUNTER_WORDS:
                    yield told()
                    seen.clear()
        yield told()

    return (docs.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Index:
    """Suffix ranks of a text: how many suffixes begin with what, for any letter put in front."""

    def __init__(self, text: np.ndarray, letters: int):
        text = np.append(text, 0)
        self.suffixes = suffix_array(text)
        before = text[self.suffixes - 1]
        smaller = before[:, None] < np.arange(letters + 1, dtype=text.dtype)
        # below[i, c]: letters under c in front of the first i suffixes.
        self.below = np.zeros((len(text) + 1, letters + 1), np.int32)
        np.cumsum(smaller, axis=0, out=self.below[1:])

    def extended(self, own: np.ndarray, other: np.ndarray, size: np.ndarray, letter: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The intervals after ``letter`` is put in front, here and in the index of the reversed text."""
        below, end = self.below, own + size
        first = below[own, letter]
        ahead = below[own, letter + 1] - first
        inside = below[end, letter]
        return (below[-1, letter] + ahead, other + inside - first, below[end, letter + 1] - inside - ahead)

    def every_letter(self, own: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (interval, letter) such that the letter stands in front of one of its suffixes."""
        inside = self.below[own + size] - self.below[own]
        return np.nonzero(np.diff(inside, axis=1))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; the text ends with its only 0."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        key = rank * (n + 256) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        places = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if places[-1] == n - 1:
            return order
        rank[order] = places
        step *= 2


def search(index: Index, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words at a distance of one from patterns whose first ``exact`` letters they share.

    Pattern ``i`` is ``text[starts[i]:ends[i]]``, delimiters included. Returns
    the pattern and the interval start here and in the reversed text's index.
    """
    own, other = np.zeros_like(starts), np.zeros_like(starts)
    size = np.full_like(starts, len(index.suffixes))
    at, live = starts.copy(), np.arange(len(starts))
    missed: list[tuple] = []  # after the error: pattern, next letter, intervals
    while len(live):
        p, o, t, s = live, own[live], other[live], size[live]
        open_ = at[p] - starts[p] >= exact[p]
        q, o_, t_, s_ = p[open_], o[open_], t[open_], s[open_]
        if len(q):
            row, letter = index.every_letter(o_, s_)
            real = letter > DELIMITER
            row, letter = row[real], letter[real]
            grown = index.extended(o_[row], t_[row], s_[row], letter)
            asked = text[at[q]]
            missed.append((q[row], at[q][row], *grown))  # one more letter
            swapped = (letter != asked[row]) & (asked[row] != DELIMITER)
            missed.append(tuple(x[swapped] for x in (q[row], at[q][row] + 1, *grown)))
            inner = asked != DELIMITER
            missed.append(tuple(x[inner] for x in (q, at[q] + 1, o_, t_, s_)))  # one letter less
        own[p], other[p], size[p] = index.extended(o, t, s, text[at[p]])
        at[p] += 1
        live = p[(size[p] > 0) & (at[p] < ends[p])]
    if not missed:
        return starts[:0], starts[:0], starts[:0]
    pattern, at, own, other, size = (np.concatenate(x) for x in zip(*missed))
    found = []
    while len(pattern):
        done = at == ends[pattern]
        found.append((pattern[done], own[done], other[done]))
        pattern, at, own, other, size = (x[~done] for x in (pattern, at, own, other, size))
        own, other, size = index.extended(own, other, size, text[at])
        left = size > 0
        pattern, at, own, other, size = (x[left] for x in (pattern, at + 1, own, other, size))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_words(indexed: list[bytes], asked: list[bytes], halves: np.ndarray, from_start: np.ndarray) -> np.ndarray:
    """Pairs (position in ``asked``, position in ``indexed``) of words that differ by one letter.

    Each asked word is searched with its first or last ``halves`` letters kept.
    """
    def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8)
        return text, np.flatnonzero(text == 10)

    (text, marks), (patterns, bounds) = joined(indexed), joined(asked)
    alphabet = np.unique(np.concatenate([text, patterns]))  # the delimiter comes first
    text, patterns = (np.searchsorted(alphabet, x) + DELIMITER for x in (text, patterns))
    letters = len(alphabet) + DELIMITER
    number = np.zeros(len(text) + 1, np.int64)
    number[marks] = np.arange(len(marks))
    starts, ends = bounds[:-1], bounds[1:] + 1
    # An index takes much memory, so the second is built when the first is gone.
    index, pairs = Index(text, letters), []
    suffixes = index.suffixes
    for two in _parts(np.flatnonzero(~from_start)):
        query, place, _ = search(index, patterns[::-1], len(patterns) - ends[two], len(patterns) - starts[two], halves[two] + 1)
        pairs.append(np.stack([two[query], number[suffixes[place]]]))
    del index
    index = Index(text[::-1], letters)
    for one in _parts(np.flatnonzero(from_start)):
        query, _, place = search(index, patterns, starts[one], ends[one], halves[one] + 1)
        pairs.append(np.stack([one[query], number[suffixes[place]]]))
    return np.unique(np.concatenate(pairs, axis=1), axis=1)


def _parts(asked: np.ndarray) -> list[np.ndarray]:
    """Runs of words that are searched together; what a search keeps grows with them."""
    return np.array_split(asked, max(1, -(-len(asked) // SEARCHED_WORDS)))


def near_pairs(words: DataFrame, spark: SparkSession) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words(word, n)`` that differ by one letter, both ways."""
    length = F.length("word")
    # A word meets others of its length or longer by its own half, and shorter ones by theirs.
    half = F.explode(F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int"))))
    sided = (words.select("word", "n", half.alias("half")).where("half > 0")
             .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
             .withColumn("shared", F.xxhash64("first", "half", F.when(F.col("first"), F.expr("left(word, half)"))
                                              .otherwise(F.expr("right(word, half)")))))
    sided = persist(sided, spark, "word-halves")
    # Words of a crowded half are indexed in blocks, and each looks into every block.
    crowded = (sided.groupBy("shared").agg(F.count("*").alias("words")).where(F.col("words") > INDEX_WORDS)
               .select("shared", F.ceil(F.col("words") / INDEX_WORDS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (sided.join(crowded, "shared", "left")
             .withColumn("home", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    indexes = max(1, round(sided.count() / INDEX_WORDS))
    tasks = dealt.select(F.pmod(F.xxhash64("shared", "block"), F.lit(indexes)).alias("index"), "word", "n", "half", "first",
                         (F.col("home") == F.col("block")).alias("held"))

    def compare(table: pa.Table) -> pa.Table:
        words = [w.encode("latin-1") for w in table["word"].to_pylist()]
        held, counts = table["held"].to_numpy(), table["n"].to_numpy()
        known = {w: n for w, n, own in zip(words, counts.tolist(), held.tolist()) if own}
        indexed = list(known)
        found = near_words(indexed, words, table["half"].to_numpy().astype(np.int64), table["first"].to_numpy())
        pairs = {(words[a], indexed[b]) for a, b in found.T.tolist()} if indexed else ()
        return pa.table({"word": pa.array([a.decode("latin-1") for a, _ in pairs], pa.string()),
                         "near": pa.array([b.decode("latin-1") for _, b in pairs], pa.string()),
                         "near_n": pa.array([known[b] for _, b in pairs], pa.int64())})

    return tasks.groupBy("index").applyInArrow(compare, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, spark: SparkSession, text_col: str = "text", min_length: int = 6,
                      min_count: int = 5, dominance: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)``, one row per word.

    Words are runs of Latin-1 letters with A-Z lowered, of at least
    ``min_length`` letters, found at least ``min_count`` times in all texts.
    ``n_near`` counts the words that differ by exactly one letter. The most
    frequent of them (ties: the first in code-point order) is the word's ``form``
    if it is found at least ``dominance`` times as often, else ``form`` is null.
    ``root`` is where following the forms ends. Null texts have no words; other
    columns are not read.
    """
    if min_length < 2:
        raise ValueError("a word needs two letters to have halves")
    words = persist(count_words(docs, text_col, min_length, min_count), spark, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_pairs(words, spark).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    found = persist(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), spark, "word-forms")
    # Every form is much more frequent than its word, so chains are short; each round halves them.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = persist(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), spark, "word-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
