"""Fill-in-the-middle, language-model scores and spelling variants, against plain Python on small invented rows."""
import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeroprism.llm import maxent_lm, spelling
from aeroprism.llm.fill_middle import UNITS, fill_in_middle, restored, units

DOCS = "doc_id long, text string, form string"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], DOCS)


def expected_middle(doc_id, text):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_move_as_drawn_and_come_back(spark):
    rng = random.Random(1)
    texts = [(i, "".join(rng.choice("aé日🙂 \n<PS>M") for _ in range(rng.randrange(30)))) for i in range(400)]
    texts += [(7, "again"), (7, "again"), (None, "no id"), (900, None), (901, ""), (902, "has <M> in it"), (903, "é🙂x" * 400_000)]
    found = fill_in_middle(docs_of(spark, texts), text_col="text").withColumn("back", restored(F.col("output"), F.col("form")))
    rows = sorted(((r.doc_id, *r[1:6], r.back) for r in found.collect()), key=str)
    assert rows == sorted(((i, *expected_middle(i, t), t or "") for i, t in texts), key=str)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs_of(spark, [(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("unit", UNITS)
def test_units_are_lossless(unit):
    texts = ["", "two  words\n\n and é🙂", "\n", " x", ""]
    found = units(pa.array(texts), unit).to_pylist()
    assert ["".join(x) for x in found] == texts
    assert len(found[1]) == {"character": 19, "word": 4, "line": 3}[unit]


def test_scores_are_log_probabilities_and_beat_word_counts(spark):
    rng = random.Random(2)
    after = {w: [rng.choice("abcdefghijklmnopqrstuvwxyz") * 4 for _ in range(2)] for w in "abcdefghijklmnopqrstuvwxyz"}

    def text(n):
        words = ["aaaa"]
        while len(words) < n:
            words.append(rng.choice(after[words[-1][0]]))
        return " ".join(words)

    texts = [text(60) for _ in range(600)] + [None, "", " \t", "Unseen AAAA\x0bunseen é", "aaaa " * 3000]
    rows = docs_of(spark, enumerate(texts)).withColumn("n_tokens", F.lit("clash"))
    found = {r.doc_id: r for r in maxent_lm.score_texts(rows, F.col("doc_id") % 5 != 1, spark).collect()}
    split = [(t or "").replace("\x0b", " ").lower().split() + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    unseen = range(1, 600, 5)
    assert sum(found[i].score for i in unseen) > 0.9 * sum(found[i].base_score for i in unseen)
    alone = maxent_lm.score_texts(rows, F.lit(False), spark).where("doc_id < 2").collect()
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == pytest.approx(0) for r in alone)
    assert maxent_lm.score_texts(rows.limit(0), F.lit(True), spark).count() == 0


def test_class_probabilities_add_up_to_one():
    weights = np.random.default_rng(3).normal(size=(1 << maxent_lm.ROW_BITS, maxent_lm.WIDTH)).astype(np.float32)
    before = np.repeat(maxent_lm.contexts(np.array([5, 9, 4]), 0)[:, 2:], maxent_lm.CLASSES, axis=1)
    found = maxent_lm.log_probabilities(weights, before, np.arange(maxent_lm.CLASSES))
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("crowded", [16_384, 40])
def test_variants_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "INDEX_WORDS", crowded)
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(250)}
    words |= {"prefix" + "".join(rng.choice("xyz") for _ in range(6)) for _ in range(150)} | {"a" * 200, "a" * 201}
    counts = {w: rng.choice([2, 5, 6, 30, 200]) for w in sorted(words)}
    said = [w.replace("a", "A") if i % 2 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(said)
    texts = [(i, "1日".join(said[i::50])) for i in range(50)] + [(None, None), (1, ""), (1, "ab ab ab ab ab")]
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    others = {w: [o for o in kept if near(w, o)] for w in kept}
    form = {w: min(o, key=lambda x: (-kept[x], x)) for w, o in others.items() if o}
    form = {w: f for w, f in form.items() if kept[f] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(docs_of(spark, texts), spark).select("word", "n", "n_near", "form", "form_n", "root")
    assert {tuple(r) for r in found.collect()} == {
        (w, n, len(others[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()}
    assert any(root(w) != form[w] for w in form)
    if crowded > 1000:
        assert spelling.spelling_variants(docs_of(spark, texts).limit(0), spark).count() == 0


def test_word_search_takes_little_memory_for_many_words():
    draw = np.random.default_rng(1)
    words = [bytes(w) for w in draw.integers(97, 107, (2000, 8), np.uint8)]
    asked = words * 10
    tracemalloc.start()
    spelling.near_words(words, asked, np.full(len(asked), 4), np.ones(len(asked), bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6


def test_every_digit_of_a_class_is_learned():
    # Each token stands alone with its feature, so each of its three digits has a weight of its own.
    features = np.arange(1, 101, dtype=np.uint32)[None] * np.uint32(7919)
    trainer = maxent_lm.Trainer(np.zeros((1 << maxent_lm.ROW_BITS, maxent_lm.WIDTH), np.float32))
    trainer.learn(features, np.arange(100, dtype=np.int32) * 40)
    assert trainer.seen.sum() == 300


def test_gradients_of_a_row_are_summed_wherever_it_occurs():
    rows = np.random.default_rng(3).integers(0, 400, (5, maxent_lm.BATCH * maxent_lm.DIGITS)).astype(np.int32)
    # The last row of the table, one that is met twice, and the largest batch: nothing runs over.
    rows[0], rows[1, :2], rows[2, 7] = 0, (1 << maxent_lm.ROW_BITS) - 1, 1 << 17
    values = np.random.default_rng(4).normal(size=(rows.shape[1], maxent_lm.WIDTH))
    expected = np.zeros((1 << maxent_lm.ROW_BITS, maxent_lm.WIDTH))
    for own in rows:
        np.add.at(expected, own, values)
    ordered, starts, lengths, found = maxent_lm._grouped(rows)
    assert np.array_equal(ordered[starts], np.unique(rows)) and lengths.sum() == rows.size
    assert np.allclose(maxent_lm._group_sums(values, found, starts, lengths), expected[ordered[starts]])
