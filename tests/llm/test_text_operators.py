"""Operators on texts, compared with plain Python on small invented rows."""
import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from aeroprism.llm import byte_bpe, chat_format, html_extract, line_dedup, packing, simhash
from aeroprism.llm.jobs import packed_documents
from aeroprism.llm.language_id import SEEDS, identify_languages, keep_identified
from aeroprism.llm.toxicity import decode, fit_toxicity, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def test_repeated_lines_go_except_in_the_largest_id(spark):
    line, accent = "Shared  line of twenty chars", "ÉTÉ the same line with accents"
    texts = [f" {line}\t\nown a", f"{line.upper()}\n{line}\nown b", f"x\n{line}", None, "", f"{accent}\nq",
             f"{accent}\nr", f"{accent.replace('É', 'é')}\ns", "short\nshort", "short", "short", line]
    ids = [5, 9, 7, 1, 2, 11, 12, 13, 14, 15, 16, None]
    found = line_dedup.drop_repeated_lines(docs_of(spark, texts, ids).withColumn("n_lines", F.lit("clash")), spark)
    rows = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert rows[5] == ("own a", 2, 1)
    assert rows[9] == (texts[1], 3, 0)
    assert rows[7] == ("x", 2, 1)
    assert rows[1] == rows[2] == ("", 1, 0)
    assert rows[11] == (texts[5], 2, 0)  # É is not lowered, so only two documents share the line
    assert rows[14] == ("short\nshort", 2, 0)
    assert rows[None] == (line, 1, 0)
    assert line_dedup.drop_repeated_lines(docs_of(spark, ["a"]).limit(0), spark).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(8)
    first, second = (" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(40)) for _ in range(400)) for _ in range(2))
    near = first + " more"
    assert (fingerprint(first) ^ fingerprint(near)).bit_count() <= 2
    rows = docs_of(spark, [first, near, second, near, None, None], [1, 1, 1, 2, None, None])
    kept = sorted((r.doc_id or 0, r.text in (first, near), r.text == second) for r in simhash.keep_one_per_group(rows, spark).collect())
    assert kept == [(0, False, False), (0, False, False), (1, False, True), (1, True, False)]


def test_columns_of_any_name_pass_through(spark):
    names = ("drop_at", "drop_id", "drop_row", "label", "id", "row", "all_lines_", "others", "a.b")
    line = "a line that is long enough to count"
    rows = docs_of(spark, [f"{line}\nx{i % 2}" for i in range(12)])
    for name in names:
        rows = rows.withColumn(name, F.lit(name))
    found = line_dedup.drop_repeated_lines(rows, spark).collect()
    assert all(r[n] == n for r in found for n in names) and sum(r.n_dropped for r in found) == 11
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    assert rows.select(toxicity(fit_toxicity(rows, labels, spark), spark, F.col("text"))).count() == 12
    assert simhash.keep_one_per_group(rows, spark).columns == rows.columns


def test_repeated_rows_are_one_document(spark):
    line = "a line that is long enough to count"
    found = line_dedup.drop_repeated_lines(docs_of(spark, [line, line, line, line], [1, 1, 1, 2]), spark)
    assert {r.n_dropped for r in found.collect()} == {0}


def fingerprint(text):
    words = text.lower().split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(40)) for _ in range(300)) for _ in range(8)]
    texts = [None, "", " \t", "one", "One"]
    for text in base:
        texts.append(text)
        for _ in range(5):
            words = text.split()
            words[rng.randrange(300)] = "other"
            texts.append(" ".join(words))
    ids = rng.sample(range(1000), len(texts))
    prints = [fingerprint(t or "") for t in texts]
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(lambda: 10 ** 9)
    for g, i in zip(group, ids):
        first[g] = min(first[g], i)
    rows = docs_of(spark, texts, ids).withColumn("fp", F.lit("clash"))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows, spark).collect()}
    assert found == {i: (f"{p:016x}", first[g]) for i, p, g in zip(ids, prints, group)}
    kept = simhash.keep_one_per_group(rows.union(rows), spark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    rows[150:] = rows[:150] ^ np.uint64(5)
    pairs = set(simhash.close_pairs(rows[:100], rows[100:], 2))
    assert {frozenset(p) for p in pairs} == {frozenset((int(a), int(a ^ np.uint64(5)))) for a in rows[:100]}


def test_encoding_equals_the_public_library_and_decodes(spark):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", " ", "  a", "a  ", "a \n b", "\n\n x\t y ", "don't we'll 'S", "日本語 text 🙂🙂", "a" * 3000, "  b c",
             "<|endoftext|>", "x\x1cy \x85 z"]
    texts += ["".join(rng.choice(" \n\tabcé1!?'") for _ in range(rng.randrange(80))) for _ in range(400)]
    rows = docs_of(spark, [*texts, None])
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(rows)).collect():
        text = texts[row.doc_id] if row.doc_id < len(texts) else ""
        assert row.token_ids == own.encode_ordinary(text), repr(text)
        assert row.decoded == text.encode()
    assert byte_bpe.encode_texts(rows.limit(0)).count() == 0


def test_chat_round_trip_and_loss_mask(spark):
    # Made up: turns that contain the template's own control strings.
    turns = [(1, 1, "assistant", "hi <|end|><|turn|>user<|text|> <\\|x"), (1, 0, "user", "<|text|>"), (1, 2, "assistant", " é🙂 "),
             (1, 3, "assistant", None), (2, 0, None, None), (3, 0, "assistant", "<"), (3, 1, "assistant", "|end|>"), (None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(rows)).collect()}
    for conversation in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: t[1])
        assert [(t.role, t.text) for t in found[conversation].turns] == [(t[2] or "", t[3] or "") for t in own]
        assert "".join(found[conversation].loss_texts) == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


LONG = "The story of the town and its river is one that many of the people there like to tell to others."
PAGE = f"""<!doctype html><html><head><title>No</title><script>if (a<b) "</p>"</script></head><body class="page">
<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">{LONG}</div>
<main><article><h1>Caf&eacute; &amp; town</h1><p>{LONG}<p>Short.<div class='ad'>{LONG}</div>
<p>More   <b>bold</b><br>text &lt;b&gt; a < b</p><p><a href="y">Read this other one</a></p>
<section id="comments"><p>{LONG}</p></section></article></main><aside>{LONG}</aside><form><p>{LONG}</p></form>
<footer>{LONG}</footer>"""


def test_only_the_article_is_left():
    assert html_extract.main_text(PAGE) == f"Café & town\n{LONG}\nShort.\nMore bold text <b> a < b\nRead this other one"


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("", "")])
def test_linked_headings_and_lines_stay_and_runs_of_links_go(start, end):
    page = (f'{start}<h1><a href=x>Title</a></h1><p>{LONG}</p><h2><a href=y>Part</a></h2><p>{LONG}</p><p><a>Read the full report</a></p>'
            f'<p>{LONG}</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><p><a>More</a> | <a>Still more</a></p>{end}')
    found = html_extract.main_text(page)
    assert found == f"Title\n{LONG}\nPart\n{LONG}\nRead the full report\n{LONG}" if start else found.count(LONG) == 3


@pytest.mark.parametrize("text", [
    "Вчера вечером жители города собрались на берегу реки, чтобы обсудить новый мост и дорогу к старой мельнице.",
    "Wczoraj wieczorem mieszkańcy miasta zebrali się nad rzeką, aby omówić nowy most oraz drogę do starego młyna."])
def test_pages_in_unknown_languages_keep_their_text(text):
    page = f"<div><a>Menu</a></div><div>{text}</div><div>{text}</div><div><a>One</a> <a>Two</a></div>"
    assert html_extract.main_text(page) == f"{text}\n{text}"


@pytest.mark.parametrize("name", ["post-comments", "comment-list", "related-posts", "share-buttons", "comments"])
def test_compound_names_mark_side_areas(name):
    assert html_extract.main_text(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG} No.</p></div></article>') == LONG
    assert html_extract.main_text(f'<div class="{name}"><article><p>{LONG}</p></article></div>') == LONG


@pytest.mark.parametrize("page", [
    '<main class="has-sidebar"><p>{}</p></main>', '<article class="comments-open"><p>{}</p></article>',
    '<article class="notice"><p>{}</p></article>', '<div class="elementor-widget"><p>{}</p></div>',
    '<div class="widget"><article><p>{}</p><div class="comments"><p>No.</p></div></article></div><div>Other</div>',
    '<article><p>{}</p><div class="ad-banner">No.</div><article class="comment">No.</article></article>'])
def test_names_never_hide_the_article(page):
    assert html_extract.main_text(page.format(LONG)) == LONG


def test_blocks_without_an_article_element_inherit_labels():
    page = f"<div>Top</div><div>{LONG}</div><div>Next.</div><div><a>Menu one</a></div><div><a>Menu two</a></div><div>Bye</div>"
    assert html_extract.main_text(page) == f"Top\n{LONG}\nNext."


@pytest.mark.parametrize("html", [None, "", "<", "<p", '<a href="', "<!--", "<script>", "</div>", "<p>" * 3])
def test_broken_pages_have_no_text(html):
    assert html_extract.main_text(html) in ("", "<")


def test_hostile_pages_take_linear_time():
    assert html_extract.main_text('<a "' * 50_000) == ""
    assert html_extract.main_text("<div>" * 50_000 + "x") == "x"


def test_packing_is_whole_and_without_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(250), rng.choice(["hot", "a", "b", "c", None]), rng.randrange(30)) for i in range(600)] + [
        (601, None, None, None), (1, 40, "a", 3), (None, 7, "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    found = packing.pack_documents(docs, F.col("size"), F.col("source"), F.col("cluster"), capacity=100, per_source=2).collect()
    assert sum(r.length for r in found) == sum(r[1] or 0 for r in rows)
    source, bins = {r[0]: r[2:] for r in rows}, defaultdict(list)
    for r in found:
        bins[r.bin_id].append(r)
    for held in bins.values():
        ends = sorted((r.bin_offset, r.bin_offset + r.length) for r in held)
        assert ends[-1][1] <= 100 and all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
        for k, most in ((0, 2), (1, 1)):
            marks = [source[r.doc_id][k] for r in held if r.doc_id != 1 and source[r.doc_id][k] is not None]
            assert all(marks.count(m) <= most for m in marks)
    assert packing.pack_documents(docs.limit(0), F.col("size"), F.col("source"), F.col("cluster")).count() == 0


def test_near_copies_are_packed_apart(spark):
    rng = random.Random(7)
    words = [rng.choice("abcdefgh") * 3 + str(rng.randrange(40)) for _ in range(600)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(words).upper(), "alone"]
    rows = [(i, t, "en", f"s{i}", None) for i, t in enumerate(texts)]
    found = {r.doc_id: r.bin_id for r in packed_documents(spark.createDataFrame(rows, DOCS), spark).collect()}
    assert len({found[i] for i in range(3)}) == 3 and found[3] in {found[i] for i in range(3)}


def test_best_fit_takes_the_tightest_compatible_bin():
    lengths, sources = np.array([70, 60, 50, 30]), np.array([0, 1, 2, 0])
    bins, offsets = packing.best_fit(lengths, sources, np.arange(4), 100)
    assert bins.tolist() == [0, 1, 2, 1] and offsets.tolist() == [0, 0, 0, 60]  # bin 0 holds source 0


WORDS = {"en": "the house and of with water river green this that light", "fr": "la maison et de avec eau rivière verte cette lumière",
         "de": "das haus und von mit wasser fluss grün diese licht für", "es": "la casa y de con agua río verde esta luz niño"}


def invented(rng, language, n=30):
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(n))


def test_language_of_texts_beats_wrong_declarations(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, k), k, f"{k}.example") for i, k in enumerate(list(WORDS) * 30)]
    rows += [(900, invented(rng, "fr"), "en", None), (901, "12 34", "en", "en.example"), (902, None, None, None), (None, "", "xx", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify_languages(docs, spark, "doc_id", "text", "lang", "source").collect()}
    assert all(found[r[0]].language == r[2] for r in rows[:120])
    assert found[900].language == "fr" and found[901].language is None and found[902].confidence == 0
    kept = {r.doc_id for r in keep_identified(docs, spark).collect()}
    assert kept == {*range(120), 900, None}
    assert identify_languages(docs.limit(0), spark, "doc_id").count() == 0


FOREIGN = [
    "Wszyscy mieszkańcy miasta przyszli wieczorem nad rzekę, żeby zobaczyć nowy most, który zbudowano w zeszłym roku z pomocą sąsiadów.",
    "Gli abitanti della città sono venuti la sera sulla riva del fiume per vedere il nuovo ponte che hanno costruito l'anno scorso."]


def test_other_languages_are_told_and_leave(spark):
    rng = random.Random(9)
    rows = [(i, invented(rng, k), k, "s") for i, k in enumerate(list(WORDS) * 30)]
    rows += [(900 + i, t, tag, "s") for i, (t, tag) in enumerate(zip(FOREIGN, ("pl", None)))] + [(950, "the old house of light", "en", "s")]
    rows += [(960 + i, " ".join(t.split()[:60]), k, "s") for i, (k, t) in enumerate(SEEDS.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in identify_languages(docs, spark, "doc_id", "text", "lang", "source").collect()}
    assert [found[900], found[901]] == ["other", "other"] and "other" not in {v for k, v in found.items() if k not in (900, 901)}
    assert {r.doc_id for r in keep_identified(docs, spark).collect()} == {r[0] for r in rows} - {900, 901}


@pytest.mark.parametrize("names", [{}, {"en": "english", "de": "deu", "fr": "x-unknown", "es": "Spanish"}])
def test_languages_are_known_without_usual_declarations(spark, names):
    rng = random.Random(5)
    rows = [(i, invented(rng, k), names.get(k), "s") for i, k in enumerate(list(WORDS) * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.language for r in identify_languages(docs, spark, "doc_id", "text", "lang", "source").collect()}
    assert found == {i: k for i, k in enumerate(list(WORDS) * 10)}
    assert keep_identified(docs, spark).count() == len(rows)


def test_toxic_words_are_read_through_disguises(spark):
    rng = random.Random(6)
    # Made up: mild insults as stand-ins, spelt with look-alikes, gaps and stretched letters.
    insults = ["idiot", "moron", "stupid"]
    texts = [invented(rng, "en") + (f" {insults[i % 3]}" if i % 4 == 0 else "") + " " + invented(rng, "en") for i in range(240)]
    hidden = ["!d!0+", "1d10t", "m0r0n", "$tup1d", "i d i o t", "m.o.r.o.n", "stuuuupid", "ІDIOT"]
    docs = docs_of(spark, [*texts, *(f"{invented(rng, 'en')} {h} this" for h in hidden), None, "", "the 1 house 2"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, spark)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(model, spark, F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(240))
    assert [h for i, h in enumerate(hidden) if scores[240 + i] < 0.5] == []
    assert all(scores[i] < 0.5 for i in range(248, 251))
    assert decode("1d10t", model.costs) == "idiot"
    empty = fit_toxicity(docs.limit(0), labels.limit(0), spark)
    assert docs.limit(0).select(toxicity(empty, spark, F.col("text"))).count() == 0
