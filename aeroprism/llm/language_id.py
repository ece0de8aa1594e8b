"""Language of texts by Bayesian fusion of evidence.

Four kinds of evidence are combined: the likelihood of the text under character
models of each language, the language that the markup declares, the address
suffix, and the host. The host's prior is smoothed towards that of its suffix,
and this towards that of the corpus; all come from grouped counts. Models are
counted over all rows, grouped by declared language, and a short built-in text
of each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroprism.llm.arrow import map_rows
from aeroprism.session import persist

LANGUAGES = ("en", "de", "fr", "es")
# A little of each language, so that one which no row declares has a model too.
SEEDS = {
    "en": """The people of the town have always known that there is more than one way to tell this story. When we were young, our mother
would often say that nothing should be thrown away, because you never know what could still be useful. They had been working with
each other for years before anything was written about it, and which of them was right does not matter now. If you want to know
how it was made, you will have to ask those who were there. It has many good things, but some are not what they seem to be.""",
    "de": """Die Menschen in der Stadt haben immer gewusst, dass es mehr als einen Weg gibt, diese Geschichte zu erzählen. Als wir jung
waren, sagte unsere Mutter oft, man solle nichts wegwerfen, weil man nie weiß, was noch nützlich sein könnte. Sie hatten schon
viele Jahre miteinander gearbeitet, bevor etwas darüber geschrieben wurde, und wer von ihnen recht hatte, ist jetzt nicht mehr
wichtig. Wenn du wissen willst, wie es gemacht wird, musst du auch die fragen, die dabei waren. Für uns ist das eine schöne Zeit.""",
    "fr": """Les gens de la ville ont toujours su qu'il y a plus d'une façon de raconter cette histoire. Quand nous étions jeunes, notre
mère disait souvent qu'il ne faut rien jeter, parce qu'on ne sait jamais ce qui pourrait encore être utile. Ils avaient travaillé
ensemble pendant des années avant que quelque chose soit écrit, et celui qui avait raison n'a plus d'importance maintenant. Si vous
voulez savoir comment cela est fait, vous devez aussi demander à ceux qui étaient là. C'est pour eux un très beau moment avec le temps.""",
    "es": """La gente de la ciudad siempre ha sabido que hay más de una manera de contar esta historia. Cuando éramos jóvenes, nuestra
madre decía muchas veces que no se debe tirar nada, porque nunca se sabe lo que todavía podría ser útil. Ellos habían trabajado
juntos durante muchos años antes de que se escribiera algo sobre el tema, y quién de los dos tenía razón ya no importa ahora. Si
quieres saber cómo se hace, tienes que preguntar también a los que estaban allí. Para el niño es una cosa muy buena con su señor.""",
}
# Other ways to declare a language.
TAG_NAMES = {
    "eng": "en", "english": "en", "deu": "de", "ger": "de", "german": "de", "deutsch": "de", "fra": "fr", "fre": "fr",
    "french": "fr", "français": "fr", "francais": "fr", "spa": "es", "spanish": "es", "español": "es", "espanol": "es",
}
BASE = 64
STEP = 1 << 20
# Neighbouring characters repeat each other's evidence; this is its share.
TEXT_WEIGHT = 0.2
# A text fits no known language if its letters are this much less likely than those of texts
# in it, in standard deviations and at least in nats. Short texts get the second more, over
# the root of their letters.
UNFIT, UNFIT_LEAST, UNFIT_SHORT = 12.0, 1.3, 6.0
# Rows of a suffix or the corpus that weigh as much as what a host shows itself.
PRIOR_ROWS = 5.0


def _symbols() -> bytes:
    """Latin-1 bytes: a letter each of their own, anything else 0."""
    lower = [c for c in map(chr, range(256)) if c.isalpha() and c == c.lower() and c not in "ªº"]
    return bytes(lower.index(chr(i)) + 1 if chr(i) in lower else 0 for i in range(256))


SYMBOLS = _symbols()


def _trigrams(text: str) -> Iterator[np.ndarray]:
    codes = np.frombuffer(f" {text.lower()} ".encode("latin-1", "replace").translate(SYMBOLS), np.uint8)
    for at in range(0, len(codes) - 2, STEP):
        part = codes[at:at + STEP + 2].astype(np.int32)
        grams = (part[:-2] * BASE + part[1:-1]) * BASE + part[2:]
        yield grams[(part[1:-1] > 0) | (part[2:] > 0)]


def language_of_tag(tag: Column) -> Column:
    """``en`` for a declaration like ``en-US``, ``eng`` or ``English``."""
    said = F.coalesce(tag.cast("string"), F.lit(""))
    names = F.create_map(*(F.lit(x) for pair in TAG_NAMES.items() for x in pair))
    return F.coalesce(F.try_element_at(names, F.lower(F.trim(said))),
                      F.lower(F.regexp_extract(said, r"^\s*([A-Za-z]{2,3})\b", 1)))


def count_trigrams(rows: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """``(language, gram, n)`` over ``rows(declared, text)`` of these languages."""
    known = rows.select("declared", "text").where(F.col("declared").isin(*languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BASE ** 3), np.int64)
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for name, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(name, []).append(text)
            for name, own in texts.items():
                for grams in _trigrams("  ".join(own)):
                    totals[languages.index(name)] += np.bincount(grams, minlength=BASE ** 3)
        language, gram = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(gram.astype(np.int32)), pa.array(totals[language, gram])],
            names=["language", "gram", "n"])

    return (known.mapInArrow(run, "language int, gram int, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def text_fit(model: np.ndarray, text: str) -> tuple[np.ndarray, int]:
    """Log-likelihood of a text in each language, and its letters."""
    total, letters = np.zeros(model.shape[1]), 0
    for grams in _trigrams(text):
        total += model[grams].sum(axis=0, dtype=np.float64)
        letters += int(np.count_nonzero(grams % BASE))
    return total, letters


def seed_fits(counts: np.ndarray, languages: tuple[str, ...]) -> list[float]:
    """How likely a letter in the second half of each built-in text is after the corpus and the first.

    What a short text like it may deviate is taken off.
    """
    halves = {name: (text[:len(text) // 2], text[len(text) // 2:]) for name, text in SEEDS.items()}
    model, fits = text_model(with_seeds(counts, languages, {name: first for name, (first, _) in halves.items()})), []
    for k, name in enumerate(languages):
        total, letters = text_fit(model, halves.get(name, ("", ""))[1])
        fits.append(float(total[k]) / letters + UNFIT_SHORT / letters ** 0.5 if letters else 0.0)
    return fits


def gram_counts(counts: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    found = counts.toPandas()
    grams = np.zeros((len(languages), BASE ** 3))
    grams[found["language"], found["gram"]] = found["n"]
    return grams


def with_seeds(counts: np.ndarray, languages: tuple[str, ...], seeds: dict[str, str]) -> np.ndarray:
    counts = counts.copy()
    for own, name in zip(counts, languages):
        for seed in _trigrams(seeds.get(name, "")):
            own += np.bincount(seed, minlength=BASE ** 3)
    return counts


def text_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of each third character, one column per language."""
    grams = counts.reshape(-1, BASE, BASE, BASE)
    single = grams.sum((1, 2)) + 0.5
    pairs = grams.sum(1)
    pairs = (pairs + 10 * (single / single.sum(-1, keepdims=True))[:, None]) / (pairs.sum(-1, keepdims=True) + 10)
    full = (grams + 5 * pairs[:, None]) / (grams.sum(-1, keepdims=True) + 5)
    return np.ascontiguousarray(np.log(full).reshape(len(counts), -1).T.astype(np.float32))


def _logs(counts: list[Column], own: list[Column], prior: list[Column]) -> list[Column]:
    """Log of smoothed shares, without what the row itself adds to the counts."""
    total = sum(counts) - sum(own) + PRIOR_ROWS
    return [F.log((n - o + PRIOR_ROWS * p) / total) for n, o, p in zip(counts, own, prior)]


def identify_languages(rows: DataFrame, spark: SparkSession, id_col: str, text_col: str = "text",
                       declared_col: str | None = None, host_col: str | None = None,
                       suffix_col: str | None = None,
                       languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """``(id_col, language, confidence, declared, letters)``, one row per input row.

    Missing evidence (a null, an unknown declaration, an absent column) is
    neutral. A text without Latin letters has null as ``language`` and
    confidence 0. One whose letters fit none of the languages is ``other``, with
    confidence 0; how well a text must fit is learned from those whose declared
    language agrees with their letters, so a language that none declares has no
    such limit. Ties go to the language listed first. ``letters`` is the number
    of letters.
    """
    def text(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    declared = language_of_tag(F.col(declared_col)) if declared_col else F.lit("")
    base = rows.select(F.col(id_col).alias("id"), text(text_col).alias("text"), declared.alias("declared"),
                       F.lower(text(host_col)).alias("host"), F.lower(text(suffix_col)).alias("suffix"))
    counts = gram_counts(count_trigrams(base, languages), languages)
    model = spark.sparkContext.broadcast(text_model(with_seeds(counts, languages, SEEDS)))
    schema = base.select("id", "declared", "host", "suffix", F.lit(0).cast("long").alias("letters"),
                         F.array(F.lit(0.0)).alias("fit")).schema

    def start():
        table = model.value

        def row(key, content, tag, host, suffix):
            total, seen = text_fit(table, content)
            return key, tag, host, suffix, seen, total.tolist()
        return row

    every = range(len(languages))
    scored = persist(map_rows(base.select("id", "text", "declared", "host", "suffix"), schema, start)
                     .withColumn("guess", F.when(F.col("letters") > 0, F.array_position("fit", F.array_max("fit")) - 1)),
                     spark, "language-evidence")
    votes = [F.sum((F.col("guess") == k).cast("int")) for k in every]
    whole = scored.agg(*(F.coalesce(v, F.lit(0)) for v in votes)).first()
    shares = [F.lit((n + 1) / (sum(whole) + len(languages))) for n in whole]
    tags = {r[0]: r[1:] for r in scored.where(F.col("declared").isin(*languages)).groupBy("declared")
            .agg(*(F.coalesce(v, F.lit(0)) for v in votes)).collect()}

    each = F.try_divide(F.array_max("fit"), F.col("letters"))
    agreed = {r[0]: r[1:] for r in scored.where((F.col("letters") > 0) & (F.col("declared") == F.get(
        F.array(*map(F.lit, languages)), F.col("guess").cast("int")))).groupBy("guess")
        .agg(F.avg(each), F.coalesce(F.stddev(each), F.lit(0.0))).collect()}
    # Texts like the built-in ones are known, too, however different the corpus is.
    limits = [min(agreed[k][0] - max(UNFIT * agreed[k][1], UNFIT_LEAST), own) if k in agreed else -1e9
              for k, own in enumerate(seed_fits(counts, languages))]
    fits = each >= F.get(F.array(*map(F.lit, limits)), F.col("guess").cast("int")) - F.try_divide(F.lit(UNFIT_SHORT), F.sqrt("letters"))

    suffixes = scored.groupBy("suffix").agg(*(v.alias(f"s{k}") for k, v in enumerate(votes)))
    hosts = scored.groupBy("host", "suffix").agg(*(F.coalesce(v, F.lit(0)).alias(f"h{k}") for k, v in enumerate(votes)))
    below = sum(F.coalesce(f"s{k}", F.lit(0)) for k in every) + PRIOR_ROWS
    priors = persist(hosts.join(suffixes, "suffix").select(
        "host", "suffix", *(f"h{k}" for k in every),
        *(((F.coalesce(f"s{k}", F.lit(0)) + PRIOR_ROWS * shares[k]) / below).alias(f"p{k}") for k in every)),
        spark, "host-priors")

    own = [F.coalesce((F.col("guess") == k).cast("int"), F.lit(0)) for k in every]
    prior = _logs([F.col(f"h{k}") for k in every], own, [F.col(f"p{k}") for k in every])
    said = []
    for k in every:  # how often texts of this language declare each tag
        among = sum(t[k] for t in tags.values()) + len(languages)
        chance = F.lit(0.0)
        for tag in languages:
            chance = F.when(F.col("declared") == tag, float(np.log((tags.get(tag, [0] * len(whole))[k] + 1) / among))
                            ).otherwise(chance)
        said.append(chance)
    total = F.array(*(TEXT_WEIGHT * F.col("fit")[k] + prior[k] + said[k] for k in every))
    joined = scored.join(priors, ["host", "suffix"]).select("id", "declared", "letters", total.alias("total"), fits.alias("fits"))
    best = F.array_max("total")
    odds = F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    names = F.array(*map(F.lit, languages))
    sure = F.col("letters") > 0
    return joined.select(
        F.col("id").alias(id_col),
        F.when(sure & ~F.col("fits"), "other").when(sure, F.get(names, (F.array_position("total", best) - 1).cast("int")))
        .alias("language"), F.when(sure & F.col("fits"), 1 / odds).otherwise(0.0).alias("confidence"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared"), "letters")


def keep_identified(docs: DataFrame, spark: SparkSession, id_col: str = "doc_id", text_col: str = "text",
                    declared_col: str | None = "lang", host_col: str | None = "source",
                    min_confidence: float = 0.5) -> DataFrame:
    """``docs`` without those in no known language.

    A document goes if its text has no Latin letters, fits none of the languages, or if none reaches
    ``min_confidence``. Rows that share an id stay if one of them may; rows
    without an id all stay.
    """
    found = identify_languages(docs, spark, id_col, text_col, declared_col, host_col)
    rejected = persist(found.groupBy(F.col(id_col).alias("rejected_id"))
                       .agg(F.max("confidence").alias("best")).where(F.col("best") < min_confidence)
                       .select("rejected_id"), spark, "rejected-documents")
    return docs.join(rejected, docs[id_col] == rejected["rejected_id"], "left_anti")
