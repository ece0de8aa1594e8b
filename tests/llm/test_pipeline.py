"""The corpus pipeline and the jobs over whole tables, on small invented rows."""
import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeroprism.llm import jobs
from aeroprism.llm.language_id import SEEDS
from tests.llm.test_text_operators import FOREIGN, WORDS, fingerprint, invented

LINE = "a notice that many of the documents repeat word for word"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, spark):
    """Made up: clean texts, mild insults as stand-ins for toxic ones, copies, notices and foreign texts."""
    rng, folder = random.Random(10), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, invented(rng, k, 60) + f"\n{LINE}" * (i % 4 == 0), k, f"s{i % 3}") for i, k in enumerate(list(WORDS) * 50)]
    toxic = [(200 + i, f"{invented(rng, 'en')} idiot {invented(rng, 'en')}", "en", "s0") for i in range(60)]
    copies = [(300 + i, *rows[4 * i + 1][1:3], "s1") for i in range(20)]
    foreign = [(400 + i, text, None, "s2") for i, text in enumerate(FOREIGN)]
    prose = [(600 + i, text, k, "s2") for i, (k, text) in enumerate(SEEDS.items())]
    docs = spark.createDataFrame([*rows, *toxic, *copies, *foreign, *prose, (500, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    for name in ("label", "drop_at", "drop_id"):
        docs = docs.withColumn(name, F.lit("clash"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(260)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] for r in [*rows, *toxic, *copies, *foreign, *prose]} | {500: ""}


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    folder, texts = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    assert kept & {*range(200, 260), *range(300, 320), 400, 401, 500} == set()
    near = {i: fingerprint(texts[i]) for i in range(200)}
    alone = {i for i in near if all((near[i] ^ near[j]).bit_count() > 6 for j in near if j != i)}
    assert len(alone) > 150 and alone | {600, 601, 602, 603} <= kept
    assert len(packed) == len({(r.doc_id, r.start) for r in packed})


def test_digests_describe_the_texts(spark, corpus):
    folder, texts = corpus
    lines = {r.doc_id: r for r in jobs.line_deduplicated(spark, folder).collect()}
    holders = [i for i, t in texts.items() if LINE in t]
    for i, text in texts.items():
        own = [x for x in text.split("\n") if x != LINE or i == max(holders)]
        shared = {t for t in own if len(t) >= 20 and sum(t in x.split("\n") for x in texts.values()) >= 3}
        assert not shared - {LINE}
        assert lines[i].kept_sha256 == hashlib.sha256("\n".join(own).encode()).hexdigest()
        assert (lines[i].n_lines, lines[i].n_dropped) == (text.count("\n") + 1, text.count("\n") + 1 - len(own))
    middles = {r.doc_id: r for r in jobs.middle_filled(spark, folder).collect()}
    assert all(middles[i].restored_sha256 == hashlib.sha256(t.encode()).hexdigest() and middles[i].n == len(t) for i, t in texts.items())


def test_a_fifth_is_held_out(spark, corpus):
    import zlib
    folder, texts = corpus
    for job, rest in ((jobs.toxicity_scores, 0), (jobs.text_likelihoods, 1)):
        assert {r.doc_id: r.held_out for r in job(spark, folder).collect()} == {
            i: zlib.crc32(str(i).encode()) % 5 == rest for i in texts}
