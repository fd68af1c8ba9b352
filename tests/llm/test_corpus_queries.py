"""The queries over a corpus folder, and the pipeline, on a small made-up corpus."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from offerlens.llm import queries

URLS = {
    "http://a.org/x": ("a.org", "/x", "org/", "allow"),
    "http://example.org/es/x": ("example.org", "/es/x", "example.org/es/", "block"),
    "http://www.example.org/en/12?q": ("www.example.org", "/en/12", "example.org/en/1", "block"),
    "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
    "http://b.com/de/x#y": ("b.com", "/de/x", "com/de/", "block"),
}
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    words = [f"{a}{b}" for a in ("ba", "ko", "lu", "mi", "ne", "ro", "ta") for b in ("den", "fi", "gor", "ha", "lim", "s", "vu")]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = "This line is found in many texts, " + prose(8)
    found = {}
    for number in range(80):
        lines = [prose(draw.randrange(20, 60)) for _ in range(3)]
        found[number] = "\n".join(lines + [shared] * (number % 8 == 0))
    found[80], found[81] = found[3], found[4].replace("\n", " \n")  # copies
    found[82], found[83], found[84] = None, "", "too short"
    found[85] = "x " * 300
    return found, prose(30)


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory):
    folder, (found, item) = str(tmp_path_factory.mktemp("corpus")), texts
    found[86] = f"{item} and then some"
    documents = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in found.items()]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, i % 4 == 0) for i in range(60)], "doc_id long, quality int, toxic boolean"),
        "benchmark": ([("q1", item), ("q2", "never seen words in a row that no text has at all, not one")], "item_id string, text string"),
        "pages": ([(i, url, f"<title>T</title><p>Page é {i}</p>") for i, url in enumerate(URLS)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(rows):
    return {r[0]: r for r in rows.collect()}


def test_scores_mark_held_out_texts_and_apply_their_thresholds(spark, corpus, texts):
    for query, kept_out, least in ((queries.quality_scores, lambda c: c % 5 == 0, 0.3), (queries.toxicity_scores, lambda c: c % 3 == 1, 0.7)):
        rows = by_id(query(spark, corpus))
        assert rows.keys() == texts[0].keys()
        for i, r in rows.items():
            assert r.held_out == kept_out(zlib.crc32(str(i).encode())) and r.predicted == int(r.score >= least) and 0 <= r.score <= 1


@pytest.mark.parametrize("score, good, toxic", [(0.29, 0, 0), (0.3, 1, 0), (0.69, 1, 0), (0.7, 1, 1)])
def test_thresholds(spark, corpus, monkeypatch, score, good, toxic):
    from pyspark.sql import functions as F

    monkeypatch.setattr(queries.byte_network, "learn", lambda *_: None)
    monkeypatch.setattr(queries.byte_network, "score", lambda *_: F.lit(score))
    monkeypatch.setattr(queries.toxicity, "learn", lambda *_: None)
    monkeypatch.setattr(queries.toxicity, "score", lambda *_: F.struct(F.lit(score).alias("score"), F.array().alias("offending")))
    assert queries.quality_scores(spark, corpus).first().predicted == good
    assert queries.toxicity_scores(spark, corpus).first().predicted == toxic


def test_addresses_and_pages(spark, corpus):
    verdicts = by_id(queries.url_verdicts(spark, corpus))
    assert [tuple(verdicts[i])[1:] for i in range(len(URLS))] == list(URLS.values())
    assert {tuple(r)[2:] for r in queries.page_articles(spark, corpus).collect()} == {(f"Page é {i}", 8) for i in range(len(URLS))}


def test_lines_and_benchmark_items(spark, corpus, texts):
    found, item = texts
    lines = by_id(queries.shared_line_removal(spark, corpus))
    last = max(i for i in range(80) if i % 8 == 0)
    for i, text in found.items():
        kept = [line for line in (text or "").split("\n") if not (line.startswith("This line") and i != last)]
        n = len((text or "").split("\n"))
        assert tuple(lines[i])[1:] == (n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    hits = by_id(queries.benchmark_overlap(spark, corpus))
    assert tuple(hits[86])[1:] == (33, 30, 1, hashlib.sha256(b"q1").hexdigest(), True)
    assert {tuple(r)[2:] for i, r in hits.items() if i != 86} == {(0, 0, hashlib.sha256(b"").hexdigest(), False)}


def test_every_stage_of_the_pipeline_takes_effect(spark, corpus, texts):
    docs, sizes = spark.read.parquet(f"{corpus}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(f"{corpus}/stage-{len(sizes)}")
        docs = spark.read.parquet(f"{corpus}/stage-{len(sizes)}")
        sizes.append({r.doc_id: r for r in docs.collect()})
        assert name == "source mix" or docs.columns == columns
    good, lines, single, clean, mixed = sizes
    assert {82, 83, 84, 85}.isdisjoint(good) and set(range(80)) <= good.keys()
    assert lines.keys() == good.keys() and sum("This line" in r.text for r in lines.values()) == 1
    assert len({3, 80} & single.keys()) == 1 and len({4, 81} & single.keys()) == 1 and set(range(5, 80)) <= single.keys()
    assert single.keys() - clean.keys() == {86}
    assert mixed.keys() <= clean.keys() and all(r.taken <= 2 * len(WORDS.findall(r.text)) for r in mixed.values())
    assert {r.doc_id: r.taken for r in corpus_pipeline.run(spark, corpus).collect()} == {i: r.taken for i, r in mixed.items()}
