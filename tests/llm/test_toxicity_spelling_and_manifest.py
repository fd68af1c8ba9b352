"""Toxicity, spelling variants and the Merkle tree against literal versions, on small made-up tables.

Texts and labels are invented; "gronk" and "blarg" stand for insults.
"""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlens.llm import merkle, spelling, texts, toxicity


def sentence(draw, *extra):
    words = [f"word{draw.randrange(200)}" for _ in range(draw.randrange(3, 12))] + list(extra)
    draw.shuffle(words)
    return " ".join(words).capitalize() + draw.choice([".", "!", "?", "\n"])


@pytest.fixture(scope="module")
def labelled():
    draw = random.Random(3)
    rows = []
    for number in range(600):
        toxic = int(draw.random() < 0.25)
        parts = [sentence(draw) for _ in range(draw.randrange(1, 12))]
        if toxic:
            parts.insert(draw.randrange(len(parts) + 1), sentence(draw, draw.choice(["gronk", "Gronk", "blarg"])))
        rows.append((number, " ".join(parts), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = spark.createDataFrame([(i, text, 1.0) for i, text, _ in labelled if i < 400] + [(3, None, 1.0), (None, "gronk", 2.0)], "doc_id long, text string, score double")
    marks = spark.createDataFrame([(i, toxic) for i, _, toxic in labelled] + [(None, 1), (5, None)], "doc_id long, toxic int")
    return toxicity.learn(docs, marks)


def test_toxic_texts_and_their_sentences_are_found_in_new_texts(spark, labelled, model):
    new = labelled[400:]
    docs = spark.createDataFrame([(text,) for _, text, _ in new] + [(None,), ("",), (" .\n",)], "text string")
    found = [r.judged for r in docs.coalesce(1).select(toxicity.score(F.col("text"), model).alias("judged")).collect()]
    assert sum((r.score >= 0.7) != toxic for r, (_, _, toxic) in zip(found, new)) <= 2
    for r, (_, text, toxic) in zip(found, new):
        if r.score >= 0.7:
            assert r.offending and all(re.search("gronk|blarg", part.lower()) and part in text for part in r.offending)
    assert [(r.score, r.offending) for r in found[-3:]] == [(0.0, [])] * 3


def test_a_text_is_toxic_if_one_of_its_sentences_is(labelled, model):
    judge = lambda *rows: [model.judge(chunk, 0.5)[0] for chunk in texts.chunks(pa.array(rows))][0]
    parts = ["Word3 gronk word9.", "Word1 word2!", "word7 blarg"]
    together, *single = judge(" ".join(parts), *parts)
    left = 1.0
    for p in single:
        left *= 1 - p
    assert together == pytest.approx(1 - left)
    long = judge(" ".join(text for _, text, toxic in labelled if not toxic) * 3 + " Gronk blarg.")  # many slices
    assert long[0] >= 0.7


def test_scores_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a gronk")], "doc_id long, text string")
    for rows, wanted in ([], 0.0), ([(1, 1)], 1.0), ([(2, 1)], 0.0):
        learned = toxicity.learn(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert docs.select(toxicity.score(F.col("text"), learned)["score"]).first()[0] == wanted
    assert docs.where("false").select(toxicity.score(F.col("text"), learned)).collect() == []


def edits(word, letters):
    shorter = {word[:i] + word[i + 1 :] for i in range(len(word))}
    replaced = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    longer = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (shorter | replaced | longer) - {word}


def test_variants_equal_all_single_edits(spark):
    draw = random.Random(11)
    letters = "abé"  # few letters, so that many words have the same ones
    bases = ["".join(draw.choice(letters) for _ in range(draw.randrange(5, 10))) for _ in range(60)]
    occurrences = []
    for base in bases:
        occurrences += [base] * draw.choice([1, 2, 30, 400])
        for _ in range(4):
            occurrences += [draw.choice(sorted(edits(base, letters)))] * draw.choice([1, 2, 3, 40])
    docs = [(i, f"{word.replace('a', 'A')}, x {word}-", "clash") for i, word in enumerate(occurrences)] + [(1, None, ""), (2, "", ""), (None, "aaaaaaa Aaaaaaa", "")]
    words = spelling.long_words(spark.createDataFrame(docs, "doc_id long, text string, word string"))
    n = {w: c for w, c in Counter(occurrences * 2 + ["aaaaaaa"] * 2).items() if len(w) >= 7}
    near = {w: edits(w, letters) & n.keys() for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    wanted = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    got = [tuple(r) for r in spelling.variants(words).collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    assert any(form[w] and form[form[w]] for w in n)  # a chain of forms
    assert spelling.variants(words.where("false")).collect() == []


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def folded(nodes, place, value):
    """The root with ``value`` at one place, and the digests beside its branch."""
    beside = []
    while len(nodes) > 1:
        run = nodes[place // 2 * 2 : place // 2 * 2 + 2]
        beside += [node for i, node in enumerate(run) if i != place % 2]
        run[place % 2] = value
        value = digest("".join(run))
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        place //= 2
    return value, beside


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_a_tree_built_at_once(spark, height):
    sizes = {None: 1, "": 2, "de": 7, "en": 21, "é": 4}
    rows = [(key, group, digest(f"{group}{key}"), digest("changed") if key % 3 == 0 else None) for group, size in sizes.items() for key in range(size)]
    rows += [(None, "en", digest("no key"), None), (4, "en", digest("a second four"), None)]
    records = spark.createDataFrame(rows, "key long, group string, leaf string, found string").repartition(3)
    trees = {group: sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0], r[2])) for group in sizes}
    roots = [folded([r[2] for r in tree], 0, tree[0][2])[0] for tree in trees.values()]
    root = folded(roots, 0, roots[0])[0]
    wanted = {}
    for number, tree in enumerate(trees.values()):
        for place, (key, _, leaf, found) in enumerate(tree):
            top, lower = folded([r[2] for r in tree], place, found or leaf)
            top, upper = folded(roots, number, top)
            wanted[leaf] = (key, leaf, roots[number], root, lower + upper, top, found is None)
    got = {r.leaf: tuple(r) for r in merkle.proofs(records, height).collect()}
    assert got == wanted
    assert merkle.proofs(records.where("false")).collect() == []


def test_no_two_records_look_alike(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("1:a", "b")]
    found = spark.createDataFrame(rows, "x string, y string").select(merkle.record_digest(F.col("x"), F.col("y"))).distinct().count()
    assert found == len(rows)
    assert spark.range(1).select(merkle.record_digest(F.lit("é"), F.lit(12), F.lit(None))).first()[0] == digest("2:é2:12-")
