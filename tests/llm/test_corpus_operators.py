"""Corpus operators against literal versions of what they state, on small made-up texts.

The tables hold nulls, empty and long texts, repeated rows and ids, ties, and
columns named like the operators' own.
"""

import collections
import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash

from offerlens.llm import decontamination, line_dedup, mixing, quality_rules, repeated_passages, simhash
from offerlens.llm.components import smallest_reachable
from offerlens.llm.groups import whole_groups

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})
SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "dé", "ÖL", "x", "the", "of", "and", "日本", "end.", "#tag"] + [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared = [prose(60), prose(14), "  " + prose(15) + "\t"]
    texts = [None, "", " \n ", "\n\n", "one", "a a a a a a a a a a a a", "É" * 45 + "\n" + "É" * 39, prose(9000)]
    for number in range(60):
        lines = [prose(draw.randrange(1, 40)) for _ in range(draw.randrange(1, 6))]
        lines += draw.sample(shared, draw.randrange(0, 3)) + lines[: draw.randrange(0, 2)]
        texts.append("\n".join(lines))
    texts += [text.replace("alpha", "Alpha", 1) for text in texts[10:20]] + [texts[12].swapcase(), texts[13] + " more"]
    rows = [(number, text) for number, text in enumerate(texts)]
    return rows + [(3, "another text with the id of three"), (None, texts[12]), (None, texts[14]), rows[15], rows[15]]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    rows = [(doc_id, text, "en" if (doc_id or 0) % 2 else None, f"s{(doc_id or 0) % 4}" if doc_id != 9 else None, 1, "own", 2.5) for doc_id, text in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, version string, counts double").repartition(5)


def test_fingerprints_and_components(docs, corpus):
    def fingerprint(text):
        found = words((text or "").translate(LOWER))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for _, text in corpus]
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    smallest = {r: min((doc_id for (doc_id, _), s in zip(corpus, root) if s == r and doc_id is not None), default=None) for r in root}
    expected = collections.Counter((doc_id, p - (p >> 63 << 64), smallest[r]) for (doc_id, _), p, r in zip(corpus, prints, root))
    found = simhash.near_duplicates(docs).collect()
    assert collections.Counter((row.doc_id, row.fingerprint, row.component_id) for row in found) == expected

    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_large_tries_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SLICE", 32)
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(200)}
    for _ in range(3):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum({1 << draw.randrange(24) for _ in range(draw.choice([1, 2, 5]))}) for _ in range(150)}
    values = sorted(values)
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 3 and top(a) != top(b):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    signed = lambda v: v - (v >> 63 << 64)
    links = simhash.links(spark.createDataFrame([(signed(v),) for v in values], "value long"))
    roots = {row.node: row.root for row in smallest_reachable(links).collect()}
    groups = lambda of: sorted(sorted(g) for g in _grouped(of))
    assert groups({signed(v): top(v) for v in values}) == groups({signed(v): roots.get(signed(v), signed(v)) for v in values})


@pytest.mark.parametrize("limit", [1, 3, 100])
def test_sorted_rows_come_in_whole_groups(limit):
    draw = random.Random(2)
    rows = sorted((draw.randrange(3), draw.randrange(12)) for _ in range(200))
    batches = [pa.RecordBatch.from_pylist([{"key": a, "low": b} for a, b in rows[i : i + 7]]) for i in range(0, len(rows), 7)]
    tables = [[(row["key"], row["low"]) for row in table.to_pylist()] for table in whole_groups(iter(batches), ("key", "low"), limit)]
    largest = max(collections.Counter(rows).values())
    assert sum(tables, []) == rows and all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
    assert all(len(table) <= limit + largest for table in tables)


def _grouped(of):
    groups = collections.defaultdict(list)
    for member, group in of.items():
        groups[group].append(member)
    return groups.values()


def test_shared_lines_stay_in_the_newest_document(docs, corpus):
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(LOWER)
    age = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in corpus:
        for line in (text or "").split("\n"):
            holders[key(line)].add(age(doc_id))
    expected = collections.Counter()
    for doc_id, text in corpus:
        lines = (text or "").split("\n")
        stays = [line for line in lines if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == age(doc_id)]
        expected[doc_id, "\n".join(stays), len("\n".join(stays))] += 1
    found = line_dedup.without_shared_lines(docs)
    assert found.columns == docs.columns
    assert collections.Counter((row.doc_id, row.text, row.n_chars) for row in found.collect()) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_words_found(spark, docs, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    long = corpus[7][1].split(" ")
    items = [(1, " ".join(long[40:70])), (2, "The OF, and"), (3, None), (4, "..."), (5, " ".join(long[50:63])), (None, "x the"), (6, " ".join(long[40:70]))]
    windows = collections.defaultdict(set)
    for item_id, text in items:
        found = split(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[i : i + 13])].add(item_id)
    expected = collections.Counter()
    for doc_id, text in corpus:
        found, hit, named = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    named |= windows[tuple(found[i : i + size])]
        expected[doc_id, len(found), len(hit), frozenset(str(n) for n in named if n is not None)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_matches(docs, benchmark).collect()
    assert collections.Counter((r.doc_id, r.found.n_words, r.found.n_hit, frozenset(i for m in r.found.matches for i in m["items"])) for r in rows) == expected
    longest = max(m["words"] for r in rows if r.doc_id == 7 for m in r.found.matches)
    assert longest >= 30
    clean = decontamination.without_benchmark_texts(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for (_, size, hit, _), n in expected.items() if not hit or 20 * hit < size)


@pytest.mark.parametrize("slice_size", [16384, 5])
def test_repeated_passages_go_byte_by_byte(docs, corpus, monkeypatch, slice_size):
    monkeypatch.setattr(repeated_passages, "_SLICE", slice_size)
    data = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    seen = collections.Counter(text[i : i + 200] for _, text in data for i in range(len(text) - 199))
    expected = collections.Counter()
    for doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(byte for byte, mark in zip(text, gone) if not mark)
        expected[doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    found = repeated_passages.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert collections.Counter(map(tuple, found.collect())) == expected


def test_mix_meets_its_targets(docs, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 4)
    rows = mixing.mixed(docs).collect()
    assert len(rows) == len(corpus)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        taken[row.source_size] += row.taken
        sizes[row.source_size] += row["size"]
        targets[row.source_size] = row.target
    assert all(size == total for size, total in sizes.items())
    assert all(abs(taken[source] - target) <= 1 and target <= 2 * source for source, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted(rows, key=str) == sorted(mixing.mixed(docs.repartition(2)).collect(), key=str)
    assert mixing.with_taken_words(docs).columns == [*docs.columns, "taken"]


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 20.0, None: 0.0, "b": pytest.approx((2265 - 20) * 2 / 3), "c": pytest.approx((2265 - 20) / 3)}


def test_text_counts(docs, corpus):
    expected = collections.Counter()
    for doc_id, text in corpus:
        found, text = words(text), text or ""
        windows = collections.defaultdict(list)
        for i in range(len(found) - 4):
            windows[tuple(found[i : i + 5])].append(i)
        repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if words(line)]
        expected[doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
    rows = quality_rules.with_counts(docs).collect()
    assert collections.Counter((r.doc_id, r.counts.n_words, r.counts.word_chars, r.counts.n_symbols, r.counts.n_dup_lines, r.counts.n_repeat_words) for r in rows) == expected


def test_cutoffs_keep_good_texts(spark):
    draw = random.Random(3)
    clean = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(30))
    rows = [(i, clean() if i % 5 else clean().replace(" ", "### "), "en", i % 5 > 0) for i in range(3000)]
    docs = spark.createDataFrame([(i, text, lang) for i, text, lang, _ in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, _, good in rows], "doc_id long, quality int")
    kept = {row.doc_id for row in quality_rules.without_poor_texts(docs, labels).collect()}
    assert kept == {i for i, _, _, good in rows if good}
    few = labels.limit(50)  # too few labels to be sure of any cutoff
    assert quality_rules.without_poor_texts(docs, few).count() == len(rows)


def test_binomial_bound():
    assert quality_rules.rarely(0, 300, 0.01, 0.05) and not quality_rules.rarely(0, 298, 0.01, 0.05)
    assert not quality_rules.rarely(3, 300, 0.01, 0.05)


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        simhash.one_of_each(none),
        line_dedup.without_shared_lines(none),
        repeated_passages.without_repeats(none),
        mixing.with_taken_words(none),
        quality_rules.without_poor_texts(none, labels),
        decontamination.without_benchmark_texts(none, benchmark),
    ):
        assert result.count() == 0
    assert decontamination.without_benchmark_texts(docs, benchmark).count() == docs.count()
