"""Near-duplicate texts by SimHash: fingerprints within a few bits of each other.

A text's 64-bit fingerprint takes each bit by majority from the hashes of its
word shingles. Texts whose fingerprints differ in at most ``MAX_BITS`` bits are
linked, and linked texts form components.

The search is a self-join of binary tries. Two fingerprints that differ in at
most 3 of 64 bits agree on at least two of five blocks of bits, so each pair
meets in a trie that holds only the fingerprints sharing two blocks. In such a
trie, pairs of nodes go down together, one bit at a time: their differing bits
add up, and a pair is left as soon as it exceeds the bits allowed. Very large
tries (many slightly different copies of one text) are cut into slices, and
every two slices meet in a task of their own.

Equal fingerprints are joined as one, and each trie reports only enough links to
connect what belongs together, so thousands of copies cost no more links than
copies. Components then grow by repeatedly pointing each fingerprint at the
smallest one it can reach.

Nulls: a null text has no words and the fingerprint 0, like an empty one. A null
``doc_id`` never becomes a component's id unless all its members lack one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.components import smallest_reachable
from offerlens.llm.groups import group_numbers, whole_groups
from offerlens.llm.storage import sent_if_small, settled, whole_rows

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Five blocks of bits as (first bit, width); any two make the key of a trie.
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
_SLICE = 2048       # fingerprints of one trie that a task takes at once
_TRIE = ("key", "low", "high")  # columns that name a trie, or two slices of one


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words' shingles; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 14):
        part = hashes[first : first + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(column: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf(T.LongType())
    def of_texts(column: pa.Array) -> pa.Array:
        out = [0]
        for chunk in texts.chunks(column):
            data, offsets = chunk.data.tobytes(), chunk.offsets.tolist()
            out += [fingerprint(data[a:b], shingle_words) for a, b in zip(offsets, offsets[1:])]
        return pa.array(np.array(out[1:], dtype=np.uint64).view(np.int64))

    return of_texts(F.coalesce(column, F.lit("")))


def trie_links(values: np.ndarray, tries: np.ndarray, sides: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Self-joins tries of sorted fingerprints; returns places of linked pairs.

    ``tries`` is the trie of each value. Where a trie has values of two sides,
    only pairs across them are looked for; ``values`` is sorted by trie, side and value.
    A node is the range of places that share the bits so far.
    """
    changes = np.flatnonzero(np.append(True, (tries[1:] != tries[:-1]) | (sides[1:] != sides[:-1])))
    ends = np.append(changes[1:], len(values))
    two = np.flatnonzero(tries[changes[1:]] == tries[changes[:-1]])  # tries with two sides
    alone = np.setdiff1d(np.arange(len(changes)), np.concatenate([two, two + 1]))
    left, right = np.concatenate([alone, two]), np.concatenate([alone, two + 1])
    nodes = np.stack([changes[left], ends[left], changes[right], ends[right], np.zeros(len(left), dtype=np.int64)])
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def halves(start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
        """Where the ones of a node begin: its zeros come first."""
        return end - (ones[end] - ones[start])

    for bit in range(63, -1, -1):
        a, a_end, b, b_end, spent = nodes
        small = (a_end - a) * (b_end - b) <= 16
        found += _compare(values, nodes[:, small], max_bits)
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        a, a_end, b, b_end, spent = nodes
        ones = np.append(0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        a_mid, b_mid = halves(a, a_end, bit), halves(b, b_end, bit)
        same = a == b
        nodes = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, spent]),
                np.stack([a_mid, a_end, b_mid, b_end, spent]),
                np.stack([a, a_mid, b_mid, b_end, spent + 1]),
                np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, ~same],
            ],
            axis=1,
        )
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= max_bits)]
    found += _compare(values, nodes, max_bits)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _compare(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs between the values of small nodes."""
    a, a_end, b, b_end, _ = nodes
    width = b_end - b
    count = (a_end - a) * width
    node = np.repeat(np.arange(len(a)), count)
    within = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
    x, y = a[node] + within // width[node], b[node] + within % width[node]
    linked = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= max_bits)
    return [(x[linked], y[linked])] if linked.any() else []


def _roots(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that each of ``size`` places is linked to, over any number of links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_of_tries(max_bits: int):
    """Over rows sorted by trie, side and value: links that connect each trie's components."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        values = rows["value"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        x, y = trie_links(values, group_numbers(rows, _TRIE), rows["side"].to_numpy(), max_bits)
        root = _roots(x, y, len(values))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(search, whole_groups(batches, _TRIE, _SLICE))

    return links


def _keys(value: Column) -> Column:
    """Keys of the ten tries that hold a fingerprint, one for each two blocks of its bits."""
    block = lambda start, width: F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))
    pairs = list(combinations(_BLOCKS, 2))
    return F.array(*[(F.lit(number) * (1 << 26) + block(*one) * (1 << 13) + block(*two)).cast("long") for number, (one, two) in enumerate(pairs)])


def links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``values`` has one column of distinct fingerprints. At most 3 bits: more could
    differ in four of the five blocks.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    value = F.col(values.columns[0])
    keyed = values.select(value.alias("value"), F.explode(_keys(value)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > _SLICE).select("key", F.ceil(F.col("count") / _SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("value"), F.coalesce("slices", F.lit(1))).cast("int")
    sliced = keyed.join(sent_if_small(settled(large)), "key", "left").withColumn("own", own)
    met = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
    placed = met.select(
        "key",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        F.expr("int(own > other)").alias("side"),
        value_order("value").alias("value"),
    )
    order = ["key", "low", "high", "side", "value"]
    return placed.repartition("key", "low", "high").sortWithinPartitions(*order).mapInArrow(_links_of_tries(max_bits), "a long, b long")


def value_order(name: str) -> Column:
    """Sorts signed integers by their bits as unsigned ones."""
    return F.col(name).bitwiseXOR(F.lit(-(2**63)))


def near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``version`` (hash of the text), ``fingerprint``, ``root`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of a component; ``root``, its
    smallest fingerprint, names the component also where ids are repeated or null.
    """
    version = F.xxhash64(F.coalesce(text, F.lit("")))
    marked = settled(docs.select("doc_id", version.alias("version"), fingerprints(F.col(text), shingle_words).alias("fingerprint")))
    distinct = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "version", "fingerprint", "root", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, that with the smallest ``doc_id``; of repeated rows one stays."""
    known = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits).groupBy("root").agg(F.min(known).alias("first"))
    keys = first.select(F.col("first.doc_id").alias("of_id"), F.col("first.version").alias("of_version"))
    rows = whole_rows(docs, "doc_id", "text").withColumn("version", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text")
    return rows.join(keys, F.expr("doc_id <=> of_id and version = of_version"), "left_semi").dropDuplicates(["doc_id", "version"]).select("row.*")
