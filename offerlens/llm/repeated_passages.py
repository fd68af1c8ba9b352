"""Removal of passages that occur more than once anywhere in a corpus, byte by byte.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
somewhere else, in another text or in the same one.

To bring equal strings together without shuffling every suffix, each string is
filed under an anchor: of all ``GRAM``-byte pieces in it, the one with the smallest
hash. Equal strings have the same anchor at the same place. Most anchors occur
once and drop out by their hash alone; for the rest, the bytes around the anchor
go to the task that compares them.

There the contexts are searched as in a Burrows-Wheeler transform. Their suffixes
from the anchor on are sorted. Then, for all intervals of the order at once, the
preceding byte is put in front: a stable sort by that byte gives the new order,
and what neighbours have in common grows by one. A string is repeated as soon as
its common prefix with a neighbour reaches ``LENGTH``; suffixes that can't reach
it any more are left out. Equal contexts (copies, or text that repeats itself) are
searched as one. Anchors with very many different contexts are cut into slices,
and every two slices meet in a task.

Nulls: a null text is empty. Copies of a text are searched once and lose
everything if they have ``LENGTH`` bytes. What stays of a text may begin or end
inside a character, as only bytes count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.groups import group_numbers, whole_groups
from offerlens.llm.storage import sent_if_small, settled

LENGTH = 200       # bytes of the shortest passage that goes
GRAM = 48          # bytes of an anchor
_SLICE = 16384     # contexts of one anchor that a task takes at once

# Two hashes tell different texts apart; the first alone serves where a mix-up only adds places to look at.
_IDENTITY = ["version", "check"]


def anchors(chunk: texts.Chunk, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: text, place, hash, and the first and last string's start."""
    size, window = len(chunk.data), length - GRAM + 1
    starts = np.arange(size)
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))
    starts = starts[starts + length <= chunk.offsets[1:][text]]
    if not len(starts):
        return (np.zeros(0, dtype=np.int64),) * 5
    grams = np.arange(size - GRAM + 1)
    hashes = texts.SpanHashes(chunk.data).of(grams, grams + GRAM)

    # Smallest hash of every window, with its place in the low half: smallest up to and from each place of blocks as wide as the window.
    blocks = np.full(-(-len(grams) // window) * window, np.uint64(2**64 - 1))
    blocks[: len(grams)] = (hashes & np.uint64(0xFFFFFFFF << 32)) | grams.astype(np.uint64)
    blocks = blocks.reshape(-1, window)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(since[starts], up_to[starts + window - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    begins = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[starts[1:]] != text[starts[:-1]])))
    place, last = place[begins], starts[np.append(begins[1:], len(starts)) - 1]
    text = text[place]
    begin = chunk.offsets[text]
    return text, place - begin, hashes[place], starts[begins] - begin, last - begin


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch["text"]):
                text, place, hashes, _, _ = anchors(chunk, length)
                yield pa.RecordBatch.from_arrays(
                    [batch["version"].take(pa.array(chunk.first + text)), pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64))], ["version", "place", "anchor"]
                )

    return rows


_FILED = "array<struct<anchor:long,same:long,start:long,before:long,size:long>>"


def _filed(length: int):
    """For each wanted anchor of a text, the stretch of all strings filed under it.

    ``before`` is the number of bytes ahead of the anchor; ``same`` is equal for equal bytes around it.
    """

    @F.arrow_udf(_FILED)
    def filed(column: pa.Array, places: pa.Array) -> pa.Array:
        lists = []
        for chunk in texts.chunks(column):
            text, place, hashes, first, last = anchors(chunk, length)
            wanted = places.slice(chunk.first, chunk.last - chunk.first)
            marks = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()) << 40 | wanted.flatten().to_numpy()
            chosen = np.flatnonzero(np.isin(text << 40 | place, marks))
            text, first, before, size = text[chosen], first[chosen], (place - first)[chosen], (last - first)[chosen] + length
            begin = chunk.offsets[text] + first
            same = texts.mix(texts.SpanHashes(chunk.data).of(begin, begin + size) + before.astype(np.uint64))
            columns = [hashes[chosen].view(np.int64), same.view(np.int64), first, before, size]
            rows = pa.StructArray.from_arrays([pa.array(values) for values in columns], ["anchor", "same", "start", "before", "size"])
            ends = np.cumsum(np.bincount(text, minlength=len(wanted)))
            lists.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), rows))
        return pa.concat_arrays(lists)

    return filed


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each filed stretch."""
    for batch in batches:
        for chunk in texts.chunks(batch["text"]):
            filed = batch["filed"].slice(chunk.first, chunk.last - chunk.first)
            rows, data = filed.flatten(), chunk.data.tobytes()
            begin = np.repeat(chunk.offsets[:-1], filed.value_lengths().to_numpy()) + rows.field("start").to_numpy()
            end = begin + rows.field("size").to_numpy()
            context = pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.field("anchor"), rows.field("same"), rows.field("before"), context], ["anchor", "same", "before", "context"])


def repeated_starts(group: np.ndarray, before: np.ndarray, contexts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Contexts, and bytes ahead of their anchor, where a string begins that another context of the group has too."""
    ends = np.cumsum([len(context) for context in contexts])
    data = np.frombuffer(b"".join(contexts) + bytes(length), dtype=np.uint8)
    anchor = ends - np.array([len(context) for context in contexts]) + before
    ahead = np.minimum(ends - anchor, length)
    tail = np.where(np.arange(length) < ahead[:, None], np.lib.stride_tricks.sliding_window_view(data, length)[anchor], 0).astype(np.uint8)

    keyed = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), tail], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{length + 4}").ravel(), kind="stable")
    differs = tail[order[1:]] != tail[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    common = np.minimum(common, np.minimum(ahead[order[1:]], ahead[order[:-1]])) * (group[order[1:]] == group[order[:-1]])
    common = np.concatenate([[0], common, [0]])  # with the neighbour above, and one place for the end

    found = []
    for step in range(int(before.max(initial=0)) + 1):
        if step:
            # Only what can still reach the length with the bytes it has left goes on.
            left = before[order] - step + 1
            goes = np.flatnonzero((left > 0) & (np.maximum(common[:-1], common[1:]) + left >= length))
            if not len(goes):
                break
            byte = data[anchor[order[goes]] - step].astype(np.int64)
            key = group[order[goes]] << 8 | byte
            sort = np.argsort(key, kind="stable")
            old, key = goes[sort], key[sort]
            between = np.minimum.reduceat(common, np.stack([old[:-1] + 1, old[1:] + 1], axis=1).ravel())[::2] if len(old) > 1 else np.zeros(0, dtype=np.int64)
            common = np.concatenate([[0], (between + 1) * (key[1:] == key[:-1]), [0]])
            order = order[old]
        repeated = order[np.maximum(common[:-1], common[1:]) >= length]
        found.append((repeated, np.full(len(repeated), step)))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _repeats(length: int):
    """Over rows sorted by anchor and slices: ranges of repeated strings' starts, one row for each."""
    keys = ("anchor", "low", "high")

    def search(rows: pa.Table) -> pa.RecordBatch:
        before, contexts = rows["before"].to_numpy(), rows["context"].to_pylist()
        group, same = group_numbers(rows, keys), rows["same"].to_numpy()
        row, step = repeated_starts(group, before, contexts, length)
        several = np.flatnonzero(rows["several"].to_numpy())  # all their strings are repeated
        counts = np.array([len(contexts[i]) - length + 1 for i in several], dtype=np.int64)
        all_of = np.repeat(several, counts) << 40 | np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.lexsort((same, group))
        again = (same[order[1:]] == same[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
        answers = np.ones(len(rows), dtype=bool)
        answers[order[1:][again]] = False  # of equal contexts one answers for all
        at = np.union1d(row << 40 | before[row] - step, all_of)  # each start's place in its context
        at = at[answers[at >> 40]]
        begins = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else np.zeros(0, dtype=np.int64)
        first, last = at[begins], at[np.append(begins[1:], len(at)) - 1] if len(at) else at
        places = (1 << 40) - 1
        anchor, same = (rows[name].combine_chunks().take(pa.array(first >> 40)) for name in ("anchor", "same"))
        return pa.RecordBatch.from_arrays([anchor, same, pa.array(first & places), pa.array((last & places) + length)], ["anchor", "same", "begin", "end"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(search, whole_groups(batches, keys, _SLICE))

    return ranges


_LEFT = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def _cut(length: int):
    @F.arrow_udf(_LEFT)
    def cut(column: pa.Array, copies: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, n, spans in zip(column, copies.to_pylist(), ranges.to_pylist(), strict=True):
            data = text.as_py().encode()
            spans = [(0, len(data))] if n > 1 and len(data) >= length else sorted((span["begin"], span["end"]) for span in spans or ())
            kept, reach, n_spans = [], 0, 0
            for begin, end in spans:
                if begin > reach or not n_spans:
                    kept.append(data[reach:begin])
                    n_spans += 1
                reach = max(reach, end)
            kept = b"".join([*kept, data[reach:]])
            out.append({"n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut


def _identity(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("version"), F.xxhash64(F.lit(1), text).alias("check")]


def shortened_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per different text that may hold repeats: ``version`` and ``check`` (its hashes), ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    All other texts stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*_identity(text), text.alias("text"))
    found = rows.where(F.octet_length("text") >= length).select("version", "text").mapInArrow(_anchor_rows(length), "version long, place int, anchor long")
    # Settled, so that the join reads plain shuffled rows and Spark can split those of a very common anchor.
    several = settled(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    places = settled(found.join(several, "anchor").groupBy("version").agg(F.collect_set("place").alias("places")))

    different = rows.groupBy(*_IDENTITY).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    suspects = settled(different.join(places, "version").select(*_IDENTITY, "text", "copies", _filed(length)("text", "places").alias("filed")))
    filed = suspects.select(*_IDENTITY, F.explode("filed").alias("one")).select(*_IDENTITY, "one.anchor", "one.same", "one.start")

    # Of an anchor with very many contexts, equal ones are brought together before they reach the task that compares.
    crowded = filed.groupBy("anchor").agg(F.count("*").alias("n"), F.countDistinct("same").alias("different")).where(F.col("n") > _SLICE)
    crowded = sent_if_small(settled(crowded.select("anchor", F.ceil(F.col("different") / _SLICE).cast("int").alias("slices"))))
    contexts = suspects.select("text", "filed").mapInArrow(_contexts, "anchor long, same long, before long, context binary").join(crowded, "anchor", "left")
    once = contexts.where("slices is not null").groupBy("anchor", "slices", "same", "before", "context").agg((F.count("*") > 1).alias("several"))
    searched = once.unionByName(contexts.where("slices is null").withColumns({"slices": F.lit(1), "several": F.lit(False)}))

    met = searched.withColumn("own", F.pmod("same", "slices").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    met = met.select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "same", "before", "context", "several")
    ordered = met.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high")
    ranges = ordered.mapInArrow(_repeats(length), "anchor long, same long, begin long, end long")
    placed = filed.join(ranges, ["anchor", "same"])
    marked = placed.groupBy(*_IDENTITY).agg(F.collect_set(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("ranges"))
    cut = suspects.select(*_IDENTITY, "text", "copies").join(marked, _IDENTITY, "left")
    return cut.select(*_IDENTITY, _cut(length)("text", "copies", "ranges").alias("left")).select(*_IDENTITY, "left.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row its ``doc_id`` with the counts of bytes and spans removed and ``kept_sha256``."""
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", *_identity(text), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    left = shortened_texts(docs, length).withColumn("left", F.sha2("kept", 256)).drop("kept")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_removed", "n_spans")]
    return whole.join(left, _IDENTITY, "left").select("doc_id", "n_bytes", *counts, F.coalesce("left", "whole").alias("kept_sha256"))
