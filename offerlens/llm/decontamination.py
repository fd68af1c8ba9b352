"""Finding passages of benchmark texts in a training corpus.

Every stretch of 13 words that a document shares with a benchmark item counts,
and for shorter items the whole item. Each task builds suffix arrays over its
shards of training text and looks up every suffix of the benchmark in them by
binary search. Neighbouring finds on the same item join into one longest verbatim
match with its place. A suffix array holds only places followed by enough words
that occur in the benchmark at all, as no search can end anywhere else.

The benchmark is a stated set of queries: it goes to the tasks in blocks of
bounded size, one pass over the corpus for each block.

Nulls: a null text has no words. An item without ``item_id`` counts for the words
hit, but can't be named. Items with equal words are each named.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.storage import settled, whole_rows

WINDOW = 13                   # words
CONTAMINATED_PERCENT = 5      # of a document's words
BLOCK_BYTES = 8 << 20         # benchmark text sent to the tasks at once
SHARD_BYTES = 1 << 20         # training text under one suffix array

# Words are of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_IN_WORD = texts.byte_set(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))

_MATCH = T.StructType([T.StructField("items", T.ArrayType(T.StringType())), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(_MATCH))])


def _words(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin."""
    data = _LOWER[chunk.data]
    starts, ends, bounds = texts.runs(chunk, _IN_WORD[data])
    return texts.SpanHashes(data).of(starts, ends), bounds


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort the same way."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


class BenchmarkSuffixes:
    """All suffixes of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        named = defaultdict(list)
        for chunk in texts.chunks(pa.array([text for _, text in items], pa.string())):
            words, bounds = _words(chunk)
            for row in range(chunk.last - chunk.first):
                if bounds[row] < bounds[row + 1]:
                    named[words[bounds[row] : bounds[row + 1]].tobytes()].append(items[chunk.first + row][0])
        self.items = [sorted({name for name in names if name is not None}) for names in named.values()]
        sequences = [np.frombuffer(words, dtype=np.uint64) for words in named]
        self.vocabulary = np.unique(np.concatenate(sequences)) if sequences else np.zeros(0, dtype=np.uint64)
        self._seen = np.zeros(1 << 16, dtype=bool)
        self._seen[self.vocabulary >> np.uint64(48)] = True

        low, item, lengths, place = [np.zeros((0, window), dtype=np.int64)], [], [], []
        for number, words in enumerate(sequences):
            length, count = min(window, len(words)), max(1, len(words) - window + 1)
            known = np.zeros(window + count, dtype=np.int64)
            known[: len(words)] = np.searchsorted(self.vocabulary, words) + 1
            low.append(np.lib.stride_tricks.sliding_window_view(known, window)[:count])
            item += [number] * count
            lengths += [length] * count
            place += range(count)
        suffixes = np.concatenate(low)
        self.item, self.length, self.place = np.array(item, dtype=np.int64), np.array(lengths, dtype=np.int64), np.array(place, dtype=np.int64)
        self.low = _sortable(suffixes)
        self.high = _sortable(np.where(np.arange(window) < self.length[:, None], suffixes, 0xFFFFFFFF))
        self.shortest = int(self.length.min(initial=window))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary from 1, or 0."""
        out = np.zeros(len(words), dtype=np.int64)
        maybe = np.flatnonzero(self._seen[words >> np.uint64(48)])
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
            out[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return out

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a shard where a suffix occurs, and the suffix: in the order of the suffixes."""
        known = self.numbers(words)
        places = np.flatnonzero(known)
        stops = np.union1d(np.flatnonzero(known == 0), bounds)
        ends = stops[np.minimum(np.searchsorted(stops, places, side="right"), len(stops) - 1)]
        enough = ends - places >= self.shortest
        places, ends = places[enough], ends[enough]
        steps = places[:, None] + np.arange(self.window)
        ahead = np.where(steps < ends[:, None], np.append(known, np.zeros(self.window, dtype=np.int64))[steps], 0)
        keys = _sortable(ahead)
        order = np.argsort(keys)
        keys, places = keys[order], places[order]
        first, last = np.searchsorted(keys, self.low, side="left"), np.searchsorted(keys, self.high, side="right")
        count = last - first
        suffix = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count)
        return places[first[suffix] + within], suffix


def _matches(index: BenchmarkSuffixes, words: np.ndarray, bounds: np.ndarray) -> tuple[list[list[dict]], np.ndarray]:
    """Longest verbatim matches of each text, and how many of its words they cover."""
    places, suffix = index.find(words, bounds)
    item, length = index.item[suffix], index.length[suffix]
    shift = places - index.place[suffix]
    order = np.lexsort((places, shift, item))
    places, item, length, shift = places[order], item[order], length[order], shift[order]
    row = np.searchsorted(bounds, places, side="right") - 1
    follows = (places[1:] == places[:-1] + 1) & (item[1:] == item[:-1]) & (shift[1:] == shift[:-1]) & (row[1:] == row[:-1])
    begins = np.flatnonzero(np.append(True, ~follows)) if len(places) else np.zeros(0, dtype=np.int64)
    spans = np.diff(np.append(begins, len(places))) + length[begins] - 1
    matches: list[list[dict]] = [[] for _ in bounds[1:]]
    for at, number, size, text in zip(places[begins].tolist(), item[begins].tolist(), spans.tolist(), row[begins].tolist(), strict=True):
        matches[text].append({"items": index.items[number], "start": at - int(bounds[text]), "words": size})
    return matches, texts.totals(texts.covered(places, length, len(words)), bounds)


def _finder(index) -> Column:
    """``index`` is a broadcast of one block's suffixes."""

    @F.arrow_udf(_FOUND)
    def found(column: pa.Array) -> pa.Array:
        n_words, n_hit, matches = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], []
        for shard in texts.chunks(column, SHARD_BYTES):
            words, bounds = _words(shard)
            lists, hits = _matches(index.value, words, bounds)
            n_words.append(np.diff(bounds))
            n_hit.append(hits)
            matches += lists
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)), pa.array(matches, pa.list_(_ARROW_MATCH))], ["n_words", "n_hit", "matches"])

    return found(F.coalesce("text", F.lit("")))


_ARROW_MATCH = pa.struct([("items", pa.list_(pa.string())), ("start", pa.int64()), ("words", pa.int64())])


@F.arrow_udf(T.LongType())
def _words_in(matches: pa.Array) -> pa.Array:
    """How many words matches of one text cover together."""
    out = []
    for spans in matches.to_pylist():
        total = reach = 0
        for start, end in sorted((m["start"], m["start"] + m["words"]) for m in spans or ()):
            total += max(0, end - max(start, reach))
            reach = max(reach, end)
        out.append(total)
    return pa.array(out, pa.int64())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].encode())
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``found``: the number of words, of words hit, and the matches (items, first word, words).

    ``docs`` must have no column ``found``, and none that begins with an underscore.
    """
    context = docs.sparkSession.sparkContext
    finders = [_finder(context.broadcast(BenchmarkSuffixes(block, window))) for block in _blocks(benchmark)]
    finders = finders or [_finder(context.broadcast(BenchmarkSuffixes([], window)))]
    if len(finders) == 1:
        return docs.withColumn("found", finders[0])

    version = F.xxhash64(F.coalesce("text", F.lit("")))  # tells apart the texts to bring the passes together
    parts = None
    for finder in finders:
        part = settled(docs.select(version.alias("_version"), finder.alias("found")).where("found.n_hit > 0").select("_version", "found.matches").dropDuplicates(["_version"]))
        parts = part if parts is None else parts.unionAll(part)
    joined = parts.groupBy("_version").agg(F.flatten(F.collect_list("matches")).alias("_matches"))
    none = _finder(context.broadcast(BenchmarkSuffixes([], window)))
    matches = F.coalesce("_matches", "_none.matches")
    found = F.struct(F.col("_none.n_words").alias("n_words"), _words_in(matches).alias("n_hit"), matches.alias("matches"))
    return docs.withColumns({"_version": version, "_none": none}).join(joined, "_version", "left").withColumn("found", found).drop("_version", "_none", "_matches")


def is_contaminated(percent: int = CONTAMINATED_PERCENT) -> Column:
    return F.expr(f"found.n_hit > 0 and 100 * found.n_hit >= {percent} * found.n_words")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which the benchmark covers less than the stated share."""
    return with_matches(whole_rows(docs, "text"), benchmark).where(~is_contaminated()).select("row.*")
