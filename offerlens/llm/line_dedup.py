"""Removal of lines that many documents share.

A long line found in several documents stays only in the newest of them (the
largest ``doc_id``). Lines are compared by a key: white space stripped at both
ends and A-Z lower-cased.

The lines' 128-bit hashes are range-partitioned with their documents and sorted
by hash, newest document first. Each task then streams over its sorted rows: the
first occurrence of a hash stays, the others are marked. A very common line
spreads over several tasks, since the document is part of the range key; what
such a line needs from its neighbours (how many documents hold it, and which is
the newest) is added up from one short row per task. The result is no text but
one compressed bitmap of kept lines per document.

Nulls: a null text is one empty line; rows without ``doc_id`` count together as
one document, older than any other. Rows that share a ``doc_id`` count as one
document, also when their texts differ.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.storage import settled, whole_rows

MIN_CHARS = 40     # code points of a key; shorter lines always stay
MIN_DOCUMENTS = 5  # documents that must share a line before it goes

_OLDEST = -(2**63)

_LINES = "high long, low long, doc long, version long, line int"
_MARKS = _LINES + ", is_open boolean, n_docs long"


def _long_lines(min_chars: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                data = chunk.data.tobytes()
                rows, numbers, keys = [], [], []
                for row in range(chunk.last - chunk.first):
                    text = data[chunk.offsets[row] : chunk.offsets[row + 1]]
                    for number, line in enumerate(text.split(b"\n")):
                        if len(line) < min_chars:
                            continue
                        key = line.strip(texts.SPACES).lower()  # of bytes: only A-Z change
                        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                            rows.append(chunk.first + row)
                            numbers.append(number)
                            keys.append(xxhash.xxh3_128_digest(key))
                halves = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
                taken = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(taken), batch.column("version").take(taken), pa.array(numbers, pa.int32())],
                    ["high", "low", "doc", "version", "line"],
                )

    return lines


class _Run:
    """A hash whose rows can be marked as they come.

    Either other tasks may hold rows before these (``is_open``), or enough
    documents have been seen to drop all but the newest.
    """

    def __init__(self, rows: pa.RecordBatch, is_open: bool):
        self.key = _key(rows, 0)
        self.newest = rows["doc"][0].as_py()
        self.is_open = is_open
        self.n_docs, self._last = 0, None

    def take(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        docs = rows["doc"].to_numpy()
        self.n_docs += int((docs[1:] != docs[:-1]).sum()) + (docs[0] != self._last)
        self._last = docs[-1]
        return _marked(rows if self.is_open else rows.filter(pa.array(docs != self.newest)), self.is_open)

    def summary(self) -> pa.RecordBatch:
        """What tasks that hold other rows of this hash need to know."""
        row = {"high": [self.key[0]], "low": [self.key[1]], "doc": [self.newest], "version": [None], "line": [None], "is_open": [True], "n_docs": [self.n_docs]}
        return pa.RecordBatch.from_pydict(row, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [("high", pa.int64()), ("low", pa.int64()), ("doc", pa.int64()), ("version", pa.int64()), ("line", pa.int32()), ("is_open", pa.bool_()), ("n_docs", pa.int64())]
)


def _key(rows: pa.RecordBatch, place: int) -> tuple[int, int]:
    return rows["high"][place].as_py(), rows["low"][place].as_py()


def _marked(rows: pa.RecordBatch, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), is_open)), pa.nulls(len(rows), pa.int64())], schema=_SCHEMA)


def _run_starts(rows: pa.RecordBatch) -> np.ndarray:
    high, low = rows["high"].to_numpy(), rows["low"].to_numpy()
    return np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))


def _not_first(rows: pa.RecordBatch, starts: np.ndarray, min_documents: int) -> pa.RecordBatch:
    """Of whole runs, the rows to drop."""
    docs = rows["doc"].to_numpy()
    new = np.append(True, docs[1:] != docs[:-1])
    new[starts] = True
    lengths = np.diff(np.append(starts, len(docs)))
    n_docs = np.repeat(np.add.reduceat(new.astype(np.int64), starts), lengths)
    return _marked(rows.filter(pa.array((n_docs >= min_documents) & (docs != np.repeat(docs[starts], lengths)))), False)


def _repeated_lines(min_documents: int):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: _Run | None = None
        held: pa.RecordBatch | None = None  # the last hash so far, while few documents have it
        begun = False
        for rows in batches:
            if not len(rows):
                continue
            if not begun:
                begun, run = True, _Run(rows, is_open=True)
            if run:
                starts = _run_starts(rows)
                length = 0 if _key(rows, 0) != run.key else int(starts[1]) if len(starts) > 1 else len(rows)
                if length:
                    yield run.take(rows.slice(0, length))
                    rows = rows.slice(length)
                if not len(rows):
                    continue
                if run.is_open:
                    yield run.summary()
                run = None
            if held:
                rows = pa.concat_batches([held, rows])
            starts = _run_starts(rows)
            if len(starts) > 1:
                yield _not_first(rows.slice(0, int(starts[-1])), starts[:-1], min_documents)
            held = rows.slice(int(starts[-1]))
            if len(np.unique(held["doc"].to_numpy())) >= min_documents:
                run = _Run(held, is_open=False)
                yield run.take(held)
                held = None
        if held:
            run = _Run(held, is_open=True)
            yield run.take(held)
        if run:
            yield run.summary()

    return stream


def _version():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each text that loses lines: ``doc``, ``version`` (hash of the text), ``n_dropped`` and ``bitmap``.

    The bitmap is zlib-compressed and has one bit per line, 1 for a line that
    stays; lines past its end stay.
    """
    doc = F.coalesce("doc_id", F.lit(_OLDEST)).cast("long")
    rows = docs.select("text", doc.alias("doc"), _version().alias("version"))
    lines = settled(rows.mapInArrow(_long_lines(min_chars), _LINES))
    ordered = lines.repartitionByRange("high", "low", F.desc("doc")).sortWithinPartitions("high", "low", F.desc("doc"))
    marks = settled(ordered.mapInArrow(_repeated_lines(min_documents), _MARKS))

    # At most three rows per task: its first hash and its last.
    totals = marks.where("n_docs is not null").groupBy("high", "low").agg(F.sum("n_docs").alias("in_docs"), F.max("doc").alias("newest"))
    totals = totals.where(F.col("in_docs") >= min_documents)
    late = marks.where("is_open and n_docs is null").join(F.broadcast(totals), ["high", "low"]).where("doc < newest")
    dropped = marks.where("not is_open").select("doc", "version", "line").unionAll(late.select("doc", "version", "line"))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).select("doc", "version", F.size("lines").alias("n_dropped"), _bitmap("lines").alias("bitmap"))


@F.arrow_udf(T.BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    def pack(dropped: list[int]) -> bytes:
        keep = np.ones((max(dropped) // 8 + 1) * 8, dtype=bool)  # whole bytes
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pa.array([pack(dropped) for dropped in lines.to_pylist()], pa.binary())


@F.arrow_udf(T.StringType())
def _kept_lines(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    def cut(value: str, packed: bytes | None) -> str:
        if packed is None:
            return value
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))
        return "\n".join(line for number, line in enumerate(value.split("\n")) if number >= len(keep) or keep[number])

    return pa.array((cut(value.as_py(), packed.as_py()) for value, packed in zip(text, bitmap, strict=True)), pa.string())


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row as a struct ``row``, with ``kept_text`` (never null) and ``n_dropped``."""
    rows = whole_rows(docs, "doc_id", "text").withColumns({"doc": F.coalesce("doc_id", F.lit(_OLDEST)).cast("long"), "version": _version()})
    return rows.join(bitmaps, ["doc", "version"], "left").select(
        "row", _kept_lines(F.coalesce("row.text", F.lit("")), "bitmap").alias("kept_text"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with shared lines taken out; ``n_chars``, if there is one, follows the text."""
    kept = with_kept_lines(docs, keep_bitmaps(docs))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])
