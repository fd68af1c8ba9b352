"""A quality score for texts from a small convolutional network over their bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. In each
chunk learned filters slide over the bytes, and each filter's strongest response
counts. A text's chunks are combined (mean and maximum of each filter, and the
text's length) into one probability by a small dense layer. There are no word
lists or languages in it; the network sees bytes only.

It is trained here, by gradient descent in numpy on the Spark driver, from all chunks
of a sample of labelled texts; ``TRAINING_TEXTS`` and ``TRAINING_BYTES`` bound it. Scoring
runs on the executors over whole texts, some chunks at a time, so a very long text needs
little more memory than its own bytes.

Nulls and empty texts get the score of a text without bytes. Of texts with one id the same
one is learned from in every run; an id with two labels counts as poor. Without any label
every text scores 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.training_sample import labelled_texts

TRAINING_TEXTS = 4000
TRAINING_BYTES = 24 << 20
EPOCHS = 12

CHUNK = 256        # places of a chunk; filters start at every second byte
OVERLAP = 32       # places shared with the next chunk
WIDTH = 8          # bytes under a filter
STEP = 2
SPAN = CHUNK * STEP + WIDTH - STEP  # bytes that a chunk's filters see
SLICE = 256        # chunks that are held unfolded at once
DEPTH, FILTERS, HIDDEN = 6, 32, 24


class ByteNetwork:
    """Parameters by name, with the forward pass and its gradient."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.parameters = {
            "bytes": draw(0, 0.5, (256, DEPTH)),
            "filters": draw(0, (2 / (WIDTH * DEPTH)) ** 0.5, (WIDTH * DEPTH, FILTERS)),
            "filter_bias": np.zeros(FILTERS),
            "hidden": draw(0, (1 / (2 * FILTERS)) ** 0.5, (2 * FILTERS + 1, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": draw(0, HIDDEN**-0.5, HIDDEN),
            "out_bias": np.zeros(1),
        }
        self.parameters = {name: values.astype(np.float32) for name, values in self.parameters.items()}

    def responses(self, padded: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Each filter's response to the bytes that follow each place."""
        p = self.parameters
        windows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[places]
        return np.maximum(p["bytes"][windows].reshape(len(places), -1) @ p["filters"] + p["filter_bias"], 0)

    def combine(self, pooled: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each text from its chunks' strongest responses; also the layers' values."""
        p = self.parameters
        mean = np.add.reduceat(pooled, bounds[:-1]) / np.diff(bounds)[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(pooled, bounds[:-1]), np.log1p(sizes)[:, None] / 10], axis=1).astype(np.float32)
        hidden = np.tanh(features @ p["hidden"] + p["hidden_bias"])
        return 1 / (1 + np.exp(-np.clip(hidden @ p["out"] + p["out_bias"], -30, 30))), features, hidden

    def scores(self, chunk: texts.Chunk) -> np.ndarray:
        """Probability for every whole text of a chunk of texts."""
        sizes = np.diff(chunk.offsets)
        padded = np.insert(chunk.data, np.repeat(chunk.offsets[1:], WIDTH), 0)  # filters can start at a text's last byte
        starts = chunk.offsets[:-1] + WIDTH * np.arange(len(sizes))
        first = np.append(0, np.cumsum(np.maximum(1, -(-sizes // STEP))))  # places of all texts in a row

        n_chunks = _chunk_counts(sizes)
        bounds = np.append(0, np.cumsum(n_chunks))
        begins = np.repeat(first[:-1], n_chunks) + (CHUNK - OVERLAP) * (np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_chunks))
        ends = np.minimum(begins + CHUNK, np.repeat(first[1:], n_chunks))
        pooled = []
        for at in range(0, len(begins), SLICE):
            spans = np.stack([begins[at : at + SLICE], ends[at : at + SLICE]], axis=1).ravel()
            places = np.arange(spans[0], spans[-1])
            text = np.searchsorted(first, places, side="right") - 1
            responses = self.responses(padded, starts[text] + STEP * (places - first[text]))
            responses = np.append(responses, np.zeros((1, FILTERS), dtype=np.float32), axis=0)  # reduceat needs a place after the last
            pooled.append(np.maximum.reduceat(responses, spans - spans[0])[::2])
        return self.combine(np.concatenate(pooled), bounds, sizes)[0]

    def strongest(self, chunks: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and the bytes under it there."""
        p = self.parameters
        before = (CHUNK - OVERLAP) * (np.arange(len(chunks)) - np.repeat(bounds[:-1], np.diff(bounds)))
        places = np.maximum(1, np.repeat(-(-sizes // STEP), np.diff(bounds)) - before)  # up to the text's end
        pooled, under = [], []
        for start in range(0, len(chunks), SLICE):
            windows = np.lib.stride_tricks.sliding_window_view(chunks[start : start + SLICE], WIDTH, axis=1)[:, ::STEP]
            responses = p["bytes"][windows].reshape(*windows.shape[:2], -1) @ p["filters"] + p["filter_bias"]
            responses[np.arange(CHUNK) >= places[start : start + SLICE, None]] = -np.inf
            top = responses.argmax(axis=1)
            pooled.append(np.maximum(np.take_along_axis(responses, top[:, None], axis=1)[:, 0], 0))
            under.append(windows[np.arange(len(windows))[:, None], top])
        return np.concatenate(pooled), np.concatenate(under)

    def gradient(self, chunks: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log loss over texts given as rows of chunks' bytes."""
        p = self.parameters
        pooled, strongest = self.strongest(chunks, bounds, sizes)
        score, features, hidden = self.combine(pooled, bounds, sizes)

        d_logit = ((score - labels) / len(labels)).astype(np.float32)
        d_hidden = np.outer(d_logit, p["out"]) * (1 - hidden**2)
        d_features = d_hidden @ p["hidden"].T
        text = np.repeat(np.arange(len(labels)), np.diff(bounds))
        is_top = pooled == features[text, FILTERS : 2 * FILTERS]
        d_pooled = (d_features[text, :FILTERS] / np.diff(bounds)[text, None] + d_features[text, FILTERS : 2 * FILTERS] * is_top) * (pooled > 0)
        at = p["bytes"][strongest].reshape(*strongest.shape[:2], -1)
        d_seen = (d_pooled[:, :, None] * p["filters"].T).reshape(-1, DEPTH)
        d_bytes = np.stack([np.bincount(strongest.ravel(), d_seen[:, i], 256) for i in range(DEPTH)], axis=1)
        return {
            "bytes": d_bytes,
            "filters": np.einsum("cfw,cf->wf", at, d_pooled),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "out": hidden.T @ d_logit,
            "out_bias": d_logit.sum(keepdims=True),
        }

    def fit(self, examples: list[tuple[bytes, int, int]], epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
        """Adam over examples of (chunks' bytes, size of the whole text, label)."""
        if not examples:
            self.parameters["out"][:] = 0  # every text scores 0.5
        order = np.random.default_rng(seed)
        moments = {name: [np.zeros_like(values), np.zeros_like(values)] for name, values in self.parameters.items()}
        step, steps = 0, max(1, epochs * -(-len(examples) // 32))
        for _ in range(epochs):
            for batch in np.array_split(order.permutation(len(examples)), max(1, -(-len(examples) // 32))):
                taken = [examples[i] for i in batch]
                if not taken:
                    continue
                rows = [np.frombuffer(data, dtype=np.uint8).reshape(-1, SPAN) for data, _, _ in taken]
                bounds = np.append(0, np.cumsum([len(row) for row in rows]))
                sizes, labels = (np.array([example[i] for example in taken]) for i in (1, 2))
                step += 1
                rate = 0.004 * (1 - step / (steps + 1))
                for name, slope in self.gradient(np.concatenate(rows), bounds, sizes, labels).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    self.parameters[name] -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


def _chunk_counts(sizes: np.ndarray) -> np.ndarray:
    """How many chunks cover texts of so many bytes."""
    return np.maximum(1, -(-(-(-sizes // STEP) - OVERLAP) // (CHUNK - OVERLAP)))


@F.arrow_udf(T.BinaryType())
def _chunks(column: pa.Array) -> pa.Array:
    """All chunks of each text, each padded to its full size."""
    out = []
    for text in column:
        data = text.as_py().encode()
        begins = (CHUNK - OVERLAP) * STEP * np.arange(_chunk_counts(np.array(len(data))))
        out.append(b"".join(data[a : a + SPAN].ljust(SPAN, b"\0") for a in begins))
    return pa.array(out, pa.binary())


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", texts_at_most: int = TRAINING_TEXTS, bytes_at_most: int = TRAINING_BYTES) -> ByteNetwork:
    """Trains on a random sample, the same in every run, of the labelled documents."""
    chosen = labelled_texts(docs, labels, F.min(label), texts_at_most, bytes_at_most)
    rows = chosen.select("doc_id", _chunks("text").alias("data"), F.octet_length("text").alias("size"), "label").orderBy("doc_id").collect()
    return ByteNetwork().fit([(bytes(row["data"]), row["size"], int(row["label"] == 1)) for row in rows])


def score(column: Column, network: ByteNetwork) -> Column:
    """Probability that a text is good."""

    @F.arrow_udf(T.DoubleType())
    def scored(column: pa.Array) -> pa.Array:
        parts = [network.scores(chunk) for chunk in texts.chunks(column, 1 << 18)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(F.coalesce(column, F.lit("")))
