"""A toxicity score for texts, and the sentences it comes from.

Labels say whether a whole text is toxic, not which of its sentences are. So a text
is taken as a bag of sentences and is toxic if at least one of them is (noisy-or):

    P(text) = 1 - product over its sentences of (1 - P(sentence))

A sentence is scored by a logistic model over its words and the words' beginnings,
which also catch inflected words. The model is trained here from the labels of texts,
by gradient descent in numpy on the Spark driver; no word list is given. ``TRAINING_TEXTS``
and ``TRAINING_BYTES`` bound what it learns from. Scoring runs on the executors over
whole texts, a slice of words at a time.

Sentences end at ``.``, ``!``, ``?`` or a line's end. Nulls and empty texts hold no
sentence and score 0. Of texts with one id the same one is learned from in every run;
an id with two labels counts as toxic. Without labels of both kinds every text scores the
share of toxic labels, or 0 if there are none.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm import texts
from offerlens.llm.training_sample import labelled_texts

TRAINING_TEXTS = 6000
TRAINING_BYTES = 24 << 20

EPOCHS, STEPS = 8, 600  # training goes on for at least so many rounds and steps
BATCH = 64          # texts of a training step
RATE = 0.3
SHRINKAGE = 1e-4    # pull of the weights towards 0 in each step
EVIDENCE = 4        # standard deviations by which toxic texts must use a feature more often than others
BEGINNINGS = (5, 7)  # bytes of a word that are features beside the word itself
LONGEST = 64        # bytes of a word that count
SLICE = 1 << 16     # words scored at once

_ENDS = texts.byte_set(b".!?\n")
_IN_WORDS = ~texts.byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8) + np.where(texts.byte_set(bytes(range(0x41, 0x5B))), 32, 0).astype(np.uint8)


class Sentences(NamedTuple):
    """Words of some texts by their places, and each text's and word's sentences."""

    starts: np.ndarray
    ends: np.ndarray
    of_word: np.ndarray   # the number of a word's sentence
    spans: np.ndarray     # where sentences start, and the end of the last
    bounds: np.ndarray    # text i has the sentences bounds[i] to bounds[i + 1]


def _sentences(chunk: texts.Chunk) -> Sentences:
    starts, ends, _ = texts.runs(chunk, _IN_WORDS[chunk.data])
    breaks = np.flatnonzero(_ENDS[chunk.data]) + 1
    spans = np.union1d(breaks, chunk.offsets)
    return Sentences(starts, ends, np.searchsorted(spans, starts, side="right") - 1, spans, np.searchsorted(spans, chunk.offsets))


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its beginnings."""
    ends = np.minimum(ends, starts + LONGEST)
    first = starts[0]
    hashes = texts.SpanHashes(_LOWER[data[first : ends.max()]])
    found = [hashes.of(starts - first, ends - first)]
    found += [texts.mix(hashes.of(starts - first, np.minimum(ends, starts + size) - first) + np.uint64(size)) for size in BEGINNINGS]
    return np.stack(found, axis=1)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


class SentenceModel:
    """Weights of the features known, the bias of a sentence, and the score of all texts if nothing could be learned."""

    def __init__(self):
        self.known = np.zeros(0, dtype=np.uint64)  # in order
        self.weights = np.zeros(1)  # one for each known feature, and 0 for all others
        self.bias = -6.0
        self.constant: float | None = 0.0

    def numbers(self, features: np.ndarray) -> np.ndarray:
        """Where each feature's weight is."""
        places = np.searchsorted(self.known, features)
        return np.where(np.append(self.known, 0)[places] == features, places, len(self.known)) if len(self.known) else np.zeros(features.shape, int)

    def sentence_logits(self, data: np.ndarray, found: Sentences) -> np.ndarray:
        logits = np.zeros(len(found.spans), dtype=np.float64)
        for at in range(0, len(found.starts), SLICE):
            part = slice(at, at + SLICE)
            features = _features(data, found.starts[part], found.ends[part])
            first = found.of_word[at]
            summed = np.bincount(found.of_word[part] - first, self.weights[self.numbers(features)].sum(axis=1))
            logits[first : first + len(summed)] += summed
        return logits + self.bias

    def judge(self, chunk: texts.Chunk, least: float) -> tuple[np.ndarray, list[list[str]]]:
        """Each text's probability, and its sentences of at least ``least``."""
        if self.constant is not None:
            return np.full(len(chunk.offsets) - 1, self.constant), [[] for _ in chunk.offsets[1:]]
        found = _sentences(chunk)
        logits = self.sentence_logits(chunk.data, found)
        filled = np.zeros(len(logits), dtype=bool)
        filled[found.of_word] = True
        doubt = np.append(0, np.cumsum(np.where(filled, _softplus(logits), 0)))
        scores = -np.expm1(-(doubt[found.bounds[1:]] - doubt[found.bounds[:-1]]))
        offending = [[] for _ in scores]
        for sentence in np.flatnonzero(filled & (_sigmoid(logits) >= least)):
            text = int(np.searchsorted(found.bounds, sentence, side="right")) - 1
            offending[text].append(chunk.data[found.spans[sentence] : found.spans[sentence + 1]].tobytes().decode().strip())
        return np.clip(scores, 0, 1), offending

    def fit(self, examples: list[tuple[str, int]], seed: int = 7) -> SentenceModel:
        """Gradient descent on the log loss of the texts' labels, with a rate of its own for each weight."""
        labels = np.array([label for _, label in examples], dtype=np.float64)
        if not 0 < labels.sum() < len(labels):
            self.constant = float(labels.mean()) if len(labels) else 0.0
            return self
        self.constant = None
        bags = []
        for text, label in examples:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            found = _sentences(texts.Chunk(0, 1, data, np.array([0, len(data)])))
            if len(found.starts):
                sentences, numbers = np.unique(found.of_word, return_inverse=True)
                bags.append((_features(data, found.starts, found.ends), numbers, len(sentences), label))
        found = [np.unique(features) for features, *_ in bags]
        self.known, number, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        toxic = np.bincount(number, np.repeat([bag[3] for bag in bags], [len(features) for features in found]))
        share = labels.mean()
        self.known = self.known[toxic - share * times >= EVIDENCE * np.sqrt(share * (1 - share) * times)]
        bags = [(self.numbers(features), *rest) for features, *rest in bags]

        weights = np.zeros(len(self.known) + 1)  # the last one stays 0
        draw, squares, bias_square = np.random.default_rng(seed), np.full(len(weights), 1e-8), 1e-8
        for _ in range(max(EPOCHS, -(-STEPS * BATCH // len(bags)))):
            for batch in np.array_split(draw.permutation(len(bags)), -(-len(bags) // BATCH)):
                taken = [bags[i] for i in batch]
                sizes = np.array([size for _, _, size, _ in taken])
                first = np.append(0, np.cumsum(sizes))
                features = np.concatenate([bag[0] for bag in taken])
                sentence = np.concatenate([bag[1] + start for bag, start in zip(taken, first)])
                wanted = np.array([bag[3] for bag in taken])

                logits = np.bincount(sentence, weights[features].sum(axis=1), first[-1]) + self.bias
                doubt = np.add.reduceat(_softplus(logits), first[:-1])
                slope = np.where(wanted == 1, -1 / np.expm1(np.clip(doubt, 1e-9, 500)), 1.0) / len(taken)
                by_sentence = np.repeat(slope, sizes) * _sigmoid(logits)
                gradient = np.bincount(features.ravel(), np.repeat(by_sentence[sentence], features.shape[1]), len(weights))
                gradient[-1] = 0
                squares += gradient**2
                bias_square += by_sentence.sum() ** 2
                weights -= RATE * (gradient / np.sqrt(squares) + SHRINKAGE * weights)
                self.bias -= RATE * by_sentence.sum() / bias_square**0.5
        self.weights = weights
        return self


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", texts_at_most: int = TRAINING_TEXTS, bytes_at_most: int = TRAINING_BYTES) -> SentenceModel:
    """Trains on a random sample, the same in every run, of the labelled texts.

    Texts are taken in a random order while they fit into ``bytes_at_most``.
    """
    rows = labelled_texts(docs, labels, F.max(label), texts_at_most, bytes_at_most).orderBy("doc_id").collect()
    return SentenceModel().fit([(row["text"], int(row["label"] == 1)) for row in rows])


def score(column: Column, model: SentenceModel, least: float = 0.5) -> Column:
    """``score``, the probability that a text is toxic, and ``offending``, its sentences of at least ``least``."""

    @F.arrow_udf("score double, offending array<string>")
    def judged(column: pa.Array) -> pa.Array:
        scores, offending = [np.zeros(0)], []
        for chunk in texts.chunks(column):
            found = model.judge(chunk, least)
            scores.append(found[0])
            offending += found[1]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores), pa.float64()), pa.array(offending, pa.list_(pa.string()))], ["score", "offending"])

    return judged(F.coalesce(column, F.lit("")))
