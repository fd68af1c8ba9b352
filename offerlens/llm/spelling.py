"""Spelling variants: rare words that differ from a common one by a single letter.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Then the bags of their letters, read as binary vectors (is there a k-th "e"?),
differ in at most two places. Letters are dealt to ``PARTS`` parts, so for near
words all parts but two hold the same letters. Every choice of that many parts is
written out as a signature of the word, words with an equal signature are joined,
and the edit is verified. Near words also share their first or their last letters,
which goes into the signature and keeps words of the same few letters apart.

A word's ``form`` is its most common near word, if that is ``RATIO`` times as common;
its ``root`` is the end of the chain of forms.

Nulls and empty texts have no words. Repeated documents count each time. An empty
table gives no rows.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import settled

SHORTEST = 7  # letters of the shortest words compared
RATIO = 10
PARTS = 4
DIFFERING = 2  # places of the letter bags in which near words differ at most

LETTERS = r"[A-Za-zÀ-ÿ]"


def long_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` letters, with A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    return words.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _signatures(word: Column, shortest: int) -> Column:
    """Hashes of the letters in each choice of parts, with the word's beginning and with its end."""
    letters = F.array_sort(F.split(word, ""))

    def part(number: int) -> Column:
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == number), "")

    parts = [part(number) for number in range(PARTS)]
    shared = (shortest - 1) // 2  # of two near words' beginning and end, one is at least as long
    ends = [F.left(word, F.lit(shared)), F.right(word, F.lit(shared))]
    return F.array(*[
        F.xxhash64(F.lit(side), end, F.lit(number), *chosen)
        for side, end in enumerate(ends)
        for number, chosen in enumerate(combinations(parts, PARTS - DIFFERING))
    ])


def near_words(vocabulary: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """All pairs of near words, each in both directions: ``word``, ``n``, ``near`` and ``near_n``."""
    signed = vocabulary.select("word", "n", F.explode(_signatures(F.col("word"), shortest)).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    near = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, near).select(F.struct("a.word", "a.n").alias("one"), F.struct("b.word", "b.n").alias("other")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair"))
    return both.select("pair.one.word", "pair.one.n", F.col("pair.other.word").alias("near"), F.col("pair.other.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; every step looks twice as far ahead."""
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settled(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return roots


def variants(words: DataFrame, shortest: int = SHORTEST, least: int = 2, ratio: int = RATIO) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more, with their forms and roots.

    ``words`` has a row for every occurrence of a ``word``. Returns ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = settled(counted.where(F.col("n") >= least))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(vocabulary, shortest).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.col("best.near_n") >= ratio * F.col("n")
    near = settled(near.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n")))
    found = vocabulary.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
