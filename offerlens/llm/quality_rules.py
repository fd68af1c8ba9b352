"""Rule-based quality filter whose cutoffs carry a guarantee on wrongly rejected texts.

Fixed rules reject texts that are too short or mostly repetition. Further rules
compare a ratio of the text, such as symbols per word, with a cutoff. The cutoffs
are not hand-set: for every stratum (language) and rule, labelled texts decide.
A cutoff is allowed only if an exact binomial test shows that it rejects at most
a stated share of the good texts. Cutoffs are tested from the most lenient on,
stopping at the first failure, so one rule needs no correction for its many
cutoffs; the confidence is divided among all rules and strata (Bonferroni). With
too few labelled texts in a stratum no cutoff can pass and its rules stay off.

Nulls: a null text has no words and is rejected; a null language is a stratum of
its own, shared with the empty string. Repeated rows are judged alike. Without
labels only the fixed rules apply.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm import texts
from offerlens.llm.storage import sent_if_small, settled, whole_rows

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5          # words; a window found twice in a text marks its words as repeated

FALSE_REJECTIONS = 0.05    # largest share of a stratum's good texts that the rules may reject together
CONFIDENCE = 0.95
TOP_LEVEL = 200            # ratios are compared in hundredths, up to 2.00

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_capitals", "n_letters")

# Each rule's ratio: part and whole.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclaims_per_word": ("n_exclaims", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}

_CAPITALS = bytes(range(0x41, 0x5B))
_IN_WORD = ~texts.byte_set(texts.SPACES)
_SYMBOL = texts.byte_set(b"#*$%&|<>")
_EXCLAIM = texts.byte_set(b"!")
_CAPITAL = texts.byte_set(_CAPITALS)
_LETTER = texts.byte_set(_CAPITALS + _CAPITALS.lower())
_LINE_END = texts.byte_set(b"\n")
_CONTINUES = texts.byte_set(bytes(range(0x80, 0xC0)))  # bytes that only continue a character


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][equal]] = True
    several = again.copy()
    several[order[:-1][equal]] = True
    return several, again


def _counts(chunk: texts.Chunk) -> list[np.ndarray]:
    data, offsets = chunk.data, chunk.offsets
    hashes = texts.SpanHashes(data)
    in_word = _IN_WORD[data]
    starts, ends, bounds = texts.runs(chunk, in_word)
    n_words = np.diff(bounds)
    row = np.repeat(np.arange(len(n_words)), n_words)
    salt = texts.mix(row.astype(np.uint64) + np.uint64(1))

    repeated = np.zeros(len(starts), dtype=bool)
    windows = len(starts) - REPEAT_WINDOW + 1
    if windows > 0:
        words = hashes.of(starts, ends)
        keys = salt[:windows].copy()
        for step in range(REPEAT_WINDOW):
            keys += texts.mix(words[step : step + windows] + np.uint64(step))
        whole = np.flatnonzero(row[:windows] == row[REPEAT_WINDOW - 1 :])
        several, _ = _repeats(keys[whole])
        repeated = texts.covered(whole[several], REPEAT_WINDOW, len(starts))

    lines, line_ends, line_bounds = texts.runs(chunk, ~_LINE_END[data])
    worded = texts.totals(in_word, np.append(lines, len(data)))[: len(lines)] > 0 if len(lines) else np.zeros(0, dtype=bool)
    line_row = np.repeat(np.arange(len(n_words)), np.diff(line_bounds))
    _, again = _repeats(hashes.of(lines, line_ends) + texts.mix(line_row.astype(np.uint64) + np.uint64(1)))

    count = lambda marks: texts.totals(marks, offsets)
    return [
        n_words,
        count(in_word & ~_CONTINUES[data]),
        count(_SYMBOL[data]),
        texts.totals(worded, line_bounds),
        texts.totals(again & worded, line_bounds),
        texts.totals(repeated, bounds),
        count(_EXCLAIM[data]),
        count(_CAPITAL[data]),
        count(_LETTER[data]),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(column: pa.Array) -> pa.Array:
    """Counts of words, lines, symbols and repetition of each whole text."""
    parts = [_counts(chunk) for chunk in texts.chunks(column)]
    columns = [np.concatenate([part[i] for part in parts]) if parts else np.zeros(0) for i in range(len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(COUNTS))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The table with a struct column ``counts``."""
    return docs.withColumn("counts", text_counts(F.coalesce(F.col(text), F.lit(""))))


def rarely(hits: int, of: int, share: float, doubt: float) -> bool:
    """Exact binomial test: at most ``doubt`` chance to see so few hits if their true share were ``share``."""
    if hits >= of * share:
        return False
    log_term = math.lgamma(of + 1) - math.lgamma(hits + 1) - math.lgamma(of - hits + 1) + hits * math.log(share) + (of - hits) * math.log1p(-share)
    term = total = math.exp(log_term)
    for k in range(hits, 0, -1):  # each probability from the one above it; they fall fast
        term *= k * (1 - share) / ((of - k + 1) * share)
        total += term
        if total > doubt or term < total * 1e-12:
            break
    return total <= doubt


def best_cutoff(levels: np.ndarray, good: np.ndarray, bad: np.ndarray, share: float, doubt: float) -> int | None:
    """The allowed cutoff that rejects most bad texts for each good one; None keeps the rule off.

    ``good`` and ``bad`` count labelled texts by level; a text is rejected above the cutoff.
    """
    by_level = np.zeros((2, TOP_LEVEL + 1), dtype=np.int64)
    np.add.at(by_level[0], levels, good)
    np.add.at(by_level[1], levels, bad)
    best, most = None, 0
    lost = caught = 0
    for cutoff in range(TOP_LEVEL - 1, -1, -1):
        lost, caught = lost + int(by_level[0, cutoff + 1]), caught + int(by_level[1, cutoff + 1])
        if not rarely(lost, int(by_level[0].sum()), share, doubt):
            break
        if caught - 10 * lost > most:
            best, most = cutoff, caught - 10 * lost
    return best


def _level(rule: str) -> Column:
    """The rule's ratio in hundredths."""
    part, whole = RULES[rule]
    hundredths = F.floor(100 * F.col(f"counts.{part}") / F.greatest(F.col(f"counts.{whole}"), F.lit(1)))
    return F.least(hundredths, F.lit(TOP_LEVEL)).cast("int")


def _stratum() -> Column:
    return F.coalesce("lang", F.lit("")).alias("stratum")


def cutoffs(counted: DataFrame, labels: DataFrame, share: float = FALSE_REJECTIONS, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with a cutoff in hundredths for each rule (null: the rule is off)."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), _level(rule).alias("level")) for rule in RULES]))
    histogram = settled(
        counted.select("doc_id", _stratum(), "counts")
        .join(marks, "doc_id")
        .select("stratum", "quality", levels.alias("of"))
        .groupBy("stratum", "of.rule", "of.level")
        .agg(F.sum(F.expr("int(quality = 1)")).alias("good"), F.sum(F.expr("int(quality <> 1)")).alias("bad"))
    )
    tests = max(1, histogram.select("stratum").distinct().count() * len(RULES))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = best_cutoff(group["level"].to_numpy(), group["good"].to_numpy(), group["bad"].to_numpy(), share / len(RULES), (1 - confidence) / tests)
        return pd.DataFrame({"stratum": group["stratum"].iloc[:1], "rule": group["rule"].iloc[:1], "cutoff": pd.array([cutoff], dtype="Int32")})

    chosen = histogram.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")
    return chosen.where("cutoff is not null").groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to a table with ``lang`` and ``counts``."""
    limits = sent_if_small(settled(limits.select("stratum", F.struct(*RULES).alias("limits"))))
    limits = limits.select(F.col("stratum").alias("_stratum"), F.col("limits").alias("_limits"))
    over = [F.coalesce(_level(rule) > F.col(f"_limits.{rule}"), F.lit(False)) for rule in RULES]
    failed = F.expr(f"counts.n_words < {MIN_WORDS} or 100 * counts.n_repeat_words > {MAX_REPEATED_PERCENT} * counts.n_words")
    return (
        counted.withColumn("_stratum", _stratum())
        .join(limits, "_stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~(failed | F.array_contains(F.array(*over), True)))
        .drop("_stratum", "_limits")
    )


def without_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    counted = with_counts(whole_rows(docs, "doc_id", "lang", "text"))
    return judged(counted, cutoffs(counted, labels)).where("kept").select("row.*")
