"""Judging web pages by their address alone.

Hand-written rules come first: the longest one that fits decides. All other
addresses are scored by the words in them. Host names run words together
("bestcasinobonus"), so each piece is split into its likeliest words (Viterbi
search over a unigram model); a multinomial naive Bayes model then weighs the
words of host and path.

Both models learn from all words of all addresses at hand. The splitter counts words
where punctuation already separates them; a name that several hosts share is still
split if its parts are the more common words. Then every address is split, and one
with a word from ``UNWANTED`` counts as an example of an unwanted one. A word seen in
only one address tells nothing about others. Each model holds the ``VOCABULARY`` most
frequent of the others and weighs all rarer words as one, so its size has a bound.

Nulls and addresses without "://" have an empty host and path and are allowed.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.storage import settled

# Words of unwanted sites: adult content, gambling, pharmacy spam, piracy, loan offers, advert servers.
UNWANTED = frozenset(
    "ads adserver adult bet bets betting bingo casino casinos cialis crack cracked escort escorts gambling hentai jackpot keygen lottery nude nudes "
    "payday pharmacy pill pills poker porn porno roulette sex sexy slots spam torrents tracker viagra warez xxx".split()
)

# Words that other host names and paths are often made of, known before any address is seen.
ORDINARY = frozenset(
    "about academy all and app art article articles auto bank best big blog bonus book books business buy car center cheap city club com company cook data day "
    "daily design dev digital doctor eco education en energy es essex example family farm fashion film finance fit food for forum free fun game games garden "
    "global go good green group guide health help history home hotel house html info institute job jobs kids kitchen lab law learn life line list live local love "
    "mail map market media money music my nature net new news night now of office old one online open org page paper park photo photos play post press "
    "project radio real recipe recipes report research review road sale school science search service shop site social soft space sport sports star store "
    "story street studio style sussex team tech the time times today top town trade travel tv university video water weather web wiki win wine work world you your".split()
)

VOCABULARY = 200_000  # words that a model holds, beside those listed above

_KNOWN = UNWANTED | ORDINARY
_OTHER = "<other>"
_PART = range(3, 25)  # letters of a learned word that names are split into
_START = 5  # examples that a word needs for half of its weight
_MARGIN = 1.0  # log odds that block an address
_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host, and path without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(_CAPITALS), re.match(r"[^?#]*", rest[len(host) :])[0]


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule, written as host and start of path, that fits the host or one above it."""
    fitting = []
    for rule in rules:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith(f".{rule_host}")) and path.startswith(slash + rest):
            fitting.append(rule)
    return max(fitting, key=len, default=None)


class Splitter:
    """Splits names into words, from how often each word was seen by itself."""

    def __init__(self, counts: dict[str, int]):
        self._count = counts
        seen = max(1, sum(counts.values()))
        # Half of the probability is spread evenly over the listed words, so that a rare one can still be split off.
        parts = _KNOWN | {word for word in counts if len(word) in _PART}
        self._word = {word: math.log(0.5 * (word in _KNOWN) / len(_KNOWN) + 0.5 * counts.get(word, 0) / seen) for word in parts if word in _KNOWN or counts[word]}
        self._unknown_start, self._unknown_letter = -math.log(max(10, seen / 1000)), -math.log(6)

    @lru_cache(1 << 14)
    def split(self, letters: str) -> tuple[str, ...]:
        """The likeliest words of a run of letters; what fits no word stays whole."""
        if letters in _KNOWN:
            return (letters,)
        parts = self._parts(letters)
        if len(parts) == 1:
            return parts
        if letters in self._count and not _KNOWN.issuperset(parts):
            typical = sum(math.log(self._count.get(part, 0) + 0.5) for part in parts) / len(parts)
            if not all(part in self._word for part in parts) or typical <= math.log(self._count[letters]):
                return (letters,)
        return tuple(word for part in parts for word in (self.split(part) if part in self._word else (part,)))

    def _parts(self, letters: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        unknown = (-math.inf, 0)  # best way to be inside an unknown stretch, and where that began
        for end in range(1, len(letters) + 1):
            begun = best[end - 1][0] + self._unknown_start
            unknown = max(unknown, (begun, end - 1), key=lambda x: x[0])
            unknown = (unknown[0] + self._unknown_letter, unknown[1])
            starts = range(max(end == len(letters), end - _PART[-1]), end)  # never the whole
            ways = [(best[start][0] + self._word[letters[start:end]], start) for start in starts if letters[start:end] in self._word]
            best.append(max([unknown, *ways]))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> list[str]:
        """Words of an address without the host's last label, which tells the registry, unless it is a listed word."""
        names, _, last = host.lower().rpartition(".")
        pieces = _LETTERS.findall(f"{names} {last if not names or last in UNWANTED else ''} {path.lower()}")
        return [word for piece in pieces for word in self.split(piece)]


class UrlModel:
    """Classifier from counts of (word, whether its address is unwanted)."""

    def __init__(self, splitter: Splitter, counts: dict[tuple[str, bool], int]):
        self._splitter = splitter
        wanted, unwanted = (1 + sum(count for (_, of), count in counts.items() if of == kind) for kind in (False, True))
        share, usual = unwanted / (wanted + unwanted), math.log(unwanted / wanted)
        self._weight = {}
        for word in {*_KNOWN, _OTHER, *(word for word, _ in counts)}:
            # Every listed word starts with a few examples of its own kind.
            good, bad = (counts.get((word, kind), 0) + _START * (word in (UNWANTED if kind else ORDINARY)) for kind in (False, True))
            weight = math.log((bad + _START * share) / (good + _START * (1 - share))) - usual
            # Unwanted sites use ordinary words too, so these clear an address only a little.
            self._weight[word] = max(-1.0, weight * (good + bad) / (good + bad + _START))

    def score(self, host: str, path: str) -> float:
        """Log odds that an address is unwanted, if either kind were as frequent."""
        return sum(self._weight.get(word, self._weight[_OTHER]) for word in self._splitter.words(host, path))


def _seen_alone(urls: DataFrame) -> DataFrame:
    """Words between punctuation, with the other hosts and the other addresses' paths that have them."""
    host, path = (F.lower(F.regexp_extract("url", pattern, 1)) for pattern in ("://([^/?#]*)", "://[^/?#]*([^?#]*)"))
    words = lambda text: F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1)))).alias("word")
    in_hosts = urls.select(host.alias("host")).distinct().select(words(F.col("host")))
    counted = [table.groupBy("word").agg((F.count("*") - 1).alias("others")) for table in (in_hosts, urls.select(words(path)))]
    return counted[0].unionAll(counted[1]).where("others > 0").groupBy("word").agg(F.sum("others").alias("others"))


def learn(urls: DataFrame, vocabulary: int = VOCABULARY) -> UrlModel:
    """Counts the words of all addresses of the column ``url``; repeated addresses count each time."""
    urls = urls.where("url is not null").select("url")
    common = _seen_alone(urls).orderBy(F.desc("others"), "word").limit(vocabulary)
    splitter = Splitter({row["word"]: row["others"] for row in common.collect()})

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def split(column: pa.Array) -> pa.Array:
        return pa.array([sorted(set(splitter.words(*split_url(url)))) for url in column.to_pylist()], pa.list_(pa.string()))

    marked = urls.select(split("url").alias("words")).withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, sorted(UNWANTED)))))
    counts = marked.select("unwanted", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good"))
    counts = settled(counts)
    total = F.col("good") + F.col("bad")
    held = counts.where(total > 1).orderBy(total.desc(), "word").limit(vocabulary).collect()
    seen = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    found = {(row["word"], kind): row["bad" if kind else "good"] for row in held for kind in (False, True)}
    rest = {(_OTHER, kind): (seen["bad" if kind else "good"] or 0) - sum(row["bad" if kind else "good"] for row in held) for kind in (False, True)}
    return UrlModel(splitter, found | rest)


_VERDICT = T.StructType([T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict")])


def verdicts(column: Column, model: UrlModel, rules: dict[str, str]) -> Column:
    """Struct of ``host``, ``path``, ``rule`` (null: none fits) and ``verdict``: allow or block.

    ``rules`` maps a host with the start of a path, such as ``example.org/shop/``, to a verdict.
    """
    def judge(url: str | None) -> dict[str, str | None]:
        host, path = split_url(url)
        rule = fitting_rule(host, path, rules)
        verdict = rules[rule] if rule else "block" if host and model.score(host, path) > _MARGIN else "allow"
        return {"host": host, "path": path, "rule": rule, "verdict": verdict}

    @F.arrow_udf(_VERDICT)
    def judged(urls: pa.Array) -> pa.Array:
        return pa.array([judge(url) for url in urls.to_pylist()], pa.struct([(name, pa.string()) for name in _VERDICT.names]))

    return judged(column)
