"""Mixing the sources of a corpus to target weights, measured in words.

Every source gets a target: its weight's part of the mix, at most a stated number
of times its own size; what a source can't take goes to the others by weight.
Within a source the documents are in random order by a hash. A target above the
source's size takes all of it for each full epoch, and of the last epoch the
documents up to the point where the target is reached, the last one in part.

The running word count behind that point is computed in two steps, so that a
source of any size spreads over many tasks: the hash cuts a source into ranges
of a few thousand documents, the ranges' totals are summed up in order, and each
range is summed up by itself. Everything is DataFrame functions, and the order
depends only on the documents, so that reruns agree.

Nulls: a null text has no words; a null source is a source of its own, ordered
last. Repeated rows are taken one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import sent_if_small, settled, whole_rows

WEIGHTS = (5, 2, 1)      # of the sources in order, repeating
MIX_PERCENT = 150        # words in the mix, of all words
MAX_EPOCHS = 2
RANGE_ROWS = 4096        # documents that are summed up together, about

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = MIX_PERCENT, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Sources reach their limit in the order of limit by weight, and the first that
    doesn't sets the words for each unit of weight.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = Window.partitionBy()
    return (
        sizes.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.expr(f"int((place - 1) % {len(weights)} + 1)")))
        .withColumn("limit", max_epochs * F.col("source_size"))
        .withColumn("taken", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("shares", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("rest", F.lit(percent) * F.sum("source_size").over(everything) / 100 - F.coalesce("taken", F.lit(0)))
        .withColumn("unit", F.col("rest") / F.col("shares"))
        .withColumn("unit", F.min(F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "place", "unit"))).over(everything)["unit"])
        .withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(F.col("unit") * F.col("weight"), F.col("limit").cast("double"))))
        .select("source", "source_size", "target")
    )


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = MIX_PERCENT, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per document: ``doc_id``, ``version`` (hash of the text), ``size``, ``source_size``, ``target``, ``taken``."""
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = settled(docs.select("doc_id", "source", version.alias("version"), size.alias("size")).withColumn("key", F.xxhash64("doc_id", "version")))

    sources = settled(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RANGE_ROWS).alias("ranges")))
    targets = source_targets(sources.select("source", "source_size"), weights, percent, max_epochs)
    sources = sources.select("source", "ranges").join(targets.withColumnRenamed("source", "_source"), F.expr("source <=> _source")).drop("_source")
    sources = sent_if_small(settled(sources.withColumn("source_key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())).drop("source")))

    source_key = F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())
    place = F.expr("cast((key / pow(2D, 64) + 0.5D) * ranges as long)")  # the key's range, in the order of keys
    ranged = sized.withColumn("source_key", source_key).join(sources, "source_key").withColumn("range", F.least(place, F.col("ranges") - 1)).drop("source", "ranges")

    totals = ranged.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = settled(totals.select("source_key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "version").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    return (
        ranged.withColumn("until", F.sum("size").over(within))
        .join(sent_if_small(before), ["source_key", "range"])
        .withColumn("epochs", epochs)
        .withColumn("rest", words - F.col("epochs") * F.col("source_size") - (F.col("before") + F.col("until") - F.col("size")))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("rest", "size")))
        .select("doc_id", "version", "size", "source_size", "target", "taken")
    )


def with_taken_words(docs: DataFrame) -> DataFrame:
    """The documents in the mix with ``taken``: how many words to read of each, starting over at its end.

    Fully equal texts with one ``doc_id`` all get the most that one of them has.
    """
    taken = mixed(docs).where("taken > 0").groupBy("doc_id", "version").agg(F.max("taken").alias("taken"))
    taken = taken.select(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "taken")
    rows = whole_rows(docs.drop("taken"), "doc_id", "text").withColumn("version", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text")
    return rows.join(taken, F.expr("doc_id <=> of_id and version = of_version")).select("row.*", "taken")
