"""A bounded random sample of labelled texts, for models that are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import settled


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, texts_at_most: int, bytes_at_most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of labelled texts, the same ones in every run.

    ``label`` aggregates the labels of an id, so it decides what an id with two labels
    counts as. Texts are taken in a random order while they fit into ``bytes_at_most``.
    Nulls are empty texts; of several texts with one id the one with the smallest hash counts.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(label.alias("label")).where("label is not null")
    sample = settled(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_at_most))
    text = F.coalesce("text", F.lit(""))
    labelled = docs.select("doc_id", text.alias("text")).join(F.broadcast(sample), "doc_id")  # its size is a parameter
    sizes = labelled.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size")).collect()
    room, chosen = bytes_at_most, []
    for row in sorted(sizes, key=lambda row: (row["doc_id"] * 0x9E3779B97F4A7C15 % 2**64, row["doc_id"])):
        if row["size"] <= room:
            room -= row["size"]
            chosen.append((row["doc_id"],))
    kept = docs.sparkSession.createDataFrame(chosen, "doc_id long")
    one = F.min_by("text", F.struct(F.xxhash64("text"), "text"))
    return labelled.join(F.broadcast(kept), "doc_id").groupBy("doc_id", "label").agg(one.alias("text"))
