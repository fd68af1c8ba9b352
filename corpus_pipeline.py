"""Cleaning a corpus for training, from raw documents to a mix of its sources.

Each stage reads what the one before it wrote and takes its own decisions on all
of it. The last stage adds ``taken``: how many words of a document the mix reads.

    spark-submit corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from offerlens.session import run_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.without_poor_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.without_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark_texts(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.with_taken_words(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).groupBy("source").sum("taken").show()
