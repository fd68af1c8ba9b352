"""The operators applied to the tables of a corpus folder, with one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import byte_network, chat, decontamination, html_text, line_dedup, mixing, quality_rules, repeated_passages, simhash, toxicity, url_filter


# Sites and sections that are judged by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprint and the smallest id among their near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and benchmark items found in them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_matches(documents, _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("found.matches.items")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the number of lines that other documents repeat, and a digest of what stays."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.with_kept_lines(documents, line_dedup.keep_bitmaps(documents))
    n_lines = F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long")
    return kept.select("row.doc_id", n_lines.alias("n_lines"), "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that the mix takes of them and their source's target."""
    return mixing.mixed(_table(spark, folder, "documents")).drop("version")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their counts and whether the quality rules keep them."""
    documents = _table(spark, folder, "documents")
    counted = quality_rules.with_counts(documents).select("doc_id", "lang", "counts")
    judged = quality_rules.judged(counted, quality_rules.cutoffs(counted, _table(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{name}" for name in counts], "base_failed", "kept")


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Dialogues as training texts, one for each speaker's view."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the parts of their address and whether it is allowed."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    verdict = url_filter.verdicts(F.col("url"), url_filter.learn(pages), URL_RULES)
    return pages.select("page_id", verdict.alias("judged")).select("page_id", "judged.*")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the text of their article."""
    pages = _table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.article(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the probability that they are good; a fifth of all ids is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = byte_network.learn(documents.select("doc_id", "text"), labels.where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), byte_network.score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", F.expr("int(score >= 0.3)"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the bytes that occur elsewhere too, and a digest of what stays."""
    return repeated_passages.without_repeats(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the probability that they are toxic and the sentences at fault; a third of all ids is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn(documents.select("doc_id", "text"), labels.where(~held_out))
    judged = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.score(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score", F.expr("int(judged.score >= 0.7)").alias("predicted"), "judged.offending")
