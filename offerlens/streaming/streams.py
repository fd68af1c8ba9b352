"""Structured Streaming jobs over the event log and the raw drop files.

The log is read as a file stream. An event may arrive at any time, in any file,
and again later. Each batch therefore stores its new events by the day they were
logged, and drops those that earlier batches stored for the same days: repeated
deliveries carry the same ``logged_at``. No event is lost for arriving late, and no
state grows in memory. The lifecycle job stores events by bucket of accounts instead,
because it looks up all events of the accounts that a batch has.

Running results are partial sums, one folder for each batch, and added up on read.
Every job keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off; a batch replayed after a failure overwrites its own folders instead of
adding to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens import session as sess
from offerlens import settings
from offerlens.operators import ingest, lifecycle
from offerlens.operators.prepare import flatten_events, prepare_events, prepare_offers
from offerlens.sources import schemas, tables

ACCOUNT_BUCKETS = 64  # parts that the lifecycle job's events are stored in

_UNDATED = -1         # day of events without ``logged_at``
_STORED_EVENTS = T.StructType([*schemas.PREPARED_EVENTS.fields, T.StructField("batch", T.LongType()), T.StructField("part", T.IntegerType())])


def table_stream(
    spark: SparkSession, folder: str, table: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one table: ``<table>.parquet`` as a file or folder, or numbered files ``<table>-*``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}[.-]*")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_STORED_EVENTS).parquet(store)


def _logged_day() -> F.Column:
    return F.coalesce(F.unix_date(F.to_date("logged_at")), F.lit(_UNDATED))


def store_new_events(batch: DataFrame, batch_id: int, store: str, where: F.Column | None = None, part: F.Column | None = None) -> DataFrame:
    """Stores the events of a batch that no earlier one had, and returns them.

    Copies of an event are identical, so ``where`` may drop unwanted events first, and
    only stored events of the same ``part`` (by default the day of logging) are compared.
    """
    spark = batch.sparkSession
    events = flatten_events(batch)
    if where is not None:
        events = events.where(where)
    events = events.dropDuplicates(["transaction_id"]).withColumn("part", _logged_day() if part is None else part)
    if batch_id:
        parts = [row[0] for row in events.select("part").distinct().collect()]  # days or buckets: few, whatever the data
        earlier = _stored(spark, store).where((F.col("batch") < batch_id) & F.col("part").isin(parts))
        events = events.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
    # Each part's events come together in few files; Spark splits the large parts.
    events.hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(f"{store}/batch={batch_id}")
    return _stored(spark, store).where(F.col("batch") == batch_id)


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def _run_on_new_events(
    spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None, where: F.Column | None, partial: Callable[[DataFrame], DataFrame] | None
) -> None:
    """Stores new events under ``out/events`` and what ``partial`` makes of each batch under ``out/partial``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, batch_id, f"{out}/events", where)
        if partial:
            partial(new).write.mode("overwrite").parquet(f"{out}/partial/batch={batch_id}")

    _run(table_stream(spark, folder, "offer_events", schemas.OFFER_EVENTS, max_files), process, checkpoint)


# Event de-duplication -------------------------------------------------------


def run_event_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Add each distinct event once to the clean event table under ``out``."""
    _run_on_new_events(spark, folder, out, checkpoint, max_files, None, None)


def clean_events(spark: SparkSession, out: str) -> DataFrame:
    return _stored(spark, f"{out}/events").select(*schemas.PREPARED_EVENTS.names)


# Running aggregates -----------------------------------------------------------


def run_offer_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Counts of receipts, views and completions per offer id, for ``offer_counts`` to add up."""
    kinds = [settings.RECEIVED, settings.VIEWED, settings.COMPLETED]
    wanted = F.col("event").isin(*kinds) & F.col("offer_id").isNotNull()
    count = lambda events: events.groupBy("offer_id", "event").agg(F.count(F.lit(1)).alias("events"))
    _run_on_new_events(spark, folder, out, checkpoint, max_files, wanted, count)


def offer_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/partial").groupBy("offer_id", "event").agg(F.sum("events").alias("events"))


def run_daily_spend(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Purchases and spend per day and account, late rows counted on their event day, for ``daily_spend`` to add up."""

    def spend(events: DataFrame) -> DataFrame:
        amount = F.col("transaction_amount").cast("decimal(18,2)")
        return events.groupBy(F.floor("time_since_test_start").alias("day"), "account_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum(amount).alias("spend"))

    _run_on_new_events(spark, folder, out, checkpoint, max_files, F.col("event") == settings.PURCHASE, spend)


def daily_spend(spark: SparkSession, out: str) -> DataFrame:
    """Purchases, spend and distinct accounts per day."""
    per_account = spark.read.parquet(f"{out}/partial").groupBy("day", "account_id").agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"))
    return per_account.groupBy("day").agg(
        F.sum("purchases").alias("purchases"), F.sum("spend").cast("double").alias("spend"), F.count("account_id").alias("accounts")
    )


def run_account_activity(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Event counts and first and last event times per account, for ``account_activity`` to add up."""

    def activity(events: DataFrame) -> DataFrame:
        time = "time_since_test_start"
        return events.groupBy("account_id").agg(F.count(F.lit(1)).alias("events"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))

    _run_on_new_events(spark, folder, out, checkpoint, max_files, None, activity)


def account_activity(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/partial").groupBy("account_id").agg(
        F.sum("events").alias("events"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


# Lifecycle maintenance --------------------------------------------------------


def run_offer_lifecycle(
    spark: SparkSession, folder: str, catalog: DataFrame, out: str, checkpoint: str, max_files: int | None = None, account_buckets: int = ACCOUNT_BUCKETS
) -> None:
    """Keep the lifecycle table current as events arrive.

    A batch rebuilds the accounts that it has new events for, from all their events,
    and stores them under its id; of each account the newest version counts. It reads
    only the buckets of these accounts, so the more buckets, the less a small batch
    reads. Their number stays fixed for the life of the folder ``out``.
    """
    offers = prepare_offers(catalog)
    kinds = F.col("event").isin(settings.RECEIVED, settings.VIEWED, settings.COMPLETED)
    wanted = kinds & F.col("account_id").isNotNull() & F.col("offer_id").isNotNull()
    bucket = F.pmod(F.hash("account_id"), F.lit(account_buckets))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, batch_id, f"{out}/events", wanted, bucket)
        touched = [row[0] for row in new.select("part").distinct().collect()]  # at most account_buckets
        stored = _stored(spark, f"{out}/events").where((F.col("batch") <= batch_id) & F.col("part").isin(touched))
        history = stored.join(new.select("account_id"), "account_id", "left_semi")
        rebuilt = lifecycle.build_offer_lifecycle(history.select(*schemas.PREPARED_EVENTS.names), offers)
        rebuilt.select(*lifecycle.LIFECYCLE_COLUMNS).write.mode("overwrite").parquet(f"{out}/lifecycle/version={batch_id}")

    _run(table_stream(spark, folder, "offer_events", schemas.OFFER_EVENTS, max_files), process, checkpoint)


def current_lifecycle(spark: SparkSession, out: str) -> DataFrame:
    versions = tables.read_table(spark, f"{out}/lifecycle")
    newest = versions.groupBy("account_id").agg(F.max("version").alias("version"))
    return versions.join(newest, ["account_id", "version"]).select(*lifecycle.LIFECYCLE_COLUMNS)


# Drop-file ingestion ------------------------------------------------------------


def run_drop_ingest(
    spark: SparkSession, folder: str, log_events: DataFrame, out: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Merge drop lines into the log as they arrive; quarantine invalid lines once each.

    Each batch keeps valid lines whose event id is neither in the log nor in an
    earlier batch, and invalid lines not quarantined by an earlier batch. The log is
    read where it lies, and only the ids that the batch has too are compared.
    """
    merged_path = f"{out}/drops"
    quarantine_path = f"{out}/quarantine"

    def earlier(path: str, batch_id: int) -> DataFrame | None:
        found = tables.read_table_if_present(spark, path)
        return None if found is None else found.where(F.col("batch") < batch_id).drop("batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = ingest.validate_lines(batch).persist()
        valid = ingest.parse_valid_lines(validated)
        known = log_events.select("transaction_id")
        previous = earlier(merged_path, batch_id)
        if previous is not None:
            known = known.unionByName(previous.select("transaction_id"))
        known = known.join(valid.select(F.col("event_id").alias("transaction_id")), "transaction_id", "left_semi")
        added = ingest.new_drop_events(valid, known)
        added.write.mode("overwrite").parquet(f"{merged_path}/batch={batch_id}")
        bad = ingest.quarantine(validated)
        seen_bad = earlier(quarantine_path, batch_id)
        if seen_bad is not None:
            bad = bad.join(seen_bad.select("drop_file", "line_no"), ["drop_file", "line_no"], "left_anti")
        bad.dropDuplicates(["drop_file", "line_no"]).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        validated.unpersist()

    _run(table_stream(spark, folder, "event_drops", schemas.EVENT_DROPS, max_files), process, checkpoint)


def merged_log(spark: SparkSession, log_events: DataFrame, out: str) -> DataFrame:
    """The log with the events that the drops added."""
    log = log_events.withColumn("source", F.lit("log")).select(*ingest.MERGED_COLUMNS)
    drops = tables.read_table_if_present(spark, f"{out}/drops")
    return log if drops is None else log.unionByName(drops.drop("batch"))


# Jobs over an input folder ------------------------------------------------------


def stream_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the log into a clean event table, each event exactly once; return the table."""
    run = sess.run_path(spark, "event-dedup")
    run_event_dedup(spark, source_dir, f"{run}/state", f"{run}/checkpoint")
    return clean_events(spark, f"{run}/state")


def stream_offer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running receipts, views and completions per offer id over the event stream."""
    run = sess.run_path(spark, "offer-counts")
    run_offer_counts(spark, source_dir, f"{run}/state", f"{run}/checkpoint")
    return offer_counts(spark, f"{run}/state")


def stream_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases, spend and accounts per day, kept current over the event stream."""
    run = sess.run_path(spark, "daily-spend")
    run_daily_spend(spark, source_dir, f"{run}/state", f"{run}/checkpoint")
    return daily_spend(spark, f"{run}/state")


def stream_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account event count and first and last time over the event stream."""
    run = sess.run_path(spark, "account-activity")
    run_account_activity(spark, source_dir, f"{run}/state", f"{run}/checkpoint")
    return account_activity(spark, f"{run}/state")


def stream_offer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lifecycle table maintained over the event stream."""
    run = sess.run_path(spark, "offer-lifecycle")
    run_offer_lifecycle(spark, source_dir, tables.read_offer_catalog(spark, source_dir), f"{run}/state", f"{run}/checkpoint")
    return current_lifecycle(spark, f"{run}/state")


def stream_drop_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines merged into the log as they stream in, exactly once."""
    run = sess.run_path(spark, "drop-ingest")
    log_events = prepare_events(tables.read_offer_events(spark, source_dir))
    run_drop_ingest(spark, source_dir, log_events, f"{run}/state", f"{run}/checkpoint")
    return merged_log(spark, log_events, f"{run}/state")
