"""Jobs of the core pipeline: clean inputs, lifecycle table, cohorts, training table.

Each job takes a session and the folder holding the input tables and returns a
lazy DataFrame. The lifecycle and training tables are stored under the
session's shared storage folder; downstream jobs read the stored tables back
instead of recomputing them, as a data team would from one nightly build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens import session as sess
from offerlens import settings
from offerlens.operators import cohorts, ingest, intervals, lifecycle, prepare
from offerlens.sources import tables

LIFECYCLE_TABLE = "lifecycle"
TRAINING_TABLE = "training"
REFRESHED_TABLE = "training-refreshed"


# Clean inputs ---------------------------------------------------------------


def prepare_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per catalogued offer with 0/1 channel flags; fails on conflicting ids."""
    return prepare.prepare_offers(tables.read_offer_catalog(spark, source_dir))


def prepare_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account; unknown age as null; account age in days on 2019-01-01."""
    return prepare.prepare_profiles(tables.read_account_profiles(spark, source_dir))


def prepare_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened event log, one row per distinct event id."""
    return prepare.prepare_events(tables.read_offer_events(spark, source_dir))


def events_where(spark: SparkSession, source_dir: str, condition: F.Column) -> DataFrame:
    """Distinct events that satisfy ``condition``, filtered before the de-duplication shuffle."""
    return prepare.prepare_events(tables.read_offer_events(spark, source_dir), where=condition)


def deliveries_where(spark: SparkSession, source_dir: str, condition: F.Column) -> DataFrame:
    """Events as delivered, for operators that drop repeated deliveries where they deal out the events anyway."""
    return prepare.flatten_events(tables.read_offer_events(spark, source_dir)).where(condition)


def offer_events() -> F.Column:
    """Receipts, views and completions with an account and an offer."""
    kinds = F.col("event").isin(settings.RECEIVED, settings.VIEWED, settings.COMPLETED)
    return kinds & F.col("account_id").isNotNull() & F.col("offer_id").isNotNull()


def purchases() -> F.Column:
    return F.col("event") == settings.PURCHASE


def early_events() -> F.Column:
    """Events of known accounts before the control cut-off."""
    return F.col("account_id").isNotNull() & (F.col("time_since_test_start") < settings.CONTROL_CUTOFF)


# Lifecycle ------------------------------------------------------------------


def build_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.build_offer_lifecycle(
        deliveries_where(spark, source_dir, offer_events()), prepare_offers(spark, source_dir)
    )


def store_lifecycle(spark: SparkSession, source_dir: str) -> str:
    """Build the lifecycle table and store it, replacing any earlier version."""
    path = sess.table_path(spark, source_dir, LIFECYCLE_TABLE)
    tables.write_table(build_lifecycle(spark, source_dir), path)
    return path


def offer_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the lifecycle table, then return it as read back from storage."""
    return tables.read_table(spark, store_lifecycle(spark, source_dir))


def stored_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored lifecycle table; built and stored first when none exists yet."""
    found = tables.read_table_if_present(spark, sess.table_path(spark, source_dir, LIFECYCLE_TABLE))
    return found if found is not None else offer_lifecycle(spark, source_dir)


# Cohorts --------------------------------------------------------------------


def next_view_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lifecycle receipt, days from its capped end to the next receipt's view."""
    return cohorts.next_view_gap(stored_lifecycle(spark, source_dir)).select(
        "account_id", "transaction_id", "offer_ended_at", "next_viewed_at", "days_between"
    )


def treated_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewed, non-overlapping receipts followed by four quiet days."""
    return cohorts.treated_cohort(stored_lifecycle(spark, source_dir)).select(*cohorts.COHORT_COLUMNS)


def control_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Early events of accounts with no offer activity in the first five days."""
    return cohorts.control_cohort(deliveries_where(spark, source_dir, early_events())).select(*cohorts.COHORT_COLUMNS)


def _cohort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_rows(
        cohorts.treated_cohort(stored_lifecycle(spark, source_dir)),
        cohorts.control_cohort(deliveries_where(spark, source_dir, early_events())),
    )


def forward_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and spend in the four days after each cohort row's anchor (0 if none)."""
    return cohorts.forward_spend(_cohort_rows(spark, source_dir), deliveries_where(spark, source_dir, purchases()))


def build_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.assemble_training_table(
        _cohort_rows(spark, source_dir),
        deliveries_where(spark, source_dir, purchases()),
        prepare_profiles(spark, source_dir),
        prepare_offers(spark, source_dir),
    )


def store_training_table(spark: SparkSession, source_dir: str) -> str:
    path = sess.table_path(spark, source_dir, TRAINING_TABLE)
    tables.write_table(build_training_table(spark, source_dir), path)
    return path


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the training table from the stored lifecycle, store it and read it back."""
    return tables.read_table(spark, store_training_table(spark, source_dir))


def stored_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    found = tables.read_table_if_present(spark, sess.table_path(spark, source_dir, TRAINING_TABLE))
    return found if found is not None else training_table(spark, source_dir)


def training_rows(events: DataFrame, profiles: DataFrame, offers: DataFrame) -> DataFrame:
    """The training table of an event log, as delivered or clean; each account's rows depend on its own events only."""
    treated = cohorts.treated_cohort(lifecycle.build_offer_lifecycle(events.where(offer_events()), offers))
    rows = cohorts.cohort_rows(treated, cohorts.control_cohort(events.where(early_events())))
    return cohorts.assemble_training_table(rows, events.where(purchases()), profiles, offers)


def refresh_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the training table up to date with late event drops; returns the rows that changed.

    Only accounts with new events are rebuilt, from their part of the log. The refreshed
    table is stored, replacing the last refresh. Invalid drop lines go to the quarantine.
    """
    lines = sess.stored(ingest.validate_lines(tables.read_event_drops(spark, source_dir)))
    tables.write_table(ingest.quarantine(lines), sess.table_path(spark, source_dir, QUARANTINE_TABLE))
    log = tables.read_offer_events(spark, source_dir)
    new = ingest.new_drop_events(ingest.parse_valid_lines(lines), log.select(F.col("event_id").alias("transaction_id")))
    new = sess.stored(new.drop("source"))
    touched = sess.stored(new.where("account_id is not null").select("account_id").distinct())

    # Read for the lifecycle, for both sides of the control cohort and for the spend; each drops repeated deliveries.
    earlier = sess.stored(prepare.flatten_events(log.join(touched, "account_id", "left_semi")))
    after = sess.stored(training_rows(earlier.unionByName(new), prepare_profiles(spark, source_dir), prepare_offers(spark, source_dir)))
    before = stored_training_table(spark, source_dir)
    untouched = before.join(touched, "account_id", "left_anti").select(*before.columns)
    tables.write_table(untouched.unionByName(after), sess.table_path(spark, source_dir, REFRESHED_TABLE))
    return cohorts.training_changes(before.join(touched, "account_id", "left_semi"), after)


def account_offer_history(spark: SparkSession, source_dir: str, account_id: str | None = None, buckets: int = 64) -> DataFrame:
    """Each account's receipts in order, with their claims and overlaps; or those of one account.

    The history is stored in folders of accounts (``buckets`` of them), so a lookup
    opens the files of one folder only.
    """
    path = sess.table_path(spark, source_dir, f"history-{buckets}")
    bucket = lambda account: F.pmod(F.xxhash64(account), F.lit(buckets)).cast("int")
    if not tables.is_present(spark, path):
        order = Window.partitionBy("account_id").orderBy("received_at", "transaction_id")
        numbered = stored_lifecycle(spark, source_dir).withColumn("position", F.row_number().over(order).cast("long"))
        kinds = prepare_offers(spark, source_dir).select("offer_id", "offer_type")
        rows = numbered.join(kinds, "offer_id").withColumn("bucket", bucket("account_id"))
        # By range, not by hash: an account with very many receipts is written by several tasks.
        ranged = rows.repartitionByRange("bucket", "account_id", "position").sortWithinPartitions("bucket", "account_id", "position")
        ranged.write.mode("overwrite").partitionBy("bucket").parquet(path)
    history = tables.read_table(spark, path)
    if account_id is not None:
        wanted = F.lit(account_id)
        history = history.where((F.col("bucket") == bucket(wanted)) & (F.col("account_id") == wanted))
    columns = lifecycle.LIFECYCLE_COLUMNS
    return history.select("account_id", "position", *columns[1:3], "offer_type", *columns[3:])


def load_exports(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Turn JSON exports into the input tables of all other jobs; returns the clean events.

    ``exports`` holds ``offers.json``, ``profiles.json`` and ``events.json`` with one object
    per line. The tables are written to ``target``, which can then be given to any job as its
    input folder. Events without an id get one made of their content, so it doesn't
    depend on the order of the lines or on how they are split over files. Ids that were made
    are all different, so only an export that has ids is searched for repeated deliveries.
    """
    loaded = {
        "offer_catalog": tables.read_offers_json(spark, f"{exports}/offers.json"),
        "account_profiles": tables.read_profiles_json(spark, f"{exports}/profiles.json"),
        "offer_events": tables.read_events_json(spark, f"{exports}/events.json"),
    }
    for name, rows in loaded.items():
        tables.write_table(rows, tables.table_file(target, name))
    if tables.has_event_ids(spark, f"{exports}/events.json"):
        return prepare_events(spark, target).drop("logged_at")
    return prepare.flatten_events(tables.read_offer_events(spark, target)).drop("logged_at")


def lifecycle_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lifecycle and training tables, read both back and report row counts."""
    rows = []
    for name, build in (("lifecycle", build_lifecycle), ("training", build_training_table)):
        path = sess.table_path(spark, source_dir, LIFECYCLE_TABLE if name == "lifecycle" else TRAINING_TABLE)
        written = build(spark, source_dir).persist()
        try:
            n_written = written.count()
            tables.write_table(written, path)
        finally:
            written.unpersist()
        n_read = tables.read_table(spark, path).count()
        rows.append((name, n_written, n_read))
    return spark.createDataFrame(rows, "table string, rows_written bigint, rows_read bigint")


# Interval reports -----------------------------------------------------------


def expiry_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event log plus one synthetic 'offer end' event per receipt."""
    return intervals.expiry_events(prepare_events(spark, source_dir), prepare_offers(spark, source_dir))


def _offer_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and expiries, and each day on which an account had any event.

    Only receipts are counted, so only they must be free of repeated deliveries. The
    days are added up by account and day later, so they may repeat here.
    """
    received = events_where(spark, source_dir, F.col("event") == settings.RECEIVED)
    counted = intervals.expiry_events(received, prepare_offers(spark, source_dir)).select("account_id", "event", "time_since_test_start")
    day = F.floor("time_since_test_start").cast("double").alias("time_since_test_start")
    days = tables.read_offer_events(spark, source_dir).select("account_id", day)
    return counted.unionByName(days, allowMissingColumns=True)


def daily_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and day: receipts, expiries and running live offers, idle days filled."""
    profile_ids = tables.read_account_profiles(spark, source_dir).select(F.col("id").alias("account_id")).distinct()
    return intervals.daily_spine(_offer_days(spark, source_dir), profile_ids)


def peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many accounts reached each peak number of simultaneously live offers."""
    profile_ids = tables.read_account_profiles(spark, source_dir).select(F.col("id").alias("account_id"))
    peaks = intervals.peak_live_offers(_offer_days(spark, source_dir), profile_ids)
    return peaks.groupBy("max_n_offers").agg(F.count(F.lit(1)).alias("accounts"))


def overlap_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordered pair of one account's lifecycle receipts whose active periods overlap."""
    lc = stored_lifecycle(spark, source_dir)
    periods = lc.select(
        "account_id", "transaction_id", F.col("received_at").alias("start"), lifecycle.active_period_end().alias("end")
    )
    return intervals.overlap_pairs(periods)


# Drop-file ingestion --------------------------------------------------------

QUARANTINE_TABLE = "quarantine"


def ingest_event_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge valid drop lines into the log by event id; store invalid lines in a quarantine."""
    merged, bad = ingest.merge_drops(prepare_events(spark, source_dir), tables.read_event_drops(spark, source_dir))
    tables.write_table(bad, sess.table_path(spark, source_dir, QUARANTINE_TABLE))
    return merged
