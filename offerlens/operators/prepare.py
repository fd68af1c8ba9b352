"""Cleaning of the three inputs: catalogue, profiles and event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.functions.columns import channel_flag, compact_date, days_before


def fail_on_conflicting_keys(df: DataFrame, key: str, what: str) -> DataFrame:
    """Keep one row per ``key``; the job fails if two different rows share a key.

    The input is first reduced to distinct rows, so exact copies are harmless.
    The check runs inside the plan: the error surfaces when the job executes.
    """
    counted = df.distinct().withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    checked = counted.where(
        F.when(
            F.col("_copies") > 1,
            F.raise_error(F.concat(F.lit(f"two different {what} rows share the id "), F.col(key).cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.drop("_copies")


def prepare_offers(catalog: DataFrame) -> DataFrame:
    """One row per offer with the key renamed and a 0/1 flag per sending channel."""
    offers = fail_on_conflicting_keys(catalog, "id", "catalogue")
    return offers.select(
        F.col("id").alias("offer_id"),
        "offer_type",
        "duration",
        "min_value",
        "discount_value",
        *[channel_flag("channels", c).alias(f"{c}_channel") for c in settings.CHANNELS],
    )


def prepare_profiles(
    profiles: DataFrame,
    unknown_age: int = settings.UNKNOWN_AGE,
    reference_date: str = settings.REFERENCE_DATE,
) -> DataFrame:
    """One row per account: unknown age as null, account age in days on the reference date."""
    return profiles.dropDuplicates(["id"]).select(
        F.col("id").alias("account_id"),
        F.when(F.col("age") != unknown_age, F.col("age")).alias("age"),
        "credit_card_limit",
        "gender",
        days_before(reference_date, compact_date("registered_on")).alias("account_age"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Lift the payload: ``offer id`` wins over ``offer_id``; ids keep their 64-bit type."""
    return events.select(
        F.col("event_id").alias("transaction_id"),
        "account_id",
        "event",
        "time_since_test_start",
        F.coalesce(F.col("value").getField("offer id"), F.col("value").getField("offer_id")).alias("offer_id"),
        F.col("value").getField("amount").alias("transaction_amount"),
        F.col("value").getField("reward").alias("offer_reward"),
        "logged_at",
    )


def prepare_events(events: DataFrame, where: Column | None = None) -> DataFrame:
    """One flattened row per distinct event id; repeated deliveries count once.

    Rows sharing an event id are identical copies, so a filter on the flattened
    columns may run before the de-duplication without changing the result; a job
    that needs only some events passes it as ``where`` and shuffles only those.
    """
    flat = flatten_events(events)
    if where is not None:
        flat = flat.where(where)
    return flat.dropDuplicates(["transaction_id"])


_SAME_HASH_BITS = 12  # low bits that number events with one hash


def assign_event_ids(events: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Give every event an id that depends only on the data.

    A supplied, non-null id is kept. Rows without one get a 64-bit hash of their
    content and their copy number among identical rows, so repeated deliveries
    get distinct, repeatable ids whatever the partitioning. Whole events are dealt out
    once, by account and day, to be counted; a large group of identical rows is never
    ordered inside one window. Events whose hashes agree in all but the low bits are
    numbered in those, so no two ids are equal. Such events are very rare: they are
    found from the hashes alone, and only they are dealt out again.
    """
    content = [c for c in events.columns if c != id_col]
    dealt = events.withColumn("_day", F.floor("time_since_test_start")).repartition("account_id", "_day")
    counted = dealt.groupBy("_day", *events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = counted.select(*events.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    # A supplied id is hashed too; a null adds nothing to a hash.
    hashed = expanded.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*content, id_col, "_copy"), _SAME_HASH_BITS + 1))
    hashes = hashed.select("_hash").repartition("_hash")
    shared = F.broadcast(hashes.groupBy("_hash").count().where("count > 1").select("_hash"))
    among = Window.partitionBy("_hash").orderBy(*content, "_copy")
    alike = hashed.join(shared, "_hash", "left_semi").withColumn("_number", F.row_number().over(among) - 1)
    numbered = hashed.join(shared, "_hash", "left_anti").withColumn("_number", F.lit(0)).unionByName(alike)
    number = F.shiftleft("_hash", _SAME_HASH_BITS) + F.col("_number")
    return numbered.withColumn(id_col, F.coalesce(id_col, number)).select(*events.columns)
