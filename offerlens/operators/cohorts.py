"""Treated and control cohorts, forward spend and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.functions.columns import account_split
from offerlens.operators.intervals import window_spend
from offerlens.session import stored

COHORT_COLUMNS = ["account_id", "transaction_id", "is_offer", "offer_ended_at"]

TRAINING_COLUMNS = [
    "offer_id",
    "account_id",
    "transaction_id",
    "is_offer",
    "offer_ended_at",
    "target",
    "time_since_test_start",
    "age",
    "credit_card_limit",
    "gender",
    "account_age",
    "discount_value",
    "duration",
    "min_value",
    "offer_type",
    "web_channel",
    "mobile_channel",
    "email_channel",
    "social_channel",
    "split",
]


def next_view_gap(lifecycle: DataFrame, horizon: float = settings.HORIZON) -> DataFrame:
    """Days from each receipt's capped end to the view of the account's next receipt.

    The next receipt is the one right after this one by (received_at,
    transaction_id), whatever its offer. If it was not viewed the gap runs to the
    horizon even when a later receipt was viewed. Keeps all lifecycle columns.
    """
    w = Window.partitionBy("account_id").orderBy("received_at", "transaction_id")
    ended = F.least(F.col("ended_at"), F.col("completed_at"), F.lit(horizon))
    return (
        lifecycle.withColumn("offer_ended_at", ended)
        .withColumn("next_viewed_at", F.lead("viewed_at").over(w))
        .withColumn("days_between", F.coalesce(F.col("next_viewed_at"), F.lit(horizon)) - F.col("offer_ended_at"))
    )


def treated_cohort(
    lifecycle: DataFrame, quiet_gap: float = settings.QUIET_GAP, horizon: float = settings.HORIZON
) -> DataFrame:
    """Viewed receipts that overlap nothing and are followed by ``quiet_gap`` quiet days.

    The gap is computed over all receipts first and filtered after, so a
    dropped receipt can still supply the next view of another. Keeps offer_id and
    the receipt time, which the training table takes from the row's event.
    """
    gaps = next_view_gap(lifecycle, horizon)
    keep = F.col("viewed_at").isNotNull() & (F.col("n_overlapping_offers") == 0) & (F.col("days_between") >= quiet_gap)
    return gaps.where(keep).select(
        "account_id",
        "transaction_id",
        F.lit(True).alias("is_offer"),
        "offer_ended_at",
        "offer_id",
        F.col("received_at").alias("time_since_test_start"),
    )


def control_cohort(
    events: DataFrame, cutoff: float = settings.CONTROL_CUTOFF, one_per_account: bool = False
) -> DataFrame:
    """Early events of accounts with no offer activity before ``cutoff``.

    An account is exposed if one of its events before the cut-off contains the
    text 'offer' (case-sensitive). Every early event of an unexposed account is a
    control row anchored at time 0, so an account may give several rows; with
    ``one_per_account`` only its earliest early event (ties by id) is kept.

    ``events`` may hold repeated deliveries. They count once, and are dropped where the
    events of an account have met anyway.
    """
    early = events.where(F.col("account_id").isNotNull() & (F.col("time_since_test_start") < cutoff))
    of_offer = F.coalesce(F.col("event").contains("offer"), F.lit(False))
    exposed = early.where(of_offer).select("account_id").distinct()
    control = early.where(~of_offer).select("account_id", "transaction_id", "offer_id", "time_since_test_start")
    control = control.join(exposed, "account_id", "left_anti").dropDuplicates(["account_id", "transaction_id"])
    if one_per_account:
        first = control.groupBy("account_id").agg(
            F.min(F.struct("time_since_test_start", "transaction_id")).alias("_first")
        )
        control = control.join(
            first.select("account_id", F.col("_first.transaction_id").alias("transaction_id")),
            ["account_id", "transaction_id"],
        )
    return control.select(
        "account_id",
        "transaction_id",
        F.lit(False).alias("is_offer"),
        F.lit(0.0).alias("offer_ended_at"),
        "offer_id",
        "time_since_test_start",
    )


def cohort_rows(treated: DataFrame, control: DataFrame) -> DataFrame:
    """Bag union of treated and control rows."""
    return treated.unionByName(control)


def purchases_of(events: DataFrame) -> DataFrame:
    return events.where(F.col("event") == settings.PURCHASE).select(
        "transaction_id", "account_id", "time_since_test_start", "transaction_amount"
    )


def forward_spend(rows: DataFrame, events: DataFrame, window_days: float = settings.SPEND_WINDOW) -> DataFrame:
    """Every cohort row with its purchase count and spend in [anchor, anchor + window].

    Rows without a purchase in the window are kept with 0 and 0.0.
    """
    rows = stored(rows.select(*COHORT_COLUMNS))  # read for the windows and for the result
    spend = window_spend(rows, purchases_of(events), window_days)
    return rows.join(spend, "transaction_id", "left").select(
        "transaction_id",
        "account_id",
        "is_offer",
        "offer_ended_at",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
    )


def assemble_training_table(
    rows: DataFrame,
    events: DataFrame,
    profiles: DataFrame,
    offers: DataFrame,
    window_days: float = settings.SPEND_WINDOW,
    train_share: int = settings.TRAIN_SHARE,
    keep_zero_spend: bool = False,
) -> DataFrame:
    """Cohort rows with a purchase in their window, their features and the split.

    By default a row whose window holds no purchase is left out (the target is
    spend given a purchase); with ``keep_zero_spend`` it stays with target 0.0.
    A row whose amounts are all null keeps a null target. Profile and offer
    features are left-joined, so they are null when missing.
    """
    rows = stored(rows)  # read for the windows and for the result
    spend = window_spend(rows, purchases_of(events), window_days).select("transaction_id", "target")
    if keep_zero_spend:
        with_target = rows.join(spend.withColumnRenamed("target", "_t"), "transaction_id", "left").select(
            *rows.columns, F.when(F.col("_t").isNull(), F.lit(0.0)).otherwise(F.col("_t")).alias("target")
        )
    else:
        with_target = rows.join(spend, "transaction_id")
    profile_cols = profiles.select("account_id", "age", "credit_card_limit", "gender", "account_age")
    offer_cols = offers.select(
        "offer_id",
        "discount_value",
        "duration",
        "min_value",
        "offer_type",
        "web_channel",
        "mobile_channel",
        "email_channel",
        "social_channel",
    )
    return (
        with_target.join(profile_cols, "account_id", "left")
        .join(offer_cols, "offer_id", "left")
        .withColumn("split", account_split("account_id", train_share))
        .select(*TRAINING_COLUMNS)
    )


def training_changes(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Training rows that were added, removed or revised (another anchor, or a target more than ``tolerance`` off)."""
    old = before.select("transaction_id", F.struct("account_id", "offer_ended_at", "target").alias("old"))
    new = after.select("transaction_id", F.struct("account_id", "offer_ended_at", "target").alias("new"))
    same_target = F.coalesce(F.abs(F.col("old.target") - F.col("new.target")) <= tolerance, F.col("old.target").isNull() & F.col("new.target").isNull())
    same = F.col("old.offer_ended_at").eqNullSafe(F.col("new.offer_ended_at")) & same_target
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "revised")
    return (
        old.join(new, "transaction_id", "full")
        .select(
            "transaction_id",
            F.coalesce("new.account_id", "old.account_id").alias("account_id"),
            change.alias("change"),
            F.col("old.target").alias("target_before"),
            F.col("new.target").alias("target_after"),
        )
        .where("change is not null")
    )
