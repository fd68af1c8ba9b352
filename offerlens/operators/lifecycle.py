"""The offer lifecycle: one row per receipt of a catalogued offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.operators.intervals import overlap_counts_by_account
from offerlens.operators.matching import claim_on_timeline
from offerlens.session import stored

LIFECYCLE_COLUMNS = [
    "account_id",
    "transaction_id",
    "offer_id",
    "received_at",
    "ended_at",
    "view_transaction_id",
    "viewed_at",
    "comp_transaction_id",
    "completed_at",
    "n_overlapping_offers",
]


def active_period_end() -> F.Column:
    """A receipt is active until it expires or is completed, whichever comes first."""
    return F.least(F.col("ended_at"), F.col("completed_at"))


def lifecycle_timeline(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Receipts, views and completions of catalogued offers as one tagged timeline.

    One filtered read of the log and one join to the catalogue: a response to an
    offer outside the catalogue can never be claimed, so the inner join drops it
    together with the receipts it would have answered.
    """
    kinds = [settings.RECEIVED, settings.VIEWED, settings.COMPLETED]
    offer_events = events.where(
        F.col("event").isin(*kinds) & F.col("account_id").isNotNull() & F.col("offer_id").isNotNull()
    ).join(offers.select("offer_id", "duration"), "offer_id")
    is_receipt = F.col("event") == settings.RECEIVED
    return offer_events.select(
        "account_id",
        "offer_id",
        "transaction_id",
        F.col("time_since_test_start").alias("t"),
        F.when(is_receipt, 0).otherwise(1).alias("kind"),
        F.when(is_receipt, F.col("time_since_test_start") + F.col("duration")).alias("ended_at"),
        (F.col("event") == settings.VIEWED).cast("int").alias("is_view"),
        (F.col("event") == settings.COMPLETED).cast("int").alias("is_comp"),
    )


def build_offer_lifecycle(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Receipts with the view and completion they claimed and their overlap count.

    ``events`` are prepared events and ``offers`` the prepared catalogue. Views
    and completions claim receipts independently (a completion needs no view).
    The offer events are shuffled once for the claims, and the receipts once more for
    the overlap sweep.
    """
    claims = claim_on_timeline(lifecycle_timeline(events, offers), ["view", "comp"]).select(
        "account_id",
        "transaction_id",
        "offer_id",
        "received_at",
        "ended_at",
        "view_transaction_id",
        F.col("view_at").alias("viewed_at"),
        "comp_transaction_id",
        F.col("comp_at").alias("completed_at"),
    )
    # The receipts are counted and then swept, so the claims are made once.
    periods = stored(claims).withColumn("start", F.col("received_at")).withColumn("end", active_period_end())
    carried = [c for c in LIFECYCLE_COLUMNS if c not in ("account_id", "transaction_id", "n_overlapping_offers")]
    return overlap_counts_by_account(periods, carry=carried).select(*LIFECYCLE_COLUMNS)
