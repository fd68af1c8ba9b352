"""Attribution of views and completions to the receipts they answer.

Within one (account, offer), events are taken in time order with receipts before
responses at equal time, then by id. A response claims the most recent unclaimed
receipt that is still live (received_at <= t <= ended_at); a claimed receipt
cannot be claimed again, so a second response falls back to an older live
receipt; a response with nothing to claim is dropped.

Because an offer's duration is fixed, a later receipt in a group never expires
before an earlier one: if the newest unclaimed receipt has expired, so have all
older ones. The rule therefore reduces to bracket matching plus an expiry check,
which needs only window functions (no per-group Python):

* ``depth`` is the running sum of +1 per receipt and -1 per response;
* a receipt sits at ``level = depth`` and a response at ``level = depth + 1``;
* inside one (group, level) receipts and responses alternate, and a receipt's
  candidate is the row right after it, kept when it is a response no later than
  the receipt's expiry.

The view pass and the completion pass are independent and share one sort: each
uses its own depth counter over the same ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["account_id", "offer_id"]
ORDER = ["t", "kind", "transaction_id"]


def claim_on_timeline(timeline: DataFrame, names: list[str]) -> DataFrame:
    """Run the claim passes over a tagged timeline; returns the receipt rows with their claims.

    ``timeline`` holds account_id, offer_id, transaction_id, t, kind (0 for a
    receipt, 1 for a response), ended_at (receipts only) and one 0/1 column
    ``is_<name>`` per pass. All windows share the (account, offer) partitioning,
    so the timeline is shuffled once, and a busy account spreads over its offers.
    Repeated deliveries of an event meet there too, and count once.
    """
    timeline = timeline.repartition(*GROUP).dropDuplicates([*GROUP, "transaction_id"])
    running = Window.partitionBy(*GROUP).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_receipt = F.col("kind") == 0
    for n in names:
        depth = F.sum(F.when(is_receipt, 1).when(F.col(f"is_{n}") == 1, -1).otherwise(0)).over(running)
        timeline = timeline.withColumn(f"_depth_{n}", depth)
    for n in names:
        level = (
            F.when(is_receipt, F.col(f"_depth_{n}"))
            .when(F.col(f"is_{n}") == 1, F.col(f"_depth_{n}") + 1)
            .otherwise(F.lit(None))
        )
        timeline = timeline.withColumn(f"_level_{n}", level)
    for n in names:
        w = Window.partitionBy(*GROUP, f"_level_{n}").orderBy(*ORDER)
        nxt_is = F.lead(f"is_{n}").over(w)
        nxt_t = F.lead("t").over(w)
        nxt_id = F.lead("transaction_id").over(w)
        claimed = is_receipt & (nxt_is == 1) & (nxt_t <= F.col("ended_at"))
        timeline = timeline.withColumn(f"{n}_transaction_id", F.when(claimed, nxt_id)).withColumn(
            f"{n}_at", F.when(claimed, nxt_t)
        )
    return timeline.where(is_receipt).select(
        "account_id",
        "offer_id",
        "transaction_id",
        F.col("t").alias("received_at"),
        "ended_at",
        *[c for n in names for c in (f"{n}_transaction_id", f"{n}_at")],
    )
