"""Interval operators over per-account time lines.

Every operator keeps the account in its join or partition key, and the range
joins also carry a day bucket, so one busy account is split across many tasks
instead of landing whole on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens import settings

# Sweep markers, in the order they are taken at one instant.
_END, _START = 0, 1

# An account is swept by one task unless its group of accounts holds more intervals than this.
MOST_INTERVALS = 200_000
_GROUPS = 4096  # of accounts, by hash


def overlap_counts_by_account(intervals: DataFrame, carry: list[str] | None = None, most: int = MOST_INTERVALS) -> DataFrame:
    """The same as ``overlap_counts``, with each interval shuffled once if its account isn't busy.

    ``intervals`` is read more than once, so it should be stored. Accounts are counted in
    groups by hash, of which only the crowded ones reach the driver. A group is crowded with
    over ``most`` intervals and over eight times the mean; its accounts are swept by day.
    """
    group = F.pmod(F.xxhash64("account_id"), F.lit(_GROUPS))
    sizes = intervals.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    mean = sizes.agg(F.sum("n") / _GROUPS).scalar()
    crowded = [r["group"] for r in sizes.where((F.col("n") > most) & (F.col("n") > 8 * mean)).collect()]
    if not crowded:
        return overlap_counts(intervals, carry, bucket_days=None)
    busy = group.isin(crowded)
    return overlap_counts(intervals.where(~busy), carry, bucket_days=None).unionByName(overlap_counts(intervals.where(busy), carry))


def overlap_counts(intervals: DataFrame, carry: list[str] | None = None, bucket_days: float | None = 1.0) -> DataFrame:
    """Per interval, how many other intervals of the same account strictly overlap it.

    ``intervals`` holds account_id, transaction_id, start and end. Interval r
    overlaps a when r.start < a.end and r.end > a.start, so touching intervals do
    not overlap and a zero-length one overlaps only intervals that strictly
    contain it. A sweep counts, per account, the starts before a's end and the
    ends at or before a's start:

        n(a) = #{start < a.end} - #{end <= a.start} - [a has length]
               + [a has no length] * #{zero-length intervals at a.start}

    Each interval emits two sweep markers with one ``explode`` (no self-join). Ends are
    taken before starts at one instant, so an end's marker sees just the starts before
    it, and a start's marker all ends up to it.
    The running counts are split by (account, day bucket): a window per bucket
    counts within the day, and a table with one row per (account, bucket) gives
    the counts of the earlier buckets, so even an account holding a large share
    of all intervals is swept by many tasks. Without ``bucket_days`` each account is
    swept by one task, and nothing is shuffled but the intervals, once. The columns named in ``carry`` ride
    along on one marker, so no join back is needed. Returns account_id,
    transaction_id, start, end, the carried columns and n_overlapping_offers.
    """
    carry = [c for c in (carry or []) if c not in ("account_id", "transaction_id", "start", "end")]
    payload = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    payload_type = intervals.select(payload.alias("p")).schema[0].dataType

    def marker(t: str, kind: int, start_inc: int, end_inc: int, with_payload: bool) -> F.Column:
        return F.struct(
            F.col(t).alias("t"),
            F.lit(kind).alias("kind"),
            F.lit(start_inc).alias("start_inc"),
            F.lit(end_inc).alias("end_inc"),
            (payload if with_payload else F.lit(None).cast(payload_type)).alias("payload"),
        )

    markers = F.array(
        marker("end", _END, 0, 1, True),
        marker("start", _START, 1, 0, False),
    )
    by_day = bucket_days is not None
    sweep = (
        (intervals if by_day else intervals.repartition("account_id"))
        .select("account_id", "transaction_id", "start", "end", F.explode(markers).alias("m"))
        .select("account_id", "transaction_id", "start", "end", "m.*")
        .withColumn("zero", (F.col("start") == F.col("end")).cast("int"))
    )
    if by_day:
        sweep = sweep.withColumn("bucket", F.floor(F.col("t") / bucket_days))
    dealt_by = ["account_id", "bucket"] if by_day else ["account_id"]
    within = Window.partitionBy(*dealt_by).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_point = Window.partitionBy(*dealt_by, "t")
    sweep = (
        sweep.withColumn("local_starts", F.sum("start_inc").over(within))
        .withColumn("local_ends", F.sum("end_inc").over(within))
        .withColumn("zero_here", F.sum(F.when(F.col("kind") == _START, F.col("zero")).otherwise(0)).over(at_point))
    )
    starts, ends = F.col("local_starts"), F.col("local_ends")
    if by_day:
        # One row per (account, bucket): the counts of all earlier buckets of the account.
        daily = sweep.groupBy("account_id", "bucket").agg(
            F.sum("start_inc").alias("_s"), F.sum("end_inc").alias("_e")
        )
        before = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = daily.select(
            "account_id",
            "bucket",
            F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_starts_off"),
            F.coalesce(F.sum("_e").over(before), F.lit(0)).alias("_ends_off"),
        )
        sweep = sweep.join(offsets, ["account_id", "bucket"])
        starts, ends = F.col("_starts_off") + starts, F.col("_ends_off") + ends
    counted = sweep.groupBy("account_id", "transaction_id").agg(
        F.max(F.when(F.col("kind") == _END, starts)).alias("starts_before"),
        F.max(F.when(F.col("kind") == _START, ends)).alias("ends_upto"),
        F.max(F.when(F.col("kind") == _START, F.col("zero_here"))).alias("zero_here"),
        F.first("start").alias("start"),
        F.first("end").alias("end"),
        F.first("payload", ignorenulls=True).alias("payload"),
    )
    zero = F.col("start") == F.col("end")
    n = (
        F.col("starts_before")
        - F.col("ends_upto")
        + F.when(zero, F.col("zero_here")).otherwise(0)
        - F.when(zero, 0).otherwise(1)
    )
    return counted.select(
        "account_id",
        "transaction_id",
        "start",
        "end",
        *[F.col("payload").getField(c).alias(c) for c in carry],
        n.cast("long").alias("n_overlapping_offers"),
    )


def _day_buckets(lo: str | F.Column, hi: str | F.Column, width: float) -> F.Column:
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    return F.explode(F.sequence(F.floor(lo_c / width), F.floor(hi_c / width)))


def overlap_pairs(intervals: DataFrame, bucket_days: float = 1.0) -> DataFrame:
    """Every ordered pair of one account's intervals that strictly overlap.

    Both sides are spread over the day buckets they span and joined on
    (account, bucket). A pair is emitted only in the bucket holding its overlap
    start, which both intervals cover, so it appears exactly once.
    """
    spread = intervals.select(
        "account_id", "transaction_id", "start", "end", _day_buckets("start", "end", bucket_days).alias("bucket")
    )
    a = spread.alias("a")
    b = spread.alias("b")
    overlap_start = F.greatest(F.col("a.start"), F.col("b.start"))
    joined = a.join(
        b,
        (F.col("a.account_id") == F.col("b.account_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.transaction_id") != F.col("b.transaction_id"))
        & (F.col("a.start") < F.col("b.end"))
        & (F.col("a.end") > F.col("b.start"))
        & (F.floor(overlap_start / bucket_days) == F.col("a.bucket")),
    )
    return joined.select(
        F.col("a.account_id").alias("account_id"),
        F.col("a.transaction_id").alias("transaction_id"),
        F.col("b.transaction_id").alias("other_transaction_id"),
        overlap_start.alias("overlap_start"),
        F.least(F.col("a.end"), F.col("b.end")).alias("overlap_end"),
    )


def spend_in_periods(periods: DataFrame, purchases: DataFrame, by: str, bucket_days: float = 1.0) -> DataFrame:
    """Purchases of each period's account from ``lo`` to ``hi``, both ends included, added up for each ``by``.

    ``periods`` holds ``by``, account_id, lo and hi; ``purchases`` holds account_id,
    time_since_test_start and transaction_amount, and may hold transaction_id: copies of
    a purchase then count once. Both sides meet on (account, day bucket). Purchases are
    dealt out by that key once, and copies are dropped and instants added up where they lie.

    Returns a row for each ``by`` with at least one purchase: ``by``, purchases (count,
    null amounts included), amount_count and target (sum of non-null amounts summed
    exactly in cents, null if none).
    """
    known = purchases.where(F.col("account_id").isNotNull() & F.col("time_since_test_start").isNotNull())
    dealt = known.withColumn("bucket", F.floor(F.col("time_since_test_start") / bucket_days)).repartition("account_id", "bucket")
    if "transaction_id" in purchases.columns:
        dealt = dealt.dropDuplicates(["account_id", "bucket", "transaction_id"])
    per_instant = dealt.groupBy("account_id", "bucket", F.col("time_since_test_start").alias("t")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("transaction_amount").alias("n_amount"),
        F.sum(F.col("transaction_amount").cast("decimal(18,2)")).alias("amount"),
    )
    spread = periods.select(by, "account_id", "lo", "hi", _day_buckets("lo", "hi", bucket_days).alias("bucket"))
    joined = spread.join(per_instant, ["account_id", "bucket"]).where(
        (F.col("t") >= F.col("lo")) & (F.col("t") <= F.col("hi"))
    )
    return joined.groupBy(by).agg(
        F.sum("n").alias("purchases"),
        F.sum("n_amount").alias("amount_count"),
        F.sum("amount").cast("double").alias("target"),
    )


def window_spend(
    anchors: DataFrame,
    purchases: DataFrame,
    window_days: float = settings.SPEND_WINDOW,
    bucket_days: float = 1.0,
) -> DataFrame:
    """Purchases of the account in the closed window [anchor, anchor + window_days], by transaction_id.

    ``anchors`` holds transaction_id, account_id and offer_ended_at; see ``spend_in_periods``.
    """
    windows = anchors.select(
        "transaction_id",
        "account_id",
        F.col("offer_ended_at").alias("lo"),
        (F.col("offer_ended_at") + window_days).alias("hi"),
    )
    return spend_in_periods(windows, purchases, "transaction_id", bucket_days)


def merged_periods(periods: DataFrame, *by: str) -> DataFrame:
    """Overlapping or touching periods (lo to hi) of each ``by`` as one."""
    order = Window.partitionBy(*by).orderBy("lo", "hi")
    latest = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = periods.withColumn("_begins", (latest.isNull() | (F.col("lo") > latest)).cast("int"))
    numbered = begins.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "_number").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_number")


def expiry_events(events: DataFrame, offers: DataFrame) -> DataFrame:
    """The event log plus one 'offer end' row per receipt at receipt time + duration.

    The end time is null when the offer is not in the catalogue.
    """
    cols = ["transaction_id", "account_id", "event", "offer_id", "time_since_test_start"]
    ends = (
        events.where(F.col("event") == settings.RECEIVED)
        .join(offers.select("offer_id", "duration"), "offer_id", "left")
        .select(
            "transaction_id",
            "account_id",
            F.lit(settings.OFFER_END).alias("event"),
            "offer_id",
            (F.col("time_since_test_start") + F.col("duration")).alias("time_since_test_start"),
        )
    )
    return events.select(*cols).unionByName(ends)


def daily_spine(expiries: DataFrame, account_ids: DataFrame, days: int = settings.TEST_DAYS) -> DataFrame:
    """Receipts, expiries and live offers per account and day, idle days included.

    Rows are every (account, day) for the given account ids and days 0 to
    days-1, plus every (account, floor(time)) that occurs in ``expiries``.
    n_offers is the running sum of receipts minus expiries; completions do not
    close an offer. Each account is expanded to its days with ``explode``, never
    through a Cartesian join.
    """
    counts = (
        expiries.where(F.col("account_id").isNotNull() & F.col("time_since_test_start").isNotNull())
        .groupBy("account_id", F.floor("time_since_test_start").cast("long").alias("day"))
        .agg(
            F.count(F.when(F.col("event") == settings.RECEIVED, 1)).alias("offer_received"),
            F.count(F.when(F.col("event") == settings.OFFER_END, 1)).alias("offer_end"),
        )
    )
    spine = account_ids.select(
        "account_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(days - 1).cast("long"))).alias("day")
    )
    filled = spine.join(counts, ["account_id", "day"], "full").select(
        "account_id",
        "day",
        F.coalesce("offer_received", F.lit(0)).cast("long").alias("offer_received"),
        F.coalesce("offer_end", F.lit(0)).cast("long").alias("offer_end"),
    )
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("n_offers", F.sum(F.col("offer_received") - F.col("offer_end")).over(w).cast("long"))


def peak_live_offers(expiries: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Per account, the most offers live on one day, without filling idle days.

    An idle day repeats the running count of the last active day before it, or 0
    before the first one, so the peak over the filled calendar is the peak over
    active days, raised to 0 for listed accounts whose first active day is after
    day 0 (and 0 for listed accounts with no activity). Returns account_id and
    max_n_offers, the same as the maximum over ``daily_spine``.
    """
    counts = (
        expiries.where(F.col("account_id").isNotNull() & F.col("time_since_test_start").isNotNull())
        .groupBy("account_id", F.floor("time_since_test_start").cast("long").alias("day"))
        .agg(
            (
                F.count(F.when(F.col("event") == settings.RECEIVED, 1))
                - F.count(F.when(F.col("event") == settings.OFFER_END, 1))
            ).alias("net")
        )
    )
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = (
        counts.withColumn("n_offers", F.sum("net").over(w))
        .groupBy("account_id")
        .agg(F.max("n_offers").alias("_peak"), F.min("day").alias("_first_day"))
    )
    listed = account_ids.select("account_id").distinct().withColumn("_listed", F.lit(True))
    joined = listed.join(active, "account_id", "full")
    idle_before = F.coalesce(F.col("_listed"), F.lit(False)) & (F.col("_first_day").isNull() | (F.col("_first_day") > 0))
    peak = F.when(idle_before, F.greatest(F.coalesce(F.col("_peak"), F.lit(0)), F.lit(0))).otherwise(F.col("_peak"))
    return joined.select("account_id", peak.cast("long").alias("max_n_offers"))
