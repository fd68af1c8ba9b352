"""Data audits and reports over the catalogue, profiles, event log and lifecycle.

All reports aggregate on the executors; totals used as denominators are taken
from the data with scalar subqueries, never hard-coded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.functions.columns import compact_date, logging_delay_hours


def row_count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar expression usable in another query."""
    return df.select(F.count(F.lit(1))).scalar()


def problem_table(df: DataFrame, problems: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (problem, rows) rows."""
    pairs = ", ".join(f"'{p}', `{p}`" for p in problems)
    return df.select(F.expr(f"stack({len(problems)}, {pairs}) as (problem, rows)")).select(
        "problem", F.col("rows").cast("long").alias("rows")
    )


# Key coverage ---------------------------------------------------------------


def key_coverage(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str, total: str) -> DataFrame:
    """Distinct non-null keys on each side, in either and in both (one row).

    Each side is reduced to its distinct keys before the full outer join.
    """
    a = left.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_l", F.lit(1))
    b = right.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_r", F.lit(1))
    joined = a.join(b, key, "full")
    return joined.agg(
        F.count(F.lit(1)).alias(total),
        F.count("_l").alias(left_name),
        F.count("_r").alias(right_name),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), 1)).alias("in_both"),
    )


# Profiles -------------------------------------------------------------------


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.dropDuplicates(["id"])


def registration_range(profiles: DataFrame) -> DataFrame:
    d = compact_date("registered_on")
    return profiles.agg(F.min(d).alias("first_registered"), F.max(d).alias("last_registered"))


def age_counts(profiles: DataFrame) -> DataFrame:
    counts = distinct_profiles(profiles).groupBy("age").agg(F.count(F.lit(1)).alias("profiles"))
    # One row per distinct age: a small result, ordered in one task.
    return counts.withColumn("position", F.row_number().over(Window.orderBy(F.col("age").asc_nulls_first())).cast("long"))


def gender_counts(profiles: DataFrame) -> DataFrame:
    return distinct_profiles(profiles).groupBy("gender").agg(F.count(F.lit(1)).alias("profiles"))


def missingness_patterns(profiles: DataFrame, unknown_age: int = settings.UNKNOWN_AGE) -> DataFrame:
    return (
        distinct_profiles(profiles)
        .groupBy(
            (F.col("age") == unknown_age).alias("age_unknown"),
            F.col("credit_card_limit").isNull().alias("limit_missing"),
            F.col("gender").isNull().alias("gender_missing"),
        )
        .agg(F.count(F.lit(1)).alias("profiles"))
    )


PROFILE_PROBLEMS = [
    "repeated_row",
    "unknown_age",
    "null_age",
    "null_limit",
    "missing_gender",
    "bad_date",
    "future_date",
    "no_events",
]


def profile_quality_report(
    profiles: DataFrame,
    raw_events: DataFrame,
    unknown_age: int = settings.UNKNOWN_AGE,
    reference_date: str = settings.REFERENCE_DATE,
) -> DataFrame:
    """Profiles with each known defect, always all eight problems."""
    event_accounts = raw_events.where(F.col("account_id").isNotNull()).select(F.col("account_id").alias("id")).distinct()
    distinct = distinct_profiles(profiles)
    flagged = distinct.join(event_accounts.withColumn("_seen", F.lit(1)), "id", "left")
    d = compact_date("registered_on")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("age") == unknown_age, 1)).alias("unknown_age"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("null_age"),
        F.count(F.when(F.col("credit_card_limit").isNull(), 1)).alias("null_limit"),
        F.count(F.when(F.col("gender").isNull() | (F.col("gender") == ""), 1)).alias("missing_gender"),
        F.count(F.when(d.isNull(), 1)).alias("bad_date"),
        F.count(F.when(d > F.to_date(F.lit(reference_date)), 1)).alias("future_date"),
        F.count(F.when(F.col("_seen").isNull(), 1)).alias("no_events"),
    ).withColumn("repeated_row", row_count(profiles) - F.col("_distinct"))
    return problem_table(counts, PROFILE_PROBLEMS)


# Event log ------------------------------------------------------------------

EVENT_PROBLEMS = [
    "repeated_delivery",
    "null_account",
    "unknown_kind",
    "unknown_offer",
    "conflicting_offer_keys",
    "null_amount_purchase",
    "logged_late",
]

KINDS = [settings.RECEIVED, settings.VIEWED, settings.COMPLETED, settings.PURCHASE]


def event_quality_report(raw_events: DataFrame, catalog: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Rows with each known defect of the log, always all seven problems."""
    spoken = F.col("value").getField("offer id")
    written = F.col("value").getField("offer_id")
    offer_id = F.coalesce(spoken, written)
    known = catalog.select(F.col("id").alias("_offer")).distinct().withColumn("_known", F.lit(1))
    problems = {
        "null_account": F.col("account_id").isNull(),
        "unknown_kind": ~F.col("event").isin(*KINDS) | F.col("event").isNull(),
        "unknown_offer": F.col("_offer").isNotNull() & F.col("_known").isNull(),
        "conflicting_offer_keys": spoken.isNotNull() & written.isNotNull() & (spoken != written),
        "null_amount_purchase": (F.col("event") == settings.PURCHASE) & F.col("value").getField("amount").isNull(),
        "logged_late": logging_delay_hours("logged_at", "time_since_test_start") > late_hours,
    }
    # Copies of an event have the same problems, so only these are shuffled to drop the copies.
    flagged = raw_events.withColumn("_offer", offer_id).join(known, "_offer", "left")
    distinct = flagged.select("event_id", *[found.alias(name) for name, found in problems.items()]).dropDuplicates(["event_id"])
    counts = distinct.agg(
        F.count(F.lit(1)).alias("_distinct"), *[F.count(F.when(F.col(name), 1)).alias(name) for name in problems]
    ).withColumn("repeated_delivery", row_count(raw_events) - F.col("_distinct"))
    return problem_table(counts, EVENT_PROBLEMS)


def duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether all copies are equal.

    Copies are equal when every column (payload fields included) is either null
    in all of them or set in all of them with one value; no hashing is involved.
    """
    cols = {
        "account_id": F.col("account_id"),
        "event": F.col("event"),
        "time_since_test_start": F.col("time_since_test_start"),
        "logged_at": F.col("logged_at"),
        "value": F.col("value").isNull(),
        "offer_space": F.col("value").getField("offer id"),
        "offer_under": F.col("value").getField("offer_id"),
        "amount": F.col("value").getField("amount"),
        "reward": F.col("value").getField("reward"),
    }
    aggs = [F.count(F.lit(1)).alias("deliveries"), F.min("logged_at").alias("first_logged_at")]
    for name, c in cols.items():
        aggs += [F.count(c).alias(f"_n_{name}"), F.min(c).alias(f"_lo_{name}"), F.max(c).alias(f"_hi_{name}")]
    grouped = raw_events.groupBy("event_id").agg(*aggs).where(F.col("deliveries") > 1)
    same = [
        (F.col(f"_n_{n}") == 0) | ((F.col(f"_n_{n}") == F.col("deliveries")) & (F.col(f"_lo_{n}") == F.col(f"_hi_{n}")))
        for n in cols
    ]
    identical = reduce(lambda a, b: a & b, same)
    return grouped.select("event_id", "deliveries", identical.alias("identical"), "first_logged_at")


def late_arrivals(events: DataFrame, late_hours: float = 1.0) -> DataFrame:
    delay = logging_delay_hours("logged_at", "time_since_test_start")
    return (
        events.withColumn("_delay", delay)
        .groupBy(F.floor("time_since_test_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_delay") > late_hours, 1)).alias("late_events"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def account_activity(events: DataFrame) -> DataFrame:
    """Events and first/last time per account; map-side partial aggregation absorbs hot accounts."""
    return events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("time_since_test_start").alias("first_time"),
        F.max("time_since_test_start").alias("last_time"),
    )


def account_daily_spend(events: DataFrame, days: int = settings.TEST_DAYS) -> DataFrame:
    """Purchases and spend per purchasing account and day, idle days as zeros."""
    purchases = events.where((F.col("event") == settings.PURCHASE) & F.col("account_id").isNotNull())
    daily = purchases.groupBy("account_id", F.floor("time_since_test_start").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("transaction_amount").cast("decimal(18,2)")).alias("spend"),
    )
    accounts = daily.select("account_id").distinct()
    spine = accounts.select("account_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))
    return spine.join(daily, ["account_id", "day"], "full").select(
        "account_id",
        "day",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
    )


def approx_accounts_per_offer(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    receipts = events.where(
        (F.col("event") == settings.RECEIVED) & F.col("account_id").isNotNull() & F.col("offer_id").isNotNull()
    )
    grouped = receipts.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.approx_count_distinct("account_id", relative_error).alias("_approx"),
    )
    return grouped.select("offer_id", "receipts", F.least("_approx", "receipts").alias("accounts_approx"))


def approx_spend_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    purchases = events.where((F.col("event") == settings.PURCHASE) & F.col("transaction_amount").isNotNull())
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        purchases.groupBy(F.floor("time_since_test_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
        .select("day", "purchases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def offers_per_account(events: DataFrame) -> DataFrame:
    per_account = (
        events.where((F.col("event") == settings.RECEIVED) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_offers"))
    )
    return per_account.groupBy("n_offers").agg(F.count(F.lit(1)).alias("accounts"))


def ordered_catalogue(catalog: DataFrame) -> DataFrame:
    """Distinct catalogue rows by type, then channel list (element-wise, null first), then id."""
    rows = catalog.distinct().withColumnRenamed("id", "offer_id")
    order = [F.col("offer_type").asc_nulls_first(), F.col("channels").asc_nulls_first(), F.col("offer_id")]
    # The catalogue has a fixed, small size; ordering it in one task is fine.
    return rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "offer_id",
        "offer_type",
        "channels",
        "duration",
        "min_value",
        "discount_value",
    )


def shuffled_preview(events: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random sample of n events in random order.

    The order key is a seeded hash of the event id, so the choice does not depend
    on partitioning; ``orderBy(...).limit(n)`` plans a per-partition top-n.
    """
    keyed = events.withColumn("_r", F.xxhash64(F.lit(seed), F.col("transaction_id")))
    top = keyed.orderBy("_r", "transaction_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("_r", "transaction_id")).cast("long").alias("position"),
        "transaction_id",
        "account_id",
        "event",
        "time_since_test_start",
        "offer_id",
        "transaction_amount",
    )


# Lifecycle reports ----------------------------------------------------------


def unmatched_events(events: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Views and completions that no lifecycle receipt claimed."""
    claimed_views = lifecycle.where(F.col("view_transaction_id").isNotNull()).select(
        F.col("view_transaction_id").alias("transaction_id")
    )
    claimed_comps = lifecycle.where(F.col("comp_transaction_id").isNotNull()).select(
        F.col("comp_transaction_id").alias("transaction_id")
    )
    cols = ["transaction_id", "account_id", "event", "offer_id", "time_since_test_start"]
    views = events.where(F.col("event") == settings.VIEWED).join(claimed_views, "transaction_id", "left_anti")
    comps = events.where(F.col("event") == settings.COMPLETED).join(claimed_comps, "transaction_id", "left_anti")
    return views.select(*cols).unionByName(comps.select(*cols))


def attribution_loss(events: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per non-purchase kind: events, those that no receipt claimed, and their share of all receipts.

    A receipt claims at most one view and one completion, and no event is claimed
    twice, so the unclaimed ones are a difference of two counts.
    """
    kinds = events.where(F.col("event") != settings.PURCHASE).groupBy("event").agg(F.count(F.lit(1)).alias("events"))
    claimed_views = lifecycle.select(F.count("view_transaction_id")).scalar()
    claimed_comps = lifecycle.select(F.count("comp_transaction_id")).scalar()
    unmatched = (
        F.when(F.col("event") == settings.VIEWED, F.col("events") - claimed_views)
        .when(F.col("event") == settings.COMPLETED, F.col("events") - claimed_comps)
        .otherwise(F.lit(0))
        .cast("long")
    )
    # One row per kind of event: a small table, totalled in one task.
    receipts = F.max(F.when(F.col("event") == settings.RECEIVED, F.col("events"))).over(Window.partitionBy())
    return kinds.select("event", "events", unmatched.alias("unmatched"), receipts.alias("_receipts")).select(
        "event", "events", "unmatched", F.try_divide(F.col("unmatched").cast("double"), F.col("_receipts")).alias("share")
    )


def lifecycle_funnel(lifecycle: DataFrame, factor: float = 1.0) -> DataFrame:
    total = row_count(lifecycle)
    return (
        lifecycle.groupBy(
            F.col("received_at").isNull().alias("received_missing"),
            F.col("viewed_at").isNull().alias("viewed_missing"),
            F.col("completed_at").isNull().alias("completed_missing"),
        )
        .agg(F.count(F.lit(1)).alias("receipts"))
        .withColumn("share", F.col("receipts") / total)
        .withColumn("adjusted_share", F.col("share") * F.lit(factor))
    )


def overlap_distribution(lifecycle: DataFrame) -> DataFrame:
    total = row_count(lifecycle)
    return (
        lifecycle.groupBy("n_overlapping_offers")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .withColumn("share", F.round(F.col("receipts") / total, 4))
    )


def gap_survival(gaps: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per gap value among non-overlapping receipts: count, count at or above it, share of all receipts."""
    total = row_count(lifecycle)
    counts = (
        gaps.where(F.col("n_overlapping_offers") == 0)
        .groupBy("days_between")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    # One row per distinct gap value: a small table, accumulated in one task.
    w = Window.orderBy(F.col("days_between").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative", F.sum("receipts").over(w).cast("long")).withColumn(
        "share", F.col("cumulative") / total
    )


def offer_funnel_by_offer(offers: DataFrame, lifecycle: DataFrame) -> DataFrame:
    per_offer = lifecycle.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("_receipts"),
        F.count("viewed_at").alias("_viewed"),
        F.count("completed_at").alias("_completed"),
    )
    joined = offers.select("offer_id", "offer_type").join(per_offer, "offer_id", "left")
    receipts = F.coalesce("_receipts", F.lit(0)).cast("long")
    viewed = F.coalesce("_viewed", F.lit(0)).cast("long")
    completed = F.coalesce("_completed", F.lit(0)).cast("long")
    return joined.select(
        "offer_id",
        "offer_type",
        receipts.alias("receipts"),
        viewed.alias("viewed"),
        completed.alias("completed"),
        F.try_divide(viewed.cast("double"), receipts).alias("view_rate"),
        F.try_divide(completed.cast("double"), receipts).alias("completion_rate"),
    )


def channel_funnel(offers: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Receipts, distinct accounts and view rate per sending channel."""
    flags = offers.select(
        "offer_id",
        F.filter(
            F.array(*[F.when(F.col(f"{c}_channel") == 1, F.lit(c)) for c in settings.CHANNELS]),
            lambda x: x.isNotNull(),
        ).alias("_channels"),
    )
    per_channel = (
        lifecycle.join(flags, "offer_id")
        .select("account_id", "viewed_at", F.explode("_channels").alias("channel"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("_receipts"),
            F.countDistinct("account_id").alias("_accounts"),
            F.count("viewed_at").alias("_viewed"),
        )
    )
    channels = lifecycle.sparkSession.createDataFrame([(c,) for c in settings.CHANNELS], "channel string")
    receipts = F.coalesce("_receipts", F.lit(0)).cast("long")
    viewed = F.coalesce("_viewed", F.lit(0)).cast("long")
    return channels.join(per_channel, "channel", "left").select(
        "channel",
        receipts.alias("receipts"),
        F.coalesce("_accounts", F.lit(0)).cast("long").alias("accounts"),
        viewed.alias("viewed"),
        F.try_divide(viewed.cast("double"), receipts).alias("view_rate"),
    )


def cohort_spend_summary(training: DataFrame) -> DataFrame:
    return training.groupBy("split", "is_offer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum(F.col("target").cast("decimal(18,2)")).cast("double").alias("target_total"),
        F.avg("target").alias("target_mean"),
    )


def train_test_sets(training: DataFrame) -> DataFrame:
    """Sizes of each split; the job fails if one account falls in both splits."""
    per_account = training.groupBy("account_id").agg(F.countDistinct("split").alias("_splits"))
    both = per_account.where(F.col("_splits") > 1).select(F.count(F.lit(1))).scalar()
    sizes = training.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("account_id").alias("accounts"),
        F.count(F.when(F.col("is_offer"), 1)).alias("treated_rows"),
        F.sum(F.col("target").cast("decimal(18,2)")).cast("double").alias("target_total"),
    )
    check = F.when(both > 0, F.raise_error(F.lit("an account falls in both splits"))).otherwise(F.lit(True))
    return sizes.where(check)


def offer_response_latency(offers: DataFrame, lifecycle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per catalogued offer: how fast receipts were viewed and completed.

    Days from receipt to the claimed view and to the claimed completion, as
    counts, means and approximate medians and 90th percentiles (rank error about
    1/accuracy of the count). Offers nobody received keep a row with zeros.
    """
    to_view = F.col("viewed_at") - F.col("received_at")
    to_complete = F.col("completed_at") - F.col("received_at")
    per_offer = lifecycle.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("_receipts"),
        F.count("viewed_at").alias("_viewed"),
        F.count("completed_at").alias("_completed"),
        F.avg(to_view).alias("mean_days_to_view"),
        F.percentile_approx(to_view, [0.5, 0.9], accuracy).alias("_qv"),
        F.avg(to_complete).alias("mean_days_to_complete"),
        F.percentile_approx(to_complete, [0.5, 0.9], accuracy).alias("_qc"),
    )
    joined = offers.select("offer_id", "offer_type").join(per_offer, "offer_id", "left")
    return joined.select(
        "offer_id",
        "offer_type",
        F.coalesce("_receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("_viewed", F.lit(0)).cast("long").alias("viewed"),
        F.coalesce("_completed", F.lit(0)).cast("long").alias("completed"),
        "mean_days_to_view",
        F.col("_qv")[0].alias("p50_days_to_view"),
        F.col("_qv")[1].alias("p90_days_to_view"),
        "mean_days_to_complete",
        F.col("_qc")[0].alias("p50_days_to_complete"),
        F.col("_qc")[1].alias("p90_days_to_complete"),
    )


def cohort_balance(training: DataFrame, features: list[str]) -> DataFrame:
    """Per split and cohort: rows, and per feature its mean and share of missing values.

    Large differences between the treated and control rows of a split flag
    cohorts that are not comparable before any model is fitted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in features:
        aggs += [
            F.avg(F.col(f).cast("double")).alias(f"{f}__mean"),
            F.avg(F.col(f).isNull().cast("double")).alias(f"{f}__missing"),
        ]
    wide = training.groupBy("split", "is_offer").agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__mean`, `{f}__missing`" for f in features)
    return wide.select(
        "split",
        "is_offer",
        "rows",
        F.expr(f"stack({len(features)}, {pairs}) as (feature, mean, missing_share)"),
    )
