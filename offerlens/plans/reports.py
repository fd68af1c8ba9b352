"""Audit and report jobs over the input folder and the stored lifecycle and training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.operators import audit, cohorts, evaluation, history, intervals
from offerlens.operators.lifecycle import active_period_end
from offerlens.operators.prepare import flatten_events
from offerlens.plans import core
from offerlens.sources import tables



def receipts() -> F.Column:
    return F.col("event") == settings.RECEIVED


def responses() -> F.Column:
    return F.col("event").isin(settings.VIEWED, settings.COMPLETED)


# Coverage and profile reports -----------------------------------------------


def offer_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct offer ids in the log, in the catalogue, in either and in both."""
    log = flatten_events(tables.read_offer_events(spark, source_dir)).select("offer_id")  # only distinct ids count
    catalogue = tables.read_offer_catalog(spark, source_dir).select(F.col("id").alias("offer_id"))
    return audit.key_coverage(log, catalogue, "offer_id", "in_events", "in_catalog", "offer_ids").select(
        "offer_ids", "in_events", "in_catalog", "in_both"
    )


def account_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts in the log, in the profiles, in either and in both."""
    log = tables.read_offer_events(spark, source_dir).select("account_id")
    profiles = tables.read_account_profiles(spark, source_dir).select(F.col("id").alias("account_id"))
    return audit.key_coverage(log, profiles, "account_id", "in_events", "in_profiles", "account_ids").select(
        "account_ids", "in_events", "in_profiles", "in_both"
    )


def registration_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest readable registration date."""
    return audit.registration_range(tables.read_account_profiles(spark, source_dir))


def age_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles per raw age, the unknown-age code included, in age order."""
    return audit.age_counts(tables.read_account_profiles(spark, source_dir)).select("age", "profiles", "position")


def gender_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles per gender value, missing gender as its own group."""
    return audit.gender_counts(tables.read_account_profiles(spark, source_dir))


def missingness_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles per combination of unknown age, missing limit and missing gender."""
    return audit.missingness_patterns(tables.read_account_profiles(spark, source_dir))


def profile_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with each known defect."""
    return audit.profile_quality_report(
        tables.read_account_profiles(spark, source_dir), tables.read_offer_events(spark, source_dir)
    )


# Event-log reports ----------------------------------------------------------


def event_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows with each known defect, counted before the lifecycle is built."""
    return audit.event_quality_report(
        tables.read_offer_events(spark, source_dir), tables.read_offer_catalog(spark, source_dir)
    )


def duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies agree."""
    return audit.duplicate_events(tables.read_offer_events(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: events, events logged over an hour late, and the largest delay."""
    return audit.late_arrivals(core.prepare_events(spark, source_dir))


def account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: event count, first and last event time."""
    return audit.account_activity(core.prepare_events(spark, source_dir))


def account_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily purchases and spend per purchasing account, idle days as zeros."""
    return audit.account_daily_spend(core.events_where(spark, source_dir, core.purchases()))


def approx_accounts_per_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and approximate distinct receiving accounts per offer id."""
    return audit.approx_accounts_per_offer(core.events_where(spark, source_dir, receipts()))


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase amount per day."""
    return audit.approx_spend_quantiles(core.events_where(spark, source_dir, core.purchases()))


def offers_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many accounts received each number of offers."""
    return audit.offers_per_account(core.events_where(spark, source_dir, receipts()))


def ordered_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue by offer type, then channel list, with positions."""
    return audit.ordered_catalogue(tables.read_offer_catalog(spark, source_dir))


def shuffled_preview(spark: SparkSession, source_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random preview of n events."""
    return audit.shuffled_preview(core.prepare_events(spark, source_dir), n, seed)


def spend_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchasing account's spend and descending percentile rank."""
    return evaluation.spend_percentile(core.events_where(spark, source_dir, core.purchases()))


def rank_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman correlation of credit limit and 30-day spend."""
    return evaluation.rank_correlation(
        evaluation.account_spend(core.events_where(spark, source_dir, core.purchases())),
        core.prepare_profiles(spark, source_dir),
    )


# Lifecycle reports ----------------------------------------------------------


def unmatched_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and completions that no receipt claimed."""
    return audit.unmatched_events(core.events_where(spark, source_dir, responses()), core.stored_lifecycle(spark, source_dir))


def attribution_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per non-purchase event kind: events, unclaimed events and their share of receipts."""
    events = core.events_where(spark, source_dir, F.col("event") != settings.PURCHASE)
    return audit.attribution_loss(events, core.stored_lifecycle(spark, source_dir))


def lifecycle_funnel(spark: SparkSession, source_dir: str, factor: float = 1.0) -> DataFrame:
    """Lifecycle rows per pattern of missing stages, with shares."""
    return audit.lifecycle_funnel(core.stored_lifecycle(spark, source_dir), factor)


def overlap_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycle receipts per number of overlapping offers."""
    return audit.overlap_distribution(core.stored_lifecycle(spark, source_dir))


def gap_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """For non-overlapping receipts, count and share with at least each gap."""
    lc = core.stored_lifecycle(spark, source_dir)
    return audit.gap_survival(cohorts.next_view_gap(lc), lc).select("days_between", "receipts", "cumulative", "share")


def offer_funnel_by_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogued offer: receipts, views, completions and rates."""
    return audit.offer_funnel_by_offer(core.prepare_offers(spark, source_dir), core.stored_lifecycle(spark, source_dir))


def channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sending channel: receipts, accounts reached and view rate."""
    return audit.channel_funnel(core.prepare_offers(spark, source_dir), core.stored_lifecycle(spark, source_dir))


# Training-table reports -----------------------------------------------------


def cohort_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows, accounts and forward spend per split and cohort."""
    return audit.cohort_spend_summary(core.stored_training_table(spark, source_dir))


def train_test_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sizes; fails if an account falls in both splits."""
    return audit.train_test_sets(core.stored_training_table(spark, source_dir))


def baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R² per split of the train-mean predictor."""
    return evaluation.baseline_metrics(core.stored_training_table(spark, source_dir))


def target_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training label per split in twenty equal-width bins."""
    return evaluation.target_histogram(core.stored_training_table(spark, source_dir))


# The whole audit --------------------------------------------------------------


def campaign_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit in one long table: (section, item, measure, value).

    Coverage, profile and event defects, distributions, matching loss, funnel,
    overlap, concurrency and gap reports, each flattened to text items and
    numeric values so they can be stored and compared run over run.
    """

    def long(section: str, df: DataFrame, item_cols: list[str], measures: list[str]) -> DataFrame:
        item = (
            F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in item_cols])
            if item_cols
            else F.lit("all")
        )
        pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
        return df.select(
            F.lit(section).alias("section"),
            item.alias("item"),
            F.expr(f"stack({len(measures)}, {pairs}) as (measure, value)"),
        )

    from offerlens.plans import core as c

    parts = [
        long("offer_key_coverage", offer_key_coverage(spark, source_dir), [], ["offer_ids", "in_events", "in_catalog", "in_both"]),
        long("account_key_coverage", account_key_coverage(spark, source_dir), [], ["account_ids", "in_events", "in_profiles", "in_both"]),
        long("profile_quality", profile_quality_report(spark, source_dir), ["problem"], ["rows"]),
        long("event_quality", event_quality_report(spark, source_dir), ["problem"], ["rows"]),
        long("age_counts", age_counts(spark, source_dir), ["age"], ["profiles"]),
        long("gender_counts", gender_counts(spark, source_dir), ["gender"], ["profiles"]),
        long(
            "missingness_patterns",
            missingness_patterns(spark, source_dir),
            ["age_unknown", "limit_missing", "gender_missing"],
            ["profiles"],
        ),
        long("offers_per_account", offers_per_account(spark, source_dir), ["n_offers"], ["accounts"]),
        long("attribution_loss", attribution_loss(spark, source_dir), ["event"], ["events", "unmatched", "share"]),
        long(
            "lifecycle_funnel",
            lifecycle_funnel(spark, source_dir),
            ["received_missing", "viewed_missing", "completed_missing"],
            ["receipts", "share"],
        ),
        long("overlap_distribution", overlap_distribution(spark, source_dir), ["n_overlapping_offers"], ["receipts", "share"]),
        long("peak_concurrency", c.peak_concurrency(spark, source_dir), ["max_n_offers"], ["accounts"]),
        long("gap_survival", gap_survival(spark, source_dir), ["days_between"], ["receipts", "cumulative", "share"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offer_response_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogued offer: days from receipt to the claimed view and completion."""
    return audit.offer_response_latency(core.prepare_offers(spark, source_dir), core.stored_lifecycle(spark, source_dir))


def cohort_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per split and cohort: profile feature means and missing shares."""
    return audit.cohort_balance(
        core.stored_training_table(spark, source_dir), ["age", "credit_card_limit", "account_age"]
    )


# Offers and what customers spend --------------------------------------------


def offer_cost_and_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogued offer, the rewards it paid out and what its recipients spent while it was live.

    Several live receipts of one offer are one period, so a purchase counts once per offer.
    """
    receipts = core.stored_lifecycle(spark, source_dir)
    completions = core.events_where(spark, source_dir, F.col("event") == settings.COMPLETED)
    rewards = completions.select(F.col("transaction_id").alias("comp_transaction_id"), "offer_reward")
    # Most receipts claimed nothing; only the others go through the join.
    claimed = receipts.where("comp_transaction_id is not null").join(rewards, "comp_transaction_id").groupBy("offer_id")
    paid = receipts.groupBy("offer_id").agg(F.count("*").alias("receipts")).join(
        claimed.agg(F.sum(F.col("offer_reward").cast("decimal(18,2)")).cast("double").alias("reward_total")), "offer_id", "left"
    )
    live = receipts.select("account_id", "offer_id", F.col("received_at").alias("lo"), active_period_end().alias("hi"))
    purchases = cohorts.purchases_of(core.deliveries_where(spark, source_dir, core.purchases()))
    spent = intervals.spend_in_periods(intervals.merged_periods(live, "account_id", "offer_id"), purchases, "offer_id")
    offers = core.prepare_offers(spark, source_dir).select("offer_id")
    return offers.join(paid, "offer_id", "left").join(spent, "offer_id", "left").select(
        "offer_id",
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("reward_total", F.lit(0.0)).alias("reward_total"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("target", F.lit(0.0)).alias("spend_total"),
    )


def history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every receipt, what its account had done before it, as model features that never look ahead."""
    purchases = cohorts.purchases_of(core.deliveries_where(spark, source_dir, core.purchases()))
    return history.history_features(core.stored_lifecycle(spark, source_dir), purchases)


def offer_spend_lift(spark: SparkSession, source_dir: str, exclude_accounts: tuple[str, ...] = ()) -> DataFrame:
    """Per send day and offer, how much more its recipients spent than customers sent nothing that day."""
    compared = F.col("account_id").isNotNull() & ~F.coalesce(F.col("account_id").isin(*exclude_accounts), F.lit(False))
    received = core.events_where(spark, source_dir, receipts() & compared)
    return history.offer_spend_lift(received, cohorts.purchases_of(core.events_where(spark, source_dir, core.purchases() & compared)))
