"""Interval joins, cohorts, spend windows, ranks and reports."""

import random

import brute_force as bf
import helpers as h
import pandas as pd
from pyspark.sql import functions as F

from offerlens.operators import audit, cohorts, evaluation, intervals, ranking
from offerlens.plans import core, reports


def test_overlap_counts_and_pairs_match_brute_force(spark):
    rng = random.Random(3)
    periods = []
    tid = 0
    for acct in ["a", "b", "c"]:
        for _ in range(25):
            tid += 1
            s = rng.randint(0, 40) / 4
            e = s + rng.choice([0, 0, 0.25, 1, 3, 7])
            periods.append((acct, tid, s, e))
    df = spark.createDataFrame(periods, "account_id string, transaction_id bigint, start double, end double")
    pairs = bf.overlap_pairs(periods)
    counts = {r.transaction_id: r.n_overlapping_offers for r in intervals.overlap_counts(df).collect()}
    for _, t, _, _ in periods:
        assert counts[t] == sum(1 for a, _ in pairs if a == t)
    for most in (0, 25, 1000):  # all, some or none of the accounts are busy
        by_account = intervals.overlap_counts_by_account(df.where("account_id <> 'c' or transaction_id % 2 = 0 or start < 5"), most=most)
        kept = {r.transaction_id: r.n_overlapping_offers for r in by_account.collect()}
        assert kept == {t: sum(1 for a, b in pairs if a == t and b in kept) for t in kept} and len(kept) >= 50
    got_pairs = {(r.transaction_id, r.other_transaction_id) for r in intervals.overlap_pairs(df).collect()}
    assert got_pairs == pairs


def test_spend_window_is_closed(spark):
    anchors = spark.createDataFrame([(100, "a1", 7.0)], "transaction_id bigint, account_id string, offer_ended_at double")
    purchases = h.events(spark, "P6.75 P7 P11 P11.25").select("account_id", "time_since_test_start", "transaction_amount")
    row = intervals.window_spend(anchors, purchases).first()
    assert (row.purchases, row.target) == (2, 2.0)


def test_repeated_deliveries_of_purchases_count_once(spark):
    anchors = spark.createDataFrame([(100, "a1", 7.0)], "transaction_id bigint, account_id string, offer_ended_at double")
    evs = h.events(spark, "P7 P7 P8 P11.25")
    row = intervals.window_spend(anchors, cohorts.purchases_of(evs.union(evs))).first()
    assert (row.purchases, row.target) == (3, 3.0)


def test_control_grain(spark):
    evs = h.events(spark, "P1 P2 P4.5 R5")
    control = cohorts.control_cohort(evs)
    assert control.count() == 3
    spend = cohorts.forward_spend(control.select(*cohorts.COHORT_COLUMNS), evs)
    assert sorted(r.target for r in spend.collect()) == [2.0, 2.0, 2.0]


def test_control_exposure_is_a_case_sensitive_substring(spark):
    evs = h.events(spark, "P1 P2").unionByName(
        h.events(spark, "P1", account="b", start_id=10).withColumn("event", F.lit("Offer Viewed"))
    ).unionByName(h.events(spark, "P1", account="c", start_id=20).withColumn("event", F.lit("offer_viewed")))
    accounts = {r.account_id for r in cohorts.control_cohort(evs).collect()}
    assert accounts == {"a1", "b"}


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 5.0), ("c", 5.0), ("d", 1.0)], "account_id string, spend double")
    n = audit.row_count(df)
    got = {r.account_id: r.pct for r in ranking.average_rank(df, "spend", True, "r").select("account_id", (F.col("r") / n).alias("pct")).collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0}


def test_global_running_sum_balances_heavy_ties(spark):
    rows = [(i, 1.0 if i % 3 else float(i % 7), 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "transaction_id bigint, score double, w double")
    out = ranking.global_running_sum(df, [("score", True), ("transaction_id", False)], "w", "cum")
    pdf = pd.DataFrame(rows, columns=["transaction_id", "score", "w"]).sort_values(["score", "transaction_id"], ascending=[False, True])
    pdf["cum"] = pdf["w"].cumsum()
    expected = dict(zip(pdf.transaction_id, pdf.cum))
    assert {r.transaction_id: r.cum for r in out.collect()} == expected


def test_spearman_matches_pandas(spark):
    rng = random.Random(5)
    rows = [(i, float(rng.randint(0, 20)), float(rng.randint(0, 50))) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    got = ranking.spearman(df, "x", "y").first().spearman
    pdf = pd.DataFrame(rows, columns=["id", "x", "y"])
    expected = pdf["x"].rank().corr(pdf["y"].rank())
    assert abs(got - expected) < 1e-9


def test_spearman_of_constant_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 3.0)], "id bigint, x double, y double")
    assert ranking.spearman(df, "x", "y").first().spearman is None


def test_histogram_counts_sum_to_rows(spark):
    df = spark.createDataFrame([("train", float(v)) for v in range(41)] + [("test", 3.0)], "split string, target double")
    hist = {(r.split, r.bin): r.rows for r in evaluation.target_histogram(df).collect()}
    assert sum(v for (s, _), v in hist.items() if s == "train") == 41
    assert hist[("train", 19)] == 3 and hist[("test", 0)] == 1 and len(hist) == 40


def test_gain_curve_is_monotone_and_totals(spark, sf001):
    training = core.stored_training_table(spark, sf001)
    treated = evaluation.random_score(training.where("is_offer"))
    curve = evaluation.gain_curve(treated, {"random": "random_score"}).toPandas()
    curve = curve.sort_values("pct_population")
    total = treated.agg(F.sum("target")).first()[0]
    assert abs(curve.cumulative_target.iloc[-1] - total) < 1e-6
    assert (curve.cumulative_target.diff().dropna() >= -1e-9).all()


def test_report_invariants(spark, sf001):
    lc = core.stored_lifecycle(spark, sf001)
    n = lc.count()
    assert reports.lifecycle_funnel(spark, sf001).agg(F.sum("receipts")).first()[0] == n
    dist = reports.overlap_distribution(spark, sf001).collect()
    assert sum(r.receipts for r in dist) == n
    assert sum(r.receipts * r.n_overlapping_offers for r in dist) % 2 == 0
    cov = reports.account_key_coverage(spark, sf001).first()
    assert cov.in_events + cov.in_profiles - cov.in_both == cov.account_ids
    loss = {r.event: r for r in reports.attribution_loss(spark, sf001).collect()}
    claimed_views = lc.where("viewed_at is not null").count()
    assert loss["offer viewed"].events == claimed_views + loss["offer viewed"].unmatched
    splits = reports.train_test_sets(spark, sf001).collect()
    assert sum(r.rows for r in splits) == core.stored_training_table(spark, sf001).count()
    gaps = reports.gap_survival(spark, sf001).orderBy("days_between").collect()
    assert gaps[0].cumulative == lc.where("n_overlapping_offers = 0").count()


def test_peak_concurrency_covers_every_spine_account(spark, sf001):
    spine = core.daily_spine(spark, sf001)
    peaks = core.peak_concurrency(spark, sf001)
    assert peaks.agg(F.sum("accounts")).first()[0] == spine.select("account_id").distinct().count()


def test_approximate_reports_meet_their_bounds(spark, sf001):
    events = core.prepare_events(spark, sf001)
    exact = {
        r.offer_id: r.n
        for r in events.where("event = 'offer received' and account_id is not null and offer_id is not null")
        .groupBy("offer_id").agg(F.countDistinct("account_id").alias("n")).collect()
    }
    for r in reports.approx_accounts_per_offer(spark, sf001).collect():
        assert abs(r.accounts_approx - exact[r.offer_id]) <= 0.05 * exact[r.offer_id]
        assert r.accounts_approx <= r.receipts
    for r in reports.approx_spend_quantiles(spark, sf001).collect():
        assert r.p50 <= r.p90 <= r.p99


def test_shuffled_preview_is_repeatable(spark, sf001):
    a = [r.transaction_id for r in reports.shuffled_preview(spark, sf001, n=10, seed=1).collect()]
    b = [r.transaction_id for r in reports.shuffled_preview(spark, sf001, n=10, seed=1).collect()]
    c = [r.transaction_id for r in reports.shuffled_preview(spark, sf001, n=10, seed=2).collect()]
    assert a == b and len(a) == 10 and a != c


def test_control_can_keep_one_row_per_account(spark):
    evs = h.events(spark, "P1 P2 P4.5 R5")
    rows = cohorts.control_cohort(evs, one_per_account=True).collect()
    assert [r.transaction_id for r in rows] == [1]


def test_grouped_spearman_matches_pandas(spark):
    rng = random.Random(9)
    rows = [(i, "train" if i % 3 else "test", float(rng.randint(0, 15)), float(rng.randint(0, 40))) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, split string, x double, y double")
    got = {r.split: r.spearman for r in ranking.spearman(df, "x", "y", group=["split"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "split", "x", "y"])
    for split, part in pdf.groupby("split"):
        assert abs(got[split] - part["x"].rank().corr(part["y"].rank())) < 1e-9


def test_response_latency_agrees_with_the_lifecycle(spark, sf001):
    lc = core.stored_lifecycle(spark, sf001).toPandas()
    got = {r.offer_id: r for r in reports.offer_response_latency(spark, sf001).collect()}
    assert sum(r.receipts for r in got.values()) == len(lc)
    for offer, part in lc.groupby("offer_id"):
        r = got[offer]
        assert r.viewed == part.viewed_at.notna().sum()
        days = (part.viewed_at - part.received_at).dropna()
        if len(days):
            assert abs(r.mean_days_to_view - days.mean()) < 1e-9
            assert days.min() <= r.p50_days_to_view <= r.p90_days_to_view <= days.max()


def test_training_table_keeps_zero_spend_rows_on_request(spark):
    evs = h.events(spark, "R0 V1 P20")
    offers = h.offers(spark, {h.OFFER: 7.0})
    from offerlens.operators import lifecycle as lc_ops

    lc = lc_ops.build_offer_lifecycle(evs, offers)
    rows = cohorts.cohort_rows(cohorts.treated_cohort(lc), cohorts.control_cohort(evs))
    profiles = spark.createDataFrame([("a1", 30, 1000.0, "F", 10)], "account_id string, age bigint, credit_card_limit double, gender string, account_age int")
    assert cohorts.assemble_training_table(rows, evs, profiles, offers).count() == 0
    kept = cohorts.assemble_training_table(rows, evs, profiles, offers, keep_zero_spend=True).collect()
    assert [(r.transaction_id, r.target) for r in kept] == [(1, 0.0)]


def test_training_plan_has_no_cartesian_or_python_step(spark, sf001):
    plan = core.build_training_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_cohort_balance_matches_the_training_table(spark, sf001):
    training = core.stored_training_table(spark, sf001).toPandas()
    got = {(r.split, r.is_offer, r.feature): r for r in reports.cohort_balance(spark, sf001).collect()}
    for (split, is_offer), part in training.groupby(["split", "is_offer"]):
        r = got[(split, bool(is_offer), "age")]
        assert r.rows == len(part)
        assert abs(r.missing_share - part.age.isna().mean()) < 1e-12
        assert abs(r.mean - part.age.dropna().mean()) < 1e-9


def test_peak_without_filling_equals_peak_over_the_filled_calendar(spark, odd):
    spine_peaks = {
        r.account_id: r.m
        for r in core.daily_spine(spark, odd).groupBy("account_id").agg(F.max("n_offers").alias("m")).collect()
    }
    profile_ids = spark.read.parquet(f"{odd}/account_profiles.parquet").select(F.col("id").alias("account_id"))
    direct = {
        r.account_id: r.max_n_offers
        for r in intervals.peak_live_offers(core.expiry_events(spark, odd), profile_ids).collect()
    }
    assert direct == spine_peaks
