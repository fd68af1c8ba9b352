"""The claim rules of the lifecycle, checked on worked cases and against a literal implementation."""

import random

import brute_force as bf
import helpers as h
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlens.operators import cohorts, lifecycle
from offerlens.operators.prepare import prepare_events, prepare_offers
from offerlens.sources import tables


def build(spark, spec, duration=7.0):
    return {
        r.received_at: r.asDict()
        for r in lifecycle.build_offer_lifecycle(h.events(spark, spec), h.offers(spark, {h.OFFER: duration})).collect()
    }


def test_same_instant(spark):
    row = build(spark, "R0 V0 C0")[0.0]
    assert (row["viewed_at"], row["completed_at"]) == (0.0, 0.0)


def test_closed_expiry(spark):
    assert build(spark, "R0 V7")[0.0]["viewed_at"] == 7.0
    assert build(spark, "R0 V7.25")[0.0]["viewed_at"] is None


def test_repeated_deliveries_count_once(spark):
    evs, offers = h.events(spark, "R0 R1 V2 C3"), h.offers(spark, {h.OFFER: 7.0})
    once, twice = (sorted(lifecycle.build_offer_lifecycle(rows, offers).collect()) for rows in (evs, evs.union(evs)))
    assert len(once) == 2 and once[1].view_transaction_id == 3 and once[0].view_transaction_id is None
    assert twice == once


def test_response_before_receipt_is_dropped(spark):
    assert build(spark, "V0 R1")[1.0]["viewed_at"] is None


def test_newest_live_receipt_wins_and_second_view_falls_back(spark):
    rows = build(spark, "R0 R2 V3")
    assert rows[2.0]["viewed_at"] == 3.0 and rows[0.0]["viewed_at"] is None
    rows = build(spark, "R0 R2 V3 V4")
    assert rows[2.0]["viewed_at"] == 3.0 and rows[0.0]["viewed_at"] == 4.0


def test_fallback_to_expired_receipt_is_dropped(spark):
    rows = build(spark, "R0 R6 V8 V9")
    assert rows[6.0]["viewed_at"] == 8.0 and rows[0.0]["viewed_at"] is None


def test_completion_needs_no_view(spark):
    row = build(spark, "R0 C1")[0.0]
    assert row["completed_at"] == 1.0 and row["viewed_at"] is None


def test_unknown_offer_has_no_row(spark):
    lc = lifecycle.build_offer_lifecycle(h.events(spark, "R0 V1", offer="zz"), h.offers(spark, {h.OFFER: 7.0}))
    assert lc.count() == 0


def test_touching_periods_do_not_overlap(spark):
    rows = build(spark, "R0 R7")
    assert [rows[0.0]["n_overlapping_offers"], rows[7.0]["n_overlapping_offers"]] == [0, 0]
    rows = build(spark, "R0 R6.75")
    assert [rows[0.0]["n_overlapping_offers"], rows[6.75]["n_overlapping_offers"]] == [1, 1]


def test_completion_shortens_the_active_period(spark):
    rows = build(spark, "R0 C1 R2")
    assert [rows[0.0]["n_overlapping_offers"], rows[2.0]["n_overlapping_offers"]] == [0, 0]


def test_large_ids_pass_unchanged(spark):
    # Made-up ids above 2^24 and 2^33, which a float cast would corrupt.
    evs = h.events(spark, "R0 V1").withColumn(
        "transaction_id", F.when(F.col("transaction_id") == 1, F.lit(16777217)).otherwise(F.lit(8589934593))
    )
    row = lifecycle.build_offer_lifecycle(evs, h.offers(spark, {h.OFFER: 7.0})).first()
    assert (row.transaction_id, row.view_transaction_id) == (16777217, 8589934593)


def treated(spark, spec, duration=7.0):
    lc = lifecycle.build_offer_lifecycle(h.events(spark, spec), h.offers(spark, {h.OFFER: duration}))
    return {r.transaction_id: r.offer_ended_at for r in cohorts.treated_cohort(lc).collect()}


def test_gap_boundary(spark):
    assert 1 in treated(spark, "R0 V1 R10 V11")
    assert 1 not in treated(spark, "R0 V1 R10 V10.75")


def test_late_view_counts_and_anchor_is_completion(spark):
    assert treated(spark, "R0 C1 V2") == {1: 1.0}


def test_horizon_caps_the_anchor(spark):
    assert treated(spark, "R18 V18") == {1: 25.0}
    assert treated(spark, "R19 V19") == {}


def test_only_next_receipt_counts(spark):
    # R(0) V(0) C(1) R(2) C(2.5) R(3) V(3): the next receipt R(2) is unviewed, so R(0)'s gap runs to 29.
    rows = build(spark, "R0 V0 C1 R2 C2.5 R3 V3")
    gaps = {
        r.received_at: r.days_between
        for r in cohorts.next_view_gap(
            lifecycle.build_offer_lifecycle(h.events(spark, "R0 V0 C1 R2 C2.5 R3 V3"), h.offers(spark, {h.OFFER: 7.0}))
        ).collect()
    }
    assert gaps[0.0] == 28.0
    assert rows[0.0]["n_overlapping_offers"] == 0


def compare_with_rules(spark, source_dir):
    events = prepare_events(tables.read_offer_events(spark, source_dir))
    offers = prepare_offers(tables.read_offer_catalog(spark, source_dir))
    expected = bf.lifecycle([r.asDict() for r in events.collect()], {r.offer_id: r.duration for r in offers.collect()})
    got = {r.transaction_id: r.asDict() for r in lifecycle.build_offer_lifecycle(events, offers).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k] == e, (k, got[k], e)


def test_matches_the_rules_on_the_odd_tables(spark, odd):
    compare_with_rules(spark, odd)


def test_matches_the_rules_on_sf001(spark, sf001):
    compare_with_rules(spark, sf001)


timelines = st.lists(
    st.tuples(st.sampled_from(["R", "V", "C"]), st.integers(min_value=0, max_value=40).map(lambda q: q / 4)),
    min_size=1,
    max_size=14,
)


@settings(max_examples=25, deadline=None)
@given(timelines, st.sampled_from([0.0, 1.0, 3.0, 7.0]))
def test_property_matches_the_rules(spark, timeline, duration):
    events = []
    for i, (kind, day) in enumerate(timeline, start=1):
        events.append(
            dict(
                transaction_id=i,
                account_id=h.ACCOUNT,
                event={"R": "offer received", "V": "offer viewed", "C": "offer completed"}[kind],
                offer_id=h.OFFER,
                time_since_test_start=day,
            )
        )
    spec = " ".join(f"{k}{d}" for k, d in timeline)
    expected = bf.lifecycle(events, {h.OFFER: duration})
    got = {
        r.transaction_id: r.asDict()
        for r in lifecycle.build_offer_lifecycle(h.events(spark, spec), h.offers(spark, {h.OFFER: duration})).collect()
    }
    assert got == {k: v for k, v in expected.items()}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    events = prepare_events(tables.read_offer_events(spark, sf001))
    offers = prepare_offers(tables.read_offer_catalog(spark, sf001))
    a = lifecycle.build_offer_lifecycle(events, offers)
    b = lifecycle.build_offer_lifecycle(events.repartition(3).orderBy(F.rand(7)), offers)
    assert sorted(a.collect()) == sorted(b.collect())


def test_plan_has_no_python_or_cartesian_step(spark, sf001):
    events = prepare_events(tables.read_offer_events(spark, sf001))
    offers = prepare_offers(tables.read_offer_catalog(spark, sf001))
    plan = lifecycle.build_offer_lifecycle(events, offers)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_receipts_are_shuffled_once_for_their_overlaps(spark):
    lc = lifecycle.build_offer_lifecycle(h.events(spark, "R0 V1 R2 C3"), h.offers(spark, {h.OFFER: 7.0}))
    assert lc._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
