"""Jobs on what offers cost and bring, against literal versions over a made-up campaign.

The campaign is random and dirty: ties, repeated deliveries, null accounts and amounts,
offers that the catalogue lacks and receipts of one offer that are live at once.
"""

import json
import math
import random
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.plans import core, modeling, reports
from offerlens.sources import schemas, tables

DAYS = [0.0, 0.5, 2.0, 3.25, 5.0, 7.0, 9.5, 12.0, 14.0, 20.0, 26.0, 29.5]


def event(number, account, kind, day, offer=None, amount=None, reward=None):
    value = {"offer id": offer if number % 3 else None, "offer_id": offer, "amount": amount, "reward": reward}
    return {"event_id": number, "account_id": account, "event": kind, "time_since_test_start": day, "value": value, "logged_at": None}


@pytest.fixture(scope="module")
def campaign():
    draw = random.Random(21)
    accounts = [f"a{i}" for i in range(40)] + [None]
    log = []
    for number in range(1500):
        kind = draw.choice([settings.RECEIVED, settings.VIEWED, settings.COMPLETED, settings.PURCHASE, settings.PURCHASE, "Offer Viewed"])
        account, day = draw.choice(accounts), draw.choice(DAYS)
        if kind == settings.PURCHASE:
            log.append(event(number, account, kind, day, amount=draw.choice([None, 1.25, 10.0, 33.33])))
        else:
            log.append(event(number, account, kind, day, draw.choice(["o1", "o2", "o3", "gone", None]), reward=draw.choice([None, 2.0, 5.0]) if kind == settings.COMPLETED else None))
    early = [event(2000 + i, f"a{40 + i % 5}" if i % 3 else f"c{i}", settings.PURCHASE, draw.choice(DAYS[:4]), amount=float(i % 40)) for i in range(120)]
    return log + early  # customers without offers, for the control rows of the model


@pytest.fixture(scope="module")
def folder(spark, campaign, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("campaign"))
    offers = [("o1", "bogo", ["web"], 7.0, 5, 5), ("o2", "discount", ["email"], 3.0, 10, 2), ("o3", "informational", None, 4.0, 0, 0), ("o4", "bogo", [], 5.0, 1, 1)]
    profiles = [(f"a{i}", 20 + i if i % 5 else 118, None if i % 7 == 0 else 1000.0 * i, "F", "20180101") for i in range(45)]
    spark.createDataFrame(offers + offers[:1], schemas.OFFER_CATALOG).write.parquet(f"{out}/offer_catalog.parquet")
    spark.createDataFrame(profiles + profiles[:2], schemas.ACCOUNT_PROFILES).write.parquet(f"{out}/account_profiles.parquet")
    spark.createDataFrame(campaign + campaign[:50], schemas.OFFER_EVENTS).write.parquet(f"{out}/offer_events.parquet")
    return out


@pytest.fixture(scope="module")
def receipts(spark, folder):
    return core.stored_lifecycle(spark, folder).collect()


def purchases(campaign, account):
    return [e for e in campaign if e["event"] == settings.PURCHASE and e["account_id"] == account and account is not None]


def test_cost_and_spend_of_offers(spark, folder, campaign, receipts):
    rewards = {e["event_id"]: e["value"]["reward"] or 0 for e in campaign}
    wanted = {}
    for offer in ("o1", "o2", "o3", "o4"):
        own = [r for r in receipts if r.offer_id == offer]
        bought = {}
        for r in own:
            end = min(r.ended_at, r.completed_at if r.completed_at is not None else math.inf)
            bought |= {e["event_id"]: e["value"]["amount"] or 0 for e in purchases(campaign, r.account_id) if r.received_at <= e["time_since_test_start"] <= end}
        wanted[offer] = (len(own), sum(rewards[r.comp_transaction_id] for r in own if r.comp_transaction_id is not None), len(bought), pytest.approx(sum(bought.values())))
    assert {r.offer_id: tuple(r)[1:] for r in reports.offer_cost_and_spend(spark, folder).collect()} == wanted


def test_history_counts_only_what_came_before(spark, folder, campaign, receipts):
    got = {r.transaction_id: r for r in reports.history_features(spark, folder).collect()}
    assert len(got) == len(receipts)
    for r in receipts:
        earlier = [e for e in purchases(campaign, r.account_id) if e["time_since_test_start"] < r.received_at]
        others = [o for o in receipts if o.account_id == r.account_id]
        before = lambda name: sum(o[name] is not None and o[name] < r.received_at for o in others)
        found = got[r.transaction_id]
        assert (found.earlier_purchases, found.earlier_receipts, found.earlier_views, found.earlier_completions) == (len(earlier), before("received_at"), before("viewed_at"), before("completed_at"))
        assert found.earlier_spend == pytest.approx(sum(e["value"]["amount"] or 0 for e in earlier))
        assert found.days_since_purchase == (r.received_at - max(e["time_since_test_start"] for e in earlier) if earlier else None)


def test_training_rows_of_a_log_with_repeated_deliveries(spark, folder):
    clean, offers, profiles = core.prepare_events(spark, folder), core.prepare_offers(spark, folder), core.prepare_profiles(spark, folder)
    once, twice = (sorted(map(str, core.training_rows(log, profiles, offers).collect())) for log in (clean, clean.union(clean)))
    assert once == twice and any("is_offer=False" in row for row in once)


def test_spend_lift_of_offers(spark, folder, campaign):
    sent = {(e["account_id"], e["value"]["offer_id"], math.floor(e["time_since_test_start"])) for e in campaign if e["event"] == settings.RECEIVED and e["account_id"] not in (None, "a3")}
    accounts = {a for a, _, _ in sent}
    spend = lambda a, day: sum(e["value"]["amount"] or 0 for e in purchases(campaign, a) if day <= e["time_since_test_start"] <= day + 4)
    got = {(r.day, r.offer_id): r for r in reports.offer_spend_lift(spark, folder, exclude_accounts=("a3",)).collect()}
    assert got.keys() == {(day, offer) for _, offer, day in sent if offer}
    for (day, offer), r in got.items():
        ours = [spend(a, day) for a in accounts if (a, offer, day) in sent]
        rest = [spend(a, day) for a in accounts if not any((a, o, day) in sent for o in ("o1", "o2", "o3", "gone", None))]
        assert (r.sent_accounts, r.unsent_accounts) == (len(ours), len(rest))
        assert r.sent_spend == pytest.approx(mean(ours)) and r.unsent_spend == (pytest.approx(mean(rest)) if rest else None)
        error = math.sqrt(variance(ours) / len(ours) + variance(rest) / len(rest)) if len(ours) > 1 and len(rest) > 1 else None
        assert r.standard_error == (pytest.approx(error, abs=1e-6) if error is not None else None)


def test_history_of_one_account_equals_its_part_of_the_whole(spark, folder, receipts):
    whole = core.account_offer_history(spark, folder).collect()
    by_id = {r.transaction_id: r for r in receipts}
    assert len(whole) == len(receipts)
    for account in {r.account_id for r in receipts}:
        rows = sorted((r for r in whole if r.account_id == account), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert [r.transaction_id for r in rows] == [r.transaction_id for r in sorted((r for r in receipts if r.account_id == account), key=lambda r: (r.received_at, r.transaction_id))]
    assert all(r[name] == by_id[r.transaction_id][name] for r in whole for name in ("offer_id", "viewed_at", "comp_transaction_id", "n_overlapping_offers"))
    lookup = core.account_offer_history(spark, folder, "a7")
    assert sorted(map(tuple, lookup.collect())) == sorted(tuple(r) for r in whole if r.account_id == "a7")
    assert len(lookup.inputFiles()) and "PartitionFilters: [isnotnull(bucket" in lookup._jdf.queryExecution().toString()
    assert core.account_offer_history(spark, folder, " a7").collect() == []


def test_every_offer_is_ranked_for_every_account(spark, folder):
    ranked = modeling.rank_next_offers(spark, folder)
    rows = ranked.collect()
    assert len(rows) == 45 * 4 and len({(r.account_id, r.offer_id) for r in rows}) == len(rows)
    for account in {r.account_id for r in rows}:
        own = sorted((r for r in rows if r.account_id == account), key=lambda r: (-r.prediction, r.offer_id))
        assert [r["rank"] for r in own] == [1, 2, 3, 4]


def test_refresh_equals_a_full_rebuild(spark, folder, campaign, tmp_path):
    draw = random.Random(4)
    late = [event(9000 + i, f"a{draw.randrange(12)}", settings.PURCHASE, draw.choice(DAYS), amount=50.0) for i in range(40)]
    late += [event(9100, "new", settings.PURCHASE, 0.5, amount=3.0), event(9101, "a1", settings.VIEWED, 5.0, "o1"), event(9102, None, settings.PURCHASE, 1.0, amount=1.0)]
    lines = [json.dumps(e | {"logged_at": "2019-02-01T10:00:00Z"}) for e in late + campaign[:20]] + ['{"event_id": 1', ""]
    drops = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], schemas.EVENT_DROPS)
    drops.write.parquet(f"{folder}/event_drops.parquet")
    changes = {r.transaction_id: r for r in core.refresh_training_table(spark, folder).collect()}

    before = {r.transaction_id: r for r in core.stored_training_table(spark, folder).collect()}
    merged = str(tmp_path / "merged")
    for name in ("offer_catalog", "account_profiles", "event_drops"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{merged}/{name}.parquet")
    tables.read_offer_events(spark, folder).unionByName(spark.createDataFrame(late, schemas.OFFER_EVENTS)).write.parquet(f"{merged}/offer_events.parquet")
    after = {r.transaction_id: r for r in core.training_table(spark, merged).collect()}

    differ = lambda a, b: a is None or b is None or a.offer_ended_at != b.offer_ended_at or (a.target is None) != (b.target is None) or abs((a.target or 0) - (b.target or 0)) > 0.005
    assert changes.keys() == {i for i in before.keys() | after.keys() if differ(before.get(i), after.get(i))}
    kinds = [r.change for r in changes.values()]
    assert len(before) + kinds.count("added") - kinds.count("removed") == len(after) and kinds.count("revised") > 0 and kinds.count("added") > 0
    stored = tables.read_table(spark, core.sess.table_path(spark, folder, core.REFRESHED_TABLE))
    assert sorted(map(str, stored.collect())) == sorted(map(str, after.values()))
    assert core.refresh_training_table(spark, merged).collect() == []


def test_exports_in_another_order_and_other_files_give_the_same_rows(spark, folder, campaign, tmp_path):
    records = [{k: v for k, v in e.items() if k not in ("event_id", "logged_at") and v is not None} for e in campaign]
    records += [{"account_id": " Zoë \t", "event": "transaction ", "time_since_test_start": 1.0, "value": {"amount": 0.1}}] * 3
    results = []
    for number, parts in enumerate((1, 4)):
        exports = tmp_path / f"exports{number}"
        (exports / "events.json").mkdir(parents=True)
        random.Random(number).shuffle(records)
        for part in range(parts):
            (exports / "events.json" / f"{part}.json").write_text("\n".join(json.dumps(r, ensure_ascii=part % 2 == 0) for r in records[part::parts]), encoding="utf-8")
        tables.read_offer_catalog(spark, folder).write.json(str(exports / "offers.json"))
        tables.read_account_profiles(spark, folder).write.json(str(exports / "profiles.json"))
        target = str(tmp_path / f"loaded{number}")
        results.append(sorted(map(str, core.load_exports(spark, str(exports), target).collect())))
        assert sorted(map(str, core.prepare_profiles(spark, target).collect())) == sorted(map(str, core.prepare_profiles(spark, folder).collect()))
        assert sorted(map(str, core.prepare_offers(spark, target).collect())) == sorted(map(str, core.prepare_offers(spark, folder).collect()))
    assert results[0] == results[1] and len(results[0]) == len(records)
    loaded = core.prepare_events(spark, target)
    assert loaded.select("transaction_id").distinct().count() == len(records) and loaded.where("transaction_id is null").count() == 0
    plain = lambda rows: sorted(map(str, rows.drop("transaction_id", "logged_at").where(~F.col("event").endswith(" ")).collect()))
    assert plain(loaded) == plain(core.prepare_events(spark, folder))
    assert [r.account_id for r in loaded.where(F.col("event").endswith(" ")).collect()] == [" Zoë \t"] * 3


def test_training_rows_of_a_hand_worked_campaign(spark):
    offers = spark.createDataFrame([("o1", "bogo", 5.0, 10, 3, 1, 0, 1, 0)], "offer_id string, offer_type string, duration double, min_value long, discount_value long, web_channel int, mobile_channel int, email_channel int, social_channel int")
    profiles = spark.createDataFrame([("a", 40, 1000.0, "F", 365), ("b", None, None, None, None)], "account_id string, age long, credit_card_limit double, gender string, account_age int")
    kind = {"R": settings.RECEIVED, "V": settings.VIEWED, "P": settings.PURCHASE}
    log = [
        (1, "a", "R", 0.0, "o1", None), (2, "a", "V", 1.0, "o1", None),  # expires on day 5, followed by quiet days
        (3, "a", "P", 4.9, None, 50.0), (4, "a", "P", 5.0, None, 10.0), (5, "a", "P", 9.0, None, 2.5), (6, "a", "P", 9.1, None, 99.0),
        (7, "b", "P", 0.5, None, None),  # a purchase without an amount: the target is unknown
        (8, "c", "P", 2.0, None, 3.0), (9, "c", "P", 4.5, None, 7.0),  # two early events, both counted from day 0
        (10, "d", "R", 6.0, "o1", None), (11, "d", "P", 7.0, None, 1.0),  # never viewed
    ]
    events = spark.createDataFrame([(i, a, kind[k], t, o, amount, None, None) for i, a, k, t, o, amount in log], schemas.PREPARED_EVENTS)
    got = {r.transaction_id: r for r in core.training_rows(events, profiles, offers).collect()}
    offer, none = (3, 5.0, 10, "bogo", 1, 0, 1, 0), (None,) * 8
    split = {a: "train" if abs(math.fmod(h, 100)) < 70 else "test" for a, h in spark.createDataFrame([(a,) for a in "abc"], "a string").select("a", F.hash("a")).collect()}
    assert {i: tuple(r) for i, r in got.items()} == {
        1: ("o1", "a", 1, True, 5.0, 12.5, 0.0, 40, 1000.0, "F", 365, *offer, split["a"]),
        7: (None, "b", 7, False, 0.0, None, 0.5, None, None, None, None, *none, split["b"]),
        8: (None, "c", 8, False, 0.0, 3.0, 2.0, None, None, None, None, *none, split["c"]),
        9: (None, "c", 9, False, 0.0, 3.0, 4.5, None, None, None, None, *none, split["c"]),
    }


def test_scores_and_comparison_agree(spark, folder):
    compared = {(r.model, r.split): r for r in modeling.compare_feature_sets(spark, folder, n_trees=3).collect()}
    assert compared.keys() == {(model, split) for model in ("customer", "baseline", "tuned") for split in ("train", "test")}
    scored = modeling.score_rows(spark, folder).collect()
    assert len(scored) == core.stored_training_table(spark, folder).count()
    for (model, split), r in compared.items():
        own = [row for row in scored if row.split == split]
        column = {"baseline": "prediction", "customer": "prediction_customer"}.get(model)
        assert r.rows == len(own)
        if column:
            pairs = [(row.target, row[column]) for row in own if row.target is not None]
            errors, about = sum((t - p) ** 2 for t, p in pairs), mean(t for t, _ in pairs)
            assert r.rmse == pytest.approx(math.sqrt(errors / len(pairs)))
            assert r.r2 == pytest.approx(1 - errors / sum((t - about) ** 2 for t, _ in pairs))


def test_completions_are_predicted_from_the_train_split(spark, folder, receipts):
    rows = modeling.predict_completions(spark, folder).collect()
    wanted = {r.transaction_id: r.completed_at is not None for r in receipts if r.offer_id in ("o1", "o2") and r.ended_at <= 30}
    assert {r.transaction_id: r.completed for r in rows} == wanted
    assert all(0 <= r.probability <= 1 for r in rows)
    train = [r for r in rows if r.split == "train"]
    share = mean(r.completed for r in train)
    assert mean((r.completed - r.probability) ** 2 for r in train) <= mean((r.completed - share) ** 2 for r in train)
