"""Stored tables follow their input; JSON exports without ids keep all their rows; metrics with gaps."""

import json
from pathlib import Path

import pandas as pd
import pytest

from offerlens.operators import evaluation, prepare
from offerlens.plans import core, reports
from offerlens.sources import schemas, tables


def test_stored_tables_follow_the_input(spark, tiny, scratch):
    for name in ("offer_catalog", "account_profiles", "offer_events"):
        rows = spark.read.parquet(f"{tiny}/{name}.parquet")
        (rows.where("event_id % 2 = 0") if name == "offer_events" else rows).write.parquet(f"{scratch}/{name}.parquet")
    receipts = lambda: {r["offers"] if "offers" in r else r["receipts"] for r in reports.lifecycle_funnel(spark, scratch).collect()}
    before, rows_before = receipts(), core.stored_training_table(spark, scratch).count()
    tables.write_table(spark.read.parquet(f"{tiny}/offer_events.parquet"), f"{scratch}/offer_events.parquet")
    assert receipts() != before
    assert core.stored_lifecycle(spark, scratch).count() == core.build_lifecycle(spark, tiny).count()
    assert core.stored_training_table(spark, scratch).count() == core.build_training_table(spark, tiny).count() != rows_before


def test_json_exports(spark, scratch):
    event = {"account_id": "a", "event": "transaction", "time_since_test_start": 1.5, "value": {"amount": 2.0}}
    exports = {
        "events": [event, event, event | {"account_id": "b"}, event | {"event_id": 7}, {"event": "offer received", "value": {"offer id": "o"}}],
        "offers": [{"id": "o", "offer_type": "bogo", "channels": ["web"], "duration": 3.0, "min_value": 5, "discount_value": 5}],
        "profiles": [{"id": "a", "age": 118, "registered_on": "20180101"}, {"id": "b", "age": 30, "registered_on": "x", "gender": "F"}],
    }
    for name, rows in exports.items():
        with open(f"{scratch}/{name}.json", "w") as out:
            out.write("\n".join(map(json.dumps, rows)))
    events = prepare.prepare_events(tables.read_events_json(spark, f"{scratch}/events.json")).collect()
    assert len(events) == 5 and 7 in {row.transaction_id for row in events}
    assert prepare.prepare_offers(tables.read_offers_json(spark, f"{scratch}/offers.json")).first().web_channel == 1
    profiles = {row.account_id: row for row in prepare.prepare_profiles(tables.read_profiles_json(spark, f"{scratch}/profiles.json")).collect()}
    assert profiles["a"].age is None and profiles["a"].account_age == 365 and profiles["b"].account_age is None


def test_loaded_events_are_searched_for_copies_only_if_they_have_ids(spark, scratch):
    event = {"account_id": "a", "event": "transaction", "time_since_test_start": 1.5, "value": {"amount": 2.0}}
    for name, rows in {"made": [event] * 3 + [event | {"account_id": "b"}], "given": [event, event, event | {"event_id": 7}, event | {"event_id": 7}]}.items():
        exports = Path(scratch) / name
        exports.mkdir()
        (exports / "events.json").write_text("\n".join(map(json.dumps, rows)))
        (exports / "offers.json").write_text('{"id": "o"}')
        (exports / "profiles.json").write_text('{"id": "a"}')
        loaded = core.load_exports(spark, str(exports), f"{scratch}/{name}-tables")
        assert ("Exchange" in loaded._jdf.queryExecution().executedPlan().toString()) == (name == "given")
        ids = [row.transaction_id for row in loaded.collect()]
        assert len(ids) == len(set(ids)) == (4 if name == "made" else 3)


def test_events_whose_hashes_agree_get_different_ids(spark, monkeypatch):
    rows = [(2**57 if i == 0 else None, f"a{i % 20}", "transaction", float(i % 3), (None, None, 2.0, None), None) for i in range(200)]
    events = spark.createDataFrame(rows, schemas.OFFER_EVENTS)
    monkeypatch.setattr(prepare, "_SAME_HASH_BITS", 58)  # leaves 5 bits of each hash
    first, second = (sorted(r.event_id for r in prepare.assign_event_ids(table).collect()) for table in (events, events.repartition(5)))
    assert first == second and len(set(first)) == 200 and 2**57 in first and first[0] >= 0


def test_rank_correlation_leaves_out_rows_without_a_label(spark):
    rows = [("train", None if i % 7 == 0 else float(i * 13 % 10), float(i * i % 23)) for i in range(40)] + [("test", None, 1.0)]
    frame = spark.createDataFrame(rows, "split string, target double, prediction double")
    found = {row.split: row for row in evaluation.regression_metrics(frame).collect()}
    train = pd.DataFrame(rows[:40], columns=["split", "target", "prediction"]).dropna()
    assert found["train"].spearman == pytest.approx(train.target.rank().corr(train.prediction.rank()))
    assert found["test"].rows == 1 and found["test"].spearman is None
