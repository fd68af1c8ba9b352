"""Cleaning of catalogue, profiles and event log."""

import pytest
from pyspark.sql import functions as F

from offerlens.operators import prepare
from offerlens.plans import core
from offerlens.sources import schemas


def catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.OFFER_CATALOG)


def test_channel_flags(spark):
    rows = [
        ("a", "bogo", ["web", "email"], 7.0, 5, 5),
        ("b", "discount", None, 7.0, 5, 5),
        ("c", "informational", [], 3.0, 0, 0),
        ("d", "discount", ["email", "mobile", "email", None], 7.0, 5, 5),
        ("a", "bogo", ["web", "email"], 7.0, 5, 5),
    ]
    got = {r.offer_id: r for r in prepare.prepare_offers(catalog(spark, rows)).collect()}
    assert len(got) == 4
    assert (got["a"].web_channel, got["a"].mobile_channel, got["a"].email_channel) == (1, 0, 1)
    assert got["b"].web_channel is None and got["b"].social_channel is None
    assert (got["c"].web_channel, got["c"].email_channel) == (0, 0)
    assert (got["d"].email_channel, got["d"].web_channel) == (1, 0)


def test_conflicting_catalogue_rows_fail(spark):
    rows = [("a", "bogo", ["web"], 7.0, 5, 5), ("a", "bogo", ["web"], 8.0, 5, 5)]
    with pytest.raises(Exception, match="share the id"):
        prepare.prepare_offers(catalog(spark, rows)).collect()


def test_profiles_dates_and_unknown_age(spark):
    # Made-up profiles covering each unreadable date form.
    rows = [
        ("p1", 118, None, None, "20180101"),
        ("p2", 30, 5000.0, "", "2017-03-15"),
        ("p3", None, 1000.0, "F", "20171345"),
        ("p4", 40, 2000.0, "M", "19000000"),
        ("p5", 50, 3000.0, "O", ""),
        ("p6", 60, 4000.0, "F", "2019O101"),
        ("p7", 70, 4000.0, "F", "20190301"),
        ("p7", 70, 4000.0, "F", "20190301"),
        ("p8", 20, 4000.0, "F", None),
    ]
    df = spark.createDataFrame(rows, schemas.ACCOUNT_PROFILES)
    got = {r.account_id: r for r in prepare.prepare_profiles(df).collect()}
    assert len(got) == 8
    assert got["p1"].age is None and got["p1"].account_age == 365
    assert got["p2"].gender == "" and got["p2"].account_age is None
    assert got["p3"].age is None and got["p3"].account_age is None
    assert got["p4"].account_age is None and got["p5"].account_age is None and got["p6"].account_age is None
    assert got["p7"].account_age == -59
    assert got["p8"].account_age is None


def test_events_dedup_and_offer_key_rule(spark):
    rows = [
        (1, "a", "offer received", 0.0, ("x", None, None, None), None),
        (1, "a", "offer received", 0.0, ("x", None, None, None), None),
        (2, "a", "offer completed", 1.0, (None, "y", None, 2.0), None),
        (3, "a", "offer viewed", 1.0, ("x", "z", None, None), None),
        (4, None, "transaction", 2.0, (None, None, 3.5, None), None),
        (8589934593, "a", "Offer Viewed", 2.0, ("x", None, None, None), None),
    ]
    df = spark.createDataFrame(rows, schemas.OFFER_EVENTS)
    got = {r.transaction_id: r for r in prepare.prepare_events(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 8589934593]
    assert got[2].offer_id == "y" and got[2].offer_reward == 2.0
    assert got[3].offer_id == "x"
    assert got[4].account_id is None and got[4].transaction_amount == 3.5
    assert got[8589934593].event == "Offer Viewed"


def test_sf001_clean_tables_have_unique_keys(spark, sf001):
    events = core.prepare_events(spark, sf001)
    assert events.count() == events.select("transaction_id").distinct().count()
    raw = spark.read.parquet(f"{sf001}/offer_events.parquet")
    assert events.count() == raw.select("event_id").distinct().count()
    profiles = core.prepare_profiles(spark, sf001)
    assert profiles.count() == profiles.select("account_id").distinct().count()


def test_reads_json_exports(spark, scratch):
    path = f"{scratch}/events.json"
    with open(path, "w") as fh:
        # Made-up JSON lines in the export layout; the second has no payload field at all.
        fh.write('{"event_id": 5, "account_id": "a", "event": "offer received", "time_since_test_start": 0.5, '
                 '"value": {"offer id": "o1"}, "logged_at": "2019-01-01T12:00:00Z"}\n')
        fh.write('{"event_id": 6, "account_id": "a", "event": "transaction", "time_since_test_start": 1.0, '
                 '"value": {"amount": 2.25}, "logged_at": "2019-01-02T00:00:00Z"}\n')
    from offerlens.sources import tables

    got = {r.transaction_id: r for r in prepare.prepare_events(tables.read_events_json(spark, path)).collect()}
    assert got[5].offer_id == "o1" and got[6].transaction_amount == 2.25 and got[6].offer_reward is None


def test_stored_table_round_trip_and_missing_folder(spark, sf001, scratch):
    from offerlens.sources import tables

    lc = core.build_lifecycle(spark, sf001)
    tables.write_table(lc, f"{scratch}/lc")
    back = tables.read_table(spark, f"{scratch}/lc")
    assert back.schema == lc.schema
    assert sorted(back.collect()) == sorted(lc.collect())
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, f"{scratch}/missing")


def test_assigned_ids_are_unique_and_repeatable(spark):
    from offerlens.operators.prepare import assign_event_ids

    rows = [
        (None, "a", "transaction", 1.0, (None, None, 2.0, None), None),
        (None, "a", "transaction", 1.0, (None, None, 2.0, None), None),
        (None, "a", "transaction", 1.0, (None, None, 2.0, None), None),
        (None, "b", "offer received", 0.0, ("o1", None, None, None), None),
        (7, "c", "transaction", 3.0, (None, None, 1.0, None), None),
    ]
    df = spark.createDataFrame(rows, schemas.OFFER_EVENTS)
    first = sorted(r.event_id for r in assign_event_ids(df).collect())
    second = sorted(r.event_id for r in assign_event_ids(df.repartition(3)).collect())
    assert len(first) == 5 and len(set(first)) == 5 and 7 in first
    assert first == second and all(i >= 0 for i in first)
