"""The whole audit and the stored tables of a campaign small enough to work out by hand."""

import pytest

from offerlens.plans import core, reports
from offerlens.sources import schemas


@pytest.fixture(scope="module")
def campaign(spark, tmp_path_factory):
    """Two accounts get one offer; the first views and completes it, the second only buys something."""
    folder = str(tmp_path_factory.mktemp("campaign"))
    offer = lambda offer_id: (offer_id, "bogo", ["web"], 5.0, 5, 5)
    event = lambda event_id, account, kind, day, **value: {
        "event_id": event_id, "account_id": account, "event": kind, "time_since_test_start": day, "value": value, "logged_at": None
    }
    tables = {
        "offer_catalog": ([offer("o1"), offer("o2")], schemas.OFFER_CATALOG),
        "account_profiles": ([("a", 40, 1000.0, "F", "20180101"), ("c", 118, None, None, "20180101")], schemas.ACCOUNT_PROFILES),
        "offer_events": (
            [
                event(1, "a", "offer received", 0.0, **{"offer id": "o1"}),
                event(2, "a", "offer viewed", 1.0, **{"offer id": "o1"}),
                event(3, "a", "offer completed", 2.0, offer_id="o1", reward=5.0),
                event(4, "b", "offer received", 0.0, **{"offer id": "o1"}),
                event(5, "b", "transaction", 1.0, amount=5.0),
                event(5, "b", "transaction", 1.0, amount=5.0),
            ],
            schemas.OFFER_EVENTS,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_audit_lists_every_report(spark, campaign):
    found = {(row.section, row["item"], row.measure): row.value for row in reports.campaign_audit_report(spark, campaign).collect()}
    expected = {
        ("offer_key_coverage", "all", "offer_ids"): 2,
        ("offer_key_coverage", "all", "in_both"): 1,
        ("account_key_coverage", "all", "account_ids"): 3,
        ("account_key_coverage", "all", "in_both"): 1,
        ("profile_quality", "unknown_age", "rows"): 1,
        ("profile_quality", "no_events", "rows"): 1,
        ("event_quality", "repeated_delivery", "rows"): 1,
        ("age_counts", "118", "profiles"): 1,
        ("gender_counts", "null", "profiles"): 1,
        ("missingness_patterns", "true|true|true", "profiles"): 1,
        ("offers_per_account", "1", "accounts"): 2,
        ("attribution_loss", "offer viewed", "events"): 1,
        ("attribution_loss", "offer viewed", "unmatched"): 0,
        ("lifecycle_funnel", "false|false|false", "receipts"): 1,
        ("lifecycle_funnel", "false|true|true", "share"): 0.5,
        ("overlap_distribution", "0", "receipts"): 2,
        ("peak_concurrency", "1", "accounts"): 2,
    }
    assert {key: found.get(key) for key in expected} == expected
    assert {section for section, _, _ in found} == {section for section, _, _ in expected} | {"gap_survival"}


def test_stored_tables_are_read_back_whole(spark, campaign):
    counts = {row.table: (row.rows_written, row.rows_read) for row in core.lifecycle_checkpoint(spark, campaign).collect()}
    assert counts["lifecycle"] == (2, 2)
    assert counts["training"][0] == counts["training"][1] == core.build_training_table(spark, campaign).count()
