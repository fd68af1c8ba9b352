"""Reports over hand-worked tables whose results can be read off."""

import math

import pytest

from offerlens.operators import audit, evaluation, explain
from offerlens.plans import reports
from offerlens.sources import schemas


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, "a", "train", True, 1.0),
        (2, "a", "train", True, 3.0),
        (3, "b", "train", False, 5.0),
        (4, "c", "test", True, 3.0),
        (5, "c", "test", True, 7.0),
    ]
    return spark.createDataFrame(rows, "transaction_id bigint, account_id string, split string, is_offer boolean, target double")


def test_cohort_spend_summary(training):
    got = {(r.split, r.is_offer): (r.rows, r.accounts, r.target_total, r.target_mean) for r in audit.cohort_spend_summary(training).collect()}
    assert got == {("train", True): (2, 1, 4.0, 2.0), ("train", False): (1, 1, 5.0, 5.0), ("test", True): (2, 1, 10.0, 5.0)}


def test_baseline_predicts_the_mean_of_the_train_split(training):
    got = {r.split: r for r in evaluation.baseline_metrics(training).collect()}
    assert got["train"].prediction == got["test"].prediction == 3.0
    assert got["train"].rmse == pytest.approx(math.sqrt(8 / 3)) and got["train"].r2 == pytest.approx(0.0)
    assert got["test"].rmse == pytest.approx(math.sqrt(8)) and got["test"].r2 == pytest.approx(-1.0)


def test_an_account_in_both_splits_stops_the_job(spark, training):
    assert {r.split: r.accounts for r in audit.train_test_sets(training).collect()} == {"train": 2, "test": 1}
    leaked = training.union(spark.createDataFrame([(6, "a", "test", True, 1.0)], training.schema))
    with pytest.raises(Exception, match="both splits"):
        audit.train_test_sets(leaked).collect()


def test_residuals_of_the_test_split_only(spark):
    rows = [("test", 1.0, 1.0), ("test", 21.0, 1.0), ("test", 6.5, 1.0), ("test", None, 1.0), ("train", 900.0, 0.0)]
    bins = evaluation.residual_histogram(spark.createDataFrame(rows, "split string, target double, prediction double")).collect()
    assert len(bins) == 20 and {r.bin: r.rows for r in bins if r.rows} == {0: 1, 5: 1, 19: 1}
    assert {(r.lower, r.upper) for r in bins if r.bin == 5} == {(5.0, 6.0)}


def test_mean_contribution_by_value(spark):
    ages = {1: 20, 2: 40, 3: 40, 4: None}
    rows = spark.createDataFrame(list(ages.items()), "transaction_id bigint, age bigint")
    values = spark.createDataFrame([(1, "age", 1.0), (2, "age", 2.0), (3, "age", 4.0), (4, "age", -1.0)], "transaction_id bigint, feature string, contribution double")
    got = {r.bucket: (r.lower, r.rows, r.mean_contribution) for r in explain.shapley_dependence(values, rows, ["age"]).collect()}
    assert got == {0: (20.0, 1, 1.0), 19: (39.0, 2, 3.0), None: (None, 1, -1.0)}


def test_copies_of_an_event_that_differ_are_told_apart(spark):
    event = lambda event_id, amount: {"event_id": event_id, "account_id": "a", "event": "transaction", "time_since_test_start": 1.0, "value": {"amount": amount}, "logged_at": None}
    log = spark.createDataFrame([event(1, 2.0), event(1, 2.0), event(2, 2.0), event(2, 2.5), event(3, 1.0)], schemas.OFFER_EVENTS)
    assert {r.event_id: (r.deliveries, r.identical) for r in audit.duplicate_events(log).collect()} == {1: (2, True), 2: (2, False)}


def test_event_defects_are_found_before_events_are_shuffled(spark, odd):
    report = reports.event_quality_report(spark, odd)
    assert "first(value" not in report._jdf.queryExecution().optimizedPlan().toString()
