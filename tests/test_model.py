"""Spend models: fitting, scoring, metrics, folds, tuning and tree Shapley values."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import explain
from offerlens.operators import model as M
from offerlens.operators.evaluation import regression_metrics

SMALL = M.SpendModelConfig(n_trees=5, max_depth=3, min_rows_per_leaf=5)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: the target follows age closely; the other features are noise."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        age = rng.randint(18, 90)
        rows.append(
            (
                i,
                f"acct{i % 150}",
                "train" if i % 10 < 7 else "test",
                i % 4 == 0,
                10.0 * age + rng.gauss(0, 5),
                None if i % 13 == 0 else age,
                float(rng.randint(1, 100) * 1000),
                rng.randint(-10, 2000),
                float(rng.randint(0, 29)),
                None if i % 4 else 5,
                None if i % 4 else 7.0,
                None if i % 4 else 10,
                None if i % 4 else ("bogo" if i % 8 == 0 else "discount"),
                None if i % 4 else 1,
                None if i % 4 else 0,
                None if i % 4 else 1,
                None if i % 4 else 1,
            )
        )
    schema = (
        "transaction_id bigint, account_id string, split string, is_offer boolean, target double, age bigint, "
        "credit_card_limit double, account_age int, time_since_test_start double, discount_value bigint, "
        "duration double, min_value bigint, offer_type string, web_channel int, mobile_channel int, "
        "email_channel int, social_channel int"
    )
    return spark.createDataFrame(rows, schema).persist()


def test_model_beats_the_mean_and_keeps_every_row(planted):
    m = M.full_model(SMALL.with_params(n_trees=10, learning_rate=0.3)).fit(planted)
    scored = m.score(planted)
    assert scored.count() == planted.count()
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    test = {r.split: r for r in regression_metrics(scored).collect()}["test"]
    assert test.r2 > 0.5 and test.spearman > 0.5


def test_scoring_before_fitting_is_an_error(planted):
    with pytest.raises(ValueError):
        M.full_model().score(planted)


def test_parameters_are_applied(planted):
    m = M.full_model(SMALL.with_params(n_trees=7, max_depth=2)).fit(planted)
    assert m.gbt.getNumTrees == 7 and m.gbt.getOrDefault("maxDepth") == 2
    with pytest.raises(ValueError):
        SMALL.with_params(reg_alpha=1.0)


def test_a_fit_has_no_more_parts_than_the_cluster_can_use(planted, monkeypatch):
    """Each part sends histograms for every tree, so many small files must not mean many parts."""

    class Counter:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    monkeypatch.setattr(M, "build_pipeline", lambda *_: Counter())
    parts, rows = M.full_model().fit(planted.repartition(300)).pipeline_model
    assert parts <= 2 * planted.sparkSession.sparkContext.defaultParallelism and rows == planted.where("split = 'train'").count()


def test_encoded_levels_sort_by_code_point(planted):
    enc = {r.offer_type_level: r.offer_type_index for r in M.encode_features(planted).select("offer_type_level", "offer_type_index").distinct().collect()}
    assert enc == {"None": 0, "bogo": 1, "discount": 2}


def brute_force_shapley(trees, x):
    """Shapley values from the definition, with path-dependent expectations per leaf."""
    n_features = x.shape[0]

    def value(subset):
        total = 0.0
        for tree in trees:
            for leaf in tree.leaves:
                w = 1.0
                for f, z, conds in leaf.conditions:
                    w *= float(explain._follows(np.array([x[f]]), conds)[0]) if f in subset else z
                total += tree.weight * w * leaf.value
        return total

    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [f for f in range(n_features) if f != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += weight * (value(set(s) | {i}) - value(set(s)))
    return phi, value(set())


def test_tree_shapley_matches_definition_and_adds_up(spark, planted, scratch):
    m = M.customer_model(SMALL.with_params(n_trees=4, max_depth=3)).fit(planted)
    trees = explain.read_trees(spark, m.gbt, f"{scratch}/trees")
    rows = M.model_frame(planted).select(*M.vector_inputs(m.features)).limit(25).toPandas().to_numpy(dtype=float)
    phi, base = explain.tree_shap(trees, rows)
    for r in range(len(rows)):
        expected, expected_base = brute_force_shapley(trees, rows[r])
        assert np.allclose(phi[r], expected, atol=1e-8)
        assert abs(base - expected_base) < 1e-8


def test_trees_share_the_tests_of_their_thresholds(spark, planted, scratch, monkeypatch):
    """Rows are held against each threshold once, however many leaves lie behind it."""
    trees = explain.read_trees(spark, M.customer_model(SMALL).fit(planted).gbt, f"{scratch}/trees")
    calls, follows = [], explain._follows
    monkeypatch.setattr(explain, "_follows", lambda x, conds: calls.append(1) or follows(x, conds))
    x = np.random.default_rng(5).uniform(0, 90, (50, 3))
    once, _ = explain.tree_shap(trees, x)
    first = len(calls)
    thrice, _ = explain.tree_shap(trees * 3, x)
    assert len(calls) == 2 * first and np.allclose(thrice, 3 * once)


def test_shapley_values_add_up_to_predictions(spark, planted, scratch):
    m = M.full_model(SMALL).fit(planted)
    values = explain.shapley_values(m, planted.where("split = 'train'"), f"{scratch}/trees")
    sums = values.groupBy("transaction_id").agg(
        (F.sum("contribution") + F.first("base_value")).alias("total"), F.first("prediction").alias("prediction"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(sums) == planted.where("split = 'train'").count()
    for r in sums:
        assert r.n == len(M.FULL_FEATURES)
        assert abs(r.total - r.prediction) <= 1e-6 * max(1.0, abs(r.prediction))
    twice = planted.where("transaction_id = 1")  # rows are explained where they lie, not joined by their ids
    assert explain.shapley_values(m, twice.union(twice), f"{scratch}/trees").count() == 2 * len(M.FULL_FEATURES)
    summary = explain.shapley_summary(values).orderBy("rank").collect()
    assert summary[0].feature == "age"
    assert [r.rank for r in summary] == list(range(1, len(M.FULL_FEATURES) + 1))


def test_dependence_reads_each_contribution_once(spark, planted, scratch):
    m = M.customer_model(SMALL).fit(planted)
    rows = planted.withColumn("age", F.when(F.col("transaction_id") % 5 > 0, F.col("age")))
    explained = explain.shapley_values(m, rows, f"{scratch}/trees", with_value=True)
    found = explain.shapley_dependence(explained, rows, M.CUSTOMER_FEATURES)
    assert found._jdf.queryExecution().toString().split("== Physical Plan ==")[1].count("MapInPandas") == 1
    joined = explain.shapley_dependence(explained.drop("value"), rows, M.CUSTOMER_FEATURES)
    plain = lambda table: sorted((r.feature, -1 if r.bucket is None else r.bucket, r.lower, r.rows, round(r.mean_contribution, 6)) for r in table.collect())
    assert plain(found) == plain(joined)
    assert sum(r.rows for r in found.where("feature = 'age' and bucket is null").collect()) == rows.where("age is null").count() > 0


def test_prediction_histogram_counts_every_row(planted):
    from offerlens.operators.evaluation import equal_width_histogram

    scored = M.full_model(SMALL).fit(planted).score(planted)
    hist = equal_width_histogram(scored, "prediction", ["split"]).collect()
    assert sum(r.rows for r in hist) == planted.count() and len(hist) == 40
