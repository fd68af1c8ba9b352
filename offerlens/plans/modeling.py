"""Model jobs: encode, fit, score, compare, cross-validate, tune and explain.

Fitted models are stored next to the training table. ``fit_spend_model`` and
``compare_feature_sets`` always fit and store; scoring and explaining jobs load
the stored model, fitting it first only when none exists.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens import session as sess
from offerlens import settings
from offerlens.functions.columns import account_split
from offerlens.operators import evaluation, explain, tuning
from offerlens.operators import model as M
from offerlens.operators.boosting import BoostConfig, BoostedModel
from offerlens.plans import core, reports
from offerlens.sources import tables

# A catalogue of at most this many offers is ranked for each account.
MOST_OFFERS = 10_000


def _model_path(spark: SparkSession, source_dir: str, m: M.SpendModel) -> str:
    key = hashlib.sha1(json.dumps([m.features, asdict(m.config)], sort_keys=True).encode()).hexdigest()[:12]
    return sess.table_path(spark, source_dir, f"models/{m.name}-{key}")


def fit_and_store(spark: SparkSession, source_dir: str, m: M.SpendModel, training: DataFrame | None = None) -> M.SpendModel:
    training = training if training is not None else core.stored_training_table(spark, source_dir)
    m.fit(training)
    m.pipeline_model.write().overwrite().save(_model_path(spark, source_dir, m))
    return m


def stored_model(spark: SparkSession, source_dir: str, m: M.SpendModel) -> M.SpendModel:
    path = _model_path(spark, source_dir, m)
    if not tables.is_present(spark, path):
        return fit_and_store(spark, source_dir, m)
    m.pipeline_model = PipelineModel.load(path)
    return m


def encode_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready feature rows of the training table."""
    return M.encode_features(core.stored_training_table(spark, source_dir))


def fit_spend_model(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Fit the default (or the given) full model on train; RMSE, R², Spearman per split."""
    training = core.stored_training_table(spark, source_dir)
    m = fit_and_store(spark, source_dir, M.full_model(M.DEFAULT_CONFIG.with_params(**params)), training)
    return m.evaluate(training)


def score_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions of the full and the customer-only models for every training row."""
    training = core.stored_training_table(spark, source_dir)
    full = stored_model(spark, source_dir, M.full_model())
    customer = stored_model(spark, source_dir, M.customer_model())
    base = training.select("transaction_id", "split", "is_offer", "target", *M.CUSTOMER_FEATURES, *M.OFFER_NUMERIC, M.CATEGORY)
    scored = customer.score(full.score(base), out="prediction_customer")
    return scored.select("transaction_id", "split", "is_offer", "target", "prediction", "prediction_customer")


def rank_next_offers(spark: SparkSession, source_dir: str, send_at: float = 30.0) -> DataFrame:
    """Every account with every offer, ranked by the spend predicted to follow if it is sent at ``send_at``.

    The catalogue goes to the tasks as one value, and each account is unfolded where it
    lies: no pair is shuffled, and the ranks need no further exchange.
    """
    features = ["offer_id", "offer_type", "duration", "min_value", "discount_value", *[f"{c}_channel" for c in settings.CHANNELS]]
    offers = core.prepare_offers(spark, source_dir).select(*features)
    catalogue = offers.limit(MOST_OFFERS + 1).agg(F.to_json(F.collect_list(F.struct(*features))).alias("offers"), F.count("*").alias("n")).first()
    if catalogue["n"] > MOST_OFFERS:
        raise ValueError(f"more than {MOST_OFFERS} offers to choose from")
    listed = F.from_json(F.lit(catalogue["offers"]), T.ArrayType(offers.schema))
    pairs = core.prepare_profiles(spark, source_dir).select("*", F.explode(listed).alias("offer")).select("*", "offer.*")
    scored = stored_model(spark, source_dir, M.full_model()).score(pairs.withColumn("time_since_test_start", F.lit(float(send_at))))
    best = Window.partitionBy("account_id").orderBy(F.desc("prediction"), "offer_id")
    return scored.select("account_id", "offer_id", "prediction", F.row_number().over(best).alias("rank"))


def residual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-split residuals of the full model in twenty equal-width bins."""
    training = core.stored_training_table(spark, source_dir)
    return evaluation.residual_histogram(stored_model(spark, source_dir, M.full_model()).score(training))


def compare_feature_sets(spark: SparkSession, source_dir: str, **tuned_params) -> DataFrame:
    """Customer-only, baseline and tuned models compared per split."""
    training = core.stored_training_table(spark, source_dir)
    tuned_config = M.TUNED_CONFIG.with_params(**tuned_params)
    models = [M.customer_model(), M.full_model(), M.SpendModel(M.FULL_FEATURES, tuned_config, "tuned")]
    out = None
    for m in models:
        fit_and_store(spark, source_dir, m, training)
        metrics = m.evaluate(training).withColumn("model", F.lit(m.name))
        out = metrics if out is None else out.unionByName(metrics)
    return out.select("model", "split", "rows", "rmse", "r2", "spearman")


def gain_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative spend by descending score: seeded random, customer-only and tuned full model."""
    training = core.stored_training_table(spark, source_dir)
    treated = training.where(F.col("is_offer"))
    customer = stored_model(spark, source_dir, M.customer_model())
    tuned = stored_model(spark, source_dir, M.SpendModel(M.FULL_FEATURES, M.TUNED_CONFIG, "tuned"))
    # Treated training rows with their three scores: small, and read by every
    # ranking pass below, so it is stored rather than re-scored each time.
    scored = sess.stored(evaluation.random_score(tuned.score(customer.score(treated, out="customer_score"), out="full_score")))
    return evaluation.gain_curve(
        scored, {"random": "random_score", "customer": "customer_score", "full": "full_score"}
    )


def assign_folds(spark: SparkSession, source_dir: str, k: int = 3, seed: int = 42, key: str = "transaction_id") -> DataFrame:
    """Shuffled, seeded folds of the train split."""
    train = core.stored_training_table(spark, source_dir).where(F.col("split") == "train")
    return tuning.assign_folds(train, k, seed, key).select("transaction_id", "account_id", "fold")


def cross_validate(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Cross-validated RMSE, R² and Spearman of one configuration (default parameters)."""
    training = core.stored_training_table(spark, source_dir)
    return tuning.cross_validate(training, M.DEFAULT_CONFIG.with_params(**params))


def tune_model(spark: SparkSession, source_dir: str, n_trials: int = 30, seed: int = 42) -> DataFrame:
    """Search the boosted trees' parameters; store every trial, for the final fit and later reports."""
    path = sess.table_path(spark, source_dir, f"trials-{n_trials}-{seed}")
    tables.write_table(tuning.tune_model(core.stored_training_table(spark, source_dir), n_trials, seed).coalesce(1), path)
    return tables.read_table(spark, path)


def stored_trials(spark: SparkSession, source_dir: str, n_trials: int = 30, seed: int = 42) -> DataFrame:
    """The trials of an earlier search; searched first when there are none."""
    found = tables.read_table_if_present(spark, sess.table_path(spark, source_dir, f"trials-{n_trials}-{seed}"))
    return found if found is not None else tune_model(spark, source_dir, n_trials, seed)


def fit_tuned_model(spark: SparkSession, source_dir: str, trials: DataFrame | None = None) -> DataFrame:
    """Fit the spend model with the best trial's parameters; what was used, and its metrics per split."""
    training = core.stored_training_table(spark, source_dir)
    trial, config = tuning.best_config(trials if trials is not None else stored_trials(spark, source_dir))
    metrics = evaluation.regression_metrics(sess.stored(BoostedModel(config).fit(training).score(training)))
    used = {name: F.lit(getattr(config, name)) for name in tuning.SEARCH_SPACE}
    return metrics.select(
        "split", F.lit(trial).alias("trial"), *[value.alias(name) for name, value in used.items()], "rows", "rmse", "r2", "spearman"
    ).drop("max_leaves", "l1_penalty", "l2_penalty")


def parameter_importance(spark: SparkSession, source_dir: str, trials: DataFrame | None = None) -> DataFrame:
    """The searched parameters, ranked by how much each alone moves the cross-validated error."""
    return tuning.parameter_importance(trials if trials is not None else stored_trials(spark, source_dir))


COMPLETION_MODEL = BoostConfig(n_trees=150, learning_rate=0.05, max_leaves=31, max_depth=6, min_rows_per_leaf=20, l2_penalty=1.0)
HISTORY = ["earlier_purchases", "earlier_spend", "days_since_purchase", "earlier_receipts", "earlier_views", "earlier_completions"]


def predict_completions(spark: SparkSession, source_dir: str, config: BoostConfig = COMPLETION_MODEL) -> DataFrame:
    """For every offer sent that could be completed in time, how likely that was when it was received.

    The squared-error trees estimate the share of completions among like receipts. Their
    errors on both splits are stored beside the model's other tables.
    """
    outcome = core.stored_lifecycle(spark, source_dir).where(F.col("ended_at") <= settings.TEST_DAYS)
    known = reports.history_features(spark, source_dir).join(outcome.select("transaction_id", F.col("completed_at").isNotNull().alias("completed")), "transaction_id")
    rows = known.withColumnRenamed("received_at", "time_since_test_start").join(core.prepare_offers(spark, source_dir), "offer_id").where("offer_type <> 'informational'")
    rows = rows.join(core.prepare_profiles(spark, source_dir), "account_id", "left").withColumn("split", account_split("account_id"))
    features = [*M.FULL_FEATURES, *HISTORY]
    rows = sess.stored(rows.select("transaction_id", "account_id", "offer_id", "split", "completed", F.col("completed").cast("double").alias("target"), *features))
    scored = BoostedModel(config, features).fit(rows).score(rows)
    scored = sess.stored(scored.withColumn("prediction", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))))
    tables.write_table(evaluation.regression_errors(scored), sess.table_path(spark, source_dir, "completion-errors"))
    return scored.select("transaction_id", "account_id", "offer_id", "split", "completed", F.col("prediction").alias("probability"))


def shapley_values(spark: SparkSession, source_dir: str, with_value: bool = False) -> DataFrame:
    """Per-feature tree Shapley contributions of the full model for every train row."""
    training = core.stored_training_table(spark, source_dir)
    m = stored_model(spark, source_dir, M.full_model())
    train = training.where(F.col("split") == "train")
    return explain.shapley_values(m, train, sess.run_path(spark, "trees"), with_value=with_value)


def shapley_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution, with their spread."""
    return explain.shapley_summary(shapley_values(spark, source_dir))


def shapley_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean contribution per value bucket, for each feature except offer type."""
    training = core.stored_training_table(spark, source_dir)
    train = training.where(F.col("split") == "train")
    numeric = [f for f in M.FULL_FEATURES if f != M.CATEGORY]
    values = shapley_values(spark, source_dir, with_value=True).where(F.col("feature") != M.CATEGORY)
    return explain.shapley_dependence(values, train, numeric)


def prediction_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-model predictions per split in twenty equal-width bins."""
    training = core.stored_training_table(spark, source_dir)
    scored = stored_model(spark, source_dir, M.full_model()).score(training)
    return evaluation.equal_width_histogram(scored, "prediction", ["split"])
