"""Spend ranks, regression metrics, histograms and gain curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.functions.columns import equal_width_bin, md5_score
from offerlens.operators.audit import row_count
from offerlens.operators.ranking import average_rank, global_running_sum, spearman


def account_spend(events: DataFrame) -> DataFrame:
    """30-day spend per purchasing account, summed exactly in cents and rounded to 2 places."""
    purchases = events.where(
        (F.col("event") == settings.PURCHASE)
        & F.col("account_id").isNotNull()
        & F.col("transaction_amount").isNotNull()
    )
    return purchases.groupBy("account_id").agg(
        F.round(F.sum(F.col("transaction_amount").cast("decimal(18,2)")), 2).cast("double").alias("spend")
    )


def spend_percentile(events: DataFrame) -> DataFrame:
    """Each account's spend and its descending percentile rank with average ties."""
    spend = account_spend(events)
    n = row_count(spend)
    ranked = average_rank(spend, "spend", descending=True, out="_rank")
    return ranked.select("account_id", "spend", (F.col("_rank") / n).alias("pct_population"))


def rank_correlation(spend: DataFrame, profiles: DataFrame) -> DataFrame:
    """Spearman correlation of credit limit and spend across accounts with both."""
    both = spend.join(
        profiles.where(F.col("credit_card_limit").isNotNull()).select("account_id", "credit_card_limit"), "account_id"
    )
    return spearman(both, "credit_card_limit", "spend").select(
        F.col("rows").alias("accounts"), "spearman"
    )


def regression_errors(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per split: rows, RMSE and R² (about the split's own mean)."""
    base = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
        F.sum(F.pow(F.col(label) - F.col(prediction), 2)).alias("_sse"),
        F.avg(label).alias("_mean"),
    )
    sst = scored.join(base.select("split", "_mean"), "split").groupBy("split").agg(
        F.sum(F.pow(F.col(label) - F.col("_mean"), 2)).alias("_sst")
    )
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2")
    return base.join(sst, "split").select("split", "rows", "rmse", r2)


def regression_metrics(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Per split: rows, RMSE, R² and Spearman."""
    ranks = spearman(scored, label, prediction, group=["split"]).select("split", "spearman")
    return regression_errors(scored, label, prediction).join(ranks, "split", "left")


def baseline_metrics(training: DataFrame) -> DataFrame:
    """Errors per split of the constant predictor: the train-split mean target."""
    train_mean = training.where(F.col("split") == "train").select(F.avg("target")).scalar()
    errors = regression_errors(training.withColumn("prediction", train_mean))
    return errors.withColumn("prediction", train_mean).select("split", "rows", "prediction", "rmse", "r2")


def equal_width_histogram(df: DataFrame, value: str, group: list[str], n_bins: int = 20) -> DataFrame:
    """Rows per equal-width bin between the group's min and max value, empty bins included."""
    stats = df.groupBy(*group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / n_bins
    )
    binned = (
        df.join(stats, group)
        .where(F.col(value).isNotNull())
        .withColumn("bin", equal_width_bin(F.col(value), F.col("_lo"), F.col("_w"), n_bins))
        .groupBy(*group, "bin")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    spine = stats.select(*group, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return spine.join(binned, [*group, "bin"], "left").select(
        *group,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
    )


def target_histogram(training: DataFrame, n_bins: int = 20) -> DataFrame:
    return equal_width_histogram(training, "target", ["split"], n_bins)


def residual_histogram(scored: DataFrame, n_bins: int = 20) -> DataFrame:
    test = scored.where(F.col("split") == "test").withColumn("residual", F.col("target") - F.col("prediction"))
    return equal_width_histogram(test.withColumn("_all", F.lit(1)), "residual", ["_all"], n_bins).drop("_all")


def gain_curve(scored: DataFrame, curves: dict[str, str]) -> DataFrame:
    """Cumulative target by descending score for each named score column.

    ``scored`` holds transaction_id, target and the score columns. For each
    curve: pct_population = (r + (c - 1) / 2) / n with r the 1-based rank by
    descending score and c the size of its tie group; cumulative_target sums the
    target over rows ordered by (score descending, transaction_id) up to the row.
    """
    stacked = None
    for name, column in curves.items():
        part = scored.select(
            F.lit(name).alias("curve"),
            "transaction_id",
            F.col(column).cast("double").alias("score"),
            F.coalesce(F.col("target"), F.lit(0.0)).cast("decimal(28,6)").alias("_target"),  # exact, so that the sums never fall
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    pieces = []
    for name in curves:
        one = stacked.where(F.col("curve") == name)
        n = row_count(one)
        ranked = average_rank(one, "score", descending=True, out="_rank")
        summed = global_running_sum(ranked, [("score", True), ("transaction_id", False)], "_target", "cumulative_target")
        pieces.append(
            summed.select(
                "curve", "transaction_id", "score", (F.col("_rank") / n).alias("pct_population"), F.col("cumulative_target").cast("double").alias("cumulative_target")
            )
        )
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def random_score(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """A seeded, repeatable random score: the first 8 hex digits of md5 of the key."""
    return df.withColumn("random_score", md5_score(key))
