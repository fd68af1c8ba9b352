"""Boosted-tree spend models on MLlib.

The training table stays on the executors: features are encoded with built-in
expressions, the model is an MLlib ``Pipeline`` ending in ``GBTRegressor``, and
metrics are aggregations over the scored rows. Only fitted trees and a few
metric rows ever reach the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens import settings
from offerlens.operators.evaluation import regression_metrics
from offerlens.session import stored

CUSTOMER_FEATURES = ["age", "credit_card_limit", "account_age"]
OFFER_NUMERIC = [
    "time_since_test_start",
    "discount_value",
    "duration",
    "min_value",
    "web_channel",
    "mobile_channel",
    "email_channel",
    "social_channel",
]
CATEGORY = "offer_type"
FULL_FEATURES = CUSTOMER_FEATURES + ["time_since_test_start", "discount_value", "duration", "min_value", CATEGORY] + [
    "web_channel",
    "mobile_channel",
    "email_channel",
    "social_channel",
]
MISSING_LEVEL = "None"
# Stand-in for a missing numeric value: below any real value, so a tree can
# always separate missing from present with one threshold.
MISSING_VALUE = -1.0e9


@dataclass(frozen=True)
class SpendModelConfig:
    """Boosting parameters. ``learning_rate`` is the shrinkage of each tree's fit to the residual."""

    n_trees: int = 100
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    subsample: float = 1.0
    feature_fraction: float = 1.0
    seed: int = settings.SEED
    max_bins: int = 32

    def with_params(self, **params) -> "SpendModelConfig":
        unknown = set(params) - set(asdict(self))
        if unknown:
            raise ValueError(f"unknown model parameters: {sorted(unknown)}")
        return replace(self, **params)


DEFAULT_CONFIG = SpendModelConfig()
TUNED_CONFIG = SpendModelConfig(
    n_trees=295, learning_rate=0.00965, max_depth=4, min_rows_per_leaf=36, subsample=0.92, feature_fraction=0.62
)


def encode_features(training: DataFrame) -> DataFrame:
    """Model-ready rows: offer type level and its index; numeric nulls kept.

    The index is the 0-based position of the level among the table's distinct
    levels in code-point order ('None' sorts before lower-case levels). The
    level table is one row per offer type, so ranking it is cheap.
    """
    level = F.coalesce(F.col(CATEGORY), F.lit(MISSING_LEVEL))
    rows = training.withColumn("offer_type_level", level)
    levels = rows.select("offer_type_level").distinct()
    indexed = levels.withColumn(
        "offer_type_index",
        (F.dense_rank().over(Window.orderBy(F.col("offer_type_level").cast("binary"))) - 1).cast("int"),
    )
    return rows.join(F.broadcast(indexed), "offer_type_level").select(
        "transaction_id",
        "split",
        "target",
        "offer_type_level",
        "offer_type_index",
        *OFFER_NUMERIC,
        *CUSTOMER_FEATURES,
    )


def model_frame(training: DataFrame) -> DataFrame:
    """Training rows with the offer type level and numeric features made total.

    Every feature column is filled: a null category becomes the 'None' level and
    a null number the out-of-range stand-in. No row is dropped.
    """
    out = training.withColumn("offer_type_level", F.coalesce(F.col(CATEGORY), F.lit(MISSING_LEVEL)))
    numeric = CUSTOMER_FEATURES + OFFER_NUMERIC
    return out.withColumns({f"{c}__x": F.coalesce(F.col(c).cast("double"), F.lit(MISSING_VALUE)) for c in numeric})


def vector_inputs(features: list[str]) -> list[str]:
    return ["offer_type_index" if f == CATEGORY else f"{f}__x" for f in features]


def build_pipeline(features: list[str], config: SpendModelConfig, label: str = "target") -> Pipeline:
    stages = []
    if CATEGORY in features:
        stages.append(
            StringIndexer(
                inputCol="offer_type_level",
                outputCol="offer_type_index",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
    stages.append(VectorAssembler(inputCols=vector_inputs(features), outputCol="features"))
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        lossType="squared",
        maxIter=config.n_trees,
        # MLlib fits each tree to the squared-loss gradient, twice the residual,
        # so half the learning rate gives the usual shrinkage of the residual.
        stepSize=config.learning_rate / 2.0,
        maxDepth=config.max_depth,
        minInstancesPerNode=config.min_rows_per_leaf,
        subsamplingRate=config.subsample,
        featureSubsetStrategy="all" if config.feature_fraction >= 1.0 else str(config.feature_fraction),
        maxBins=config.max_bins,
        seed=config.seed,
    )
    stages.append(gbt)
    return Pipeline(stages=stages)


class SpendModel:
    """A spend model: feature list, parameters, and once fitted the pipeline model."""

    def __init__(self, features: list[str], config: SpendModelConfig = DEFAULT_CONFIG, name: str = "model"):
        self.features = list(features)
        self.config = config
        self.name = name
        self.pipeline_model: PipelineModel | None = None

    def fit(self, training: DataFrame, split: str | None = "train") -> "SpendModel":
        rows = model_frame(training)
        if split is not None:
            rows = rows.where(F.col("split") == split)
        rows = rows.where(F.col("target").isNotNull())
        # Every part of the table sends its histograms of every tree, so there are no more parts than the cluster can use.
        rows = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
        self.pipeline_model = build_pipeline(self.features, self.config).fit(rows)
        return self

    def score(self, rows: DataFrame, out: str = "prediction") -> DataFrame:
        """All rows with the model's prediction; scoring an unfitted model is an error."""
        if self.pipeline_model is None:
            raise ValueError(f"{self.name} is not fitted; call fit() before scoring")
        framed = model_frame(rows)
        if "prediction" in rows.columns:
            framed = framed.withColumnRenamed("prediction", "_held_prediction")
        scored = self.pipeline_model.transform(framed)
        kept = [F.col("_held_prediction").alias(c) if c == "prediction" else F.col(c) for c in rows.columns]
        return scored.select(*kept, F.col("prediction").alias(out))

    def evaluate(self, rows: DataFrame) -> DataFrame:
        """RMSE, R² and Spearman per split of this model's own predictions.

        The scored rows are stored for the metric and ranking passes that read them.
        """
        return regression_metrics(stored(self.score(rows)))

    @property
    def gbt(self):
        if self.pipeline_model is None:
            raise ValueError(f"{self.name} is not fitted")
        return self.pipeline_model.stages[-1]


def customer_model(config: SpendModelConfig = DEFAULT_CONFIG) -> SpendModel:
    return SpendModel(CUSTOMER_FEATURES, config, "customer")


def full_model(config: SpendModelConfig = DEFAULT_CONFIG) -> SpendModel:
    return SpendModel(FULL_FEATURES, config, "baseline")
