"""Path-dependent tree Shapley values for a fitted MLlib boosted-tree model.

MLlib has no tree explainer. The fitted ensemble is small (bounded by the
number of trees and their depth, not by the data), so its nodes are read from
the saved model's Parquet files, broadcast to the executors, and every batch of
rows is explained in NumPy inside ``mapInPandas``.

The algorithm is TreeSHAP with path-dependent expectations (Lundberg et al.,
"From local explanations to global understanding with explainable AI for
trees", Nature Machine Intelligence, 2020). It is evaluated leaf by leaf: for a
leaf, each feature on its root path has a zero fraction (the share of training
cover that follows the path's splits on that feature) and a one fraction (1 if
the row satisfies those splits, else 0). Extending the path weights over those
features and unwinding each one gives its contribution. A leaf with d features on
its path has only 2^d cases, so these are worked out once, and a row looks up its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.columns import equal_width_bin
from offerlens.operators.model import CATEGORY, SpendModel, model_frame, vector_inputs


@dataclass
class Leaf:
    value: float
    # (feature index, zero fraction, [(threshold or categories, goes_left)])
    conditions: list[tuple[int, float, list[tuple[object, bool]]]]
    # For each condition its feature's contribution, by case: bit i is set if condition i holds
    effects: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        self.effects = _effects(self.value, [z for _, z, _ in self.conditions])


@dataclass
class Tree:
    weight: float
    leaves: list[Leaf]
    expected: float


def read_trees(spark: SparkSession, gbt_model, folder: str) -> list[Tree]:
    """Save the boosted trees under ``folder`` and rebuild them as leaf path lists."""
    gbt_model.write().overwrite().save(folder)
    meta = spark.read.parquet(f"{folder}/treesMetadata").collect()
    weights = {int(r[0]): float(r[2]) for r in meta}
    nodes_by_tree: dict[int, dict[int, dict]] = {}
    for r in spark.read.parquet(f"{folder}/data").collect():
        nd = r["nodeData"]
        nodes_by_tree.setdefault(int(r["treeID"]), {})[int(nd["id"])] = {
            "prediction": float(nd["prediction"]),
            "count": float(nd["rawCount"]),
            "left": int(nd["leftChild"]),
            "right": int(nd["rightChild"]),
            "feature": int(nd["split"]["featureIndex"]) if nd["leftChild"] >= 0 else -1,
            "split": list(nd["split"]["leftCategoriesOrThreshold"] or []) if nd["leftChild"] >= 0 else [],
            "categorical": (nd["split"]["numCategories"] or -1) > 0 if nd["leftChild"] >= 0 else False,
        }
    trees = []
    for tid in sorted(nodes_by_tree):
        nodes = nodes_by_tree[tid]
        child_ids = {n["left"] for n in nodes.values()} | {n["right"] for n in nodes.values()}
        root = next(i for i in nodes if i not in child_ids)
        leaves: list[Leaf] = []

        def walk(node_id: int, path: dict[int, tuple[float, list]]):
            n = nodes[node_id]
            if n["left"] < 0:
                leaves.append(Leaf(n["prediction"], [(f, z, conds) for f, (z, conds) in path.items()]))
                return
            split = set(n["split"]) if n["categorical"] else n["split"][0]
            for child, goes_left in ((n["left"], True), (n["right"], False)):
                ratio = nodes[child]["count"] / n["count"] if n["count"] > 0 else 0.0
                z, conds = path.get(n["feature"], (1.0, []))
                extended = dict(path)
                extended[n["feature"]] = (z * ratio, conds + [(split, goes_left)])
                walk(child, extended)

        walk(root, {})
        root_count = nodes[root]["count"]
        expected = sum(
            leaf.value * np.prod([z for _, z, _ in leaf.conditions]) for leaf in leaves
        ) if root_count > 0 else 0.0
        trees.append(Tree(weights.get(tid, 1.0), leaves, float(expected)))
    return trees


def _follows(x: np.ndarray, conds: list[tuple[object, bool]]) -> np.ndarray:
    ok = np.ones(x.shape[0], dtype=bool)
    for split, goes_left in conds:
        if isinstance(split, set):
            left = np.isin(x, np.fromiter(split, dtype=float))
        else:
            left = x <= split
        ok &= left if goes_left else ~left
    return ok


def _effects(value: float, zs: list[float]) -> np.ndarray:
    """Contributions (features x cases) of a leaf whose path has the zero fractions ``zs``."""
    depth = len(zs)
    cases = np.arange(2**depth)
    os = [(cases >> i & 1).astype(float) for i in range(depth)]
    w = np.zeros((depth + 1, len(cases)))
    w[0] = 1.0
    for l_len in range(1, depth + 1):
        z, o = zs[l_len - 1], os[l_len - 1]
        w[l_len] = 0.0
        for i in range(l_len - 1, -1, -1):
            w[i + 1] += o * w[i] * (i + 1) / (l_len + 1)
            w[i] = z * w[i] * (l_len - i) / (l_len + 1)
    effects = np.zeros((depth, len(cases)))
    for idx in range(depth):
        z, o = zs[idx], os[idx]
        # Unwind feature idx: with one fraction 1 or 0 the two sums differ.
        total_one = np.zeros(len(cases))
        nxt = w[depth].copy()
        total_zero = np.zeros(len(cases))
        for j in range(depth - 1, -1, -1):
            tmp = nxt / (j + 1)
            total_one += tmp
            nxt = w[j] - tmp * z * (depth - j)
            if z > 0:
                total_zero += w[j] / (z * (depth - j))
        unwound = np.where(o > 0, total_one, total_zero) * (depth + 1)
        effects[idx] = unwound * (o - z) * value
    return effects


def tree_shap(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, float]:
    """Contributions (rows x features) and the base value for feature matrix ``x``."""
    n, n_features = x.shape
    columns, phi, base = np.ascontiguousarray(x.T), np.zeros((n_features, n)), 0.0
    held: dict[tuple, np.ndarray] = {}  # trees share their thresholds, and so their paths' parts

    def holds(feature: int, conds: list[tuple[object, bool]]) -> np.ndarray:
        key = feature, *((frozenset(split) if isinstance(split, set) else split, left) for split, left in conds)
        if key not in held:
            held[key] = _follows(columns[feature], conds)
        return held[key]

    for tree in trees:
        base += tree.weight * tree.expected
        for leaf in tree.leaves:
            case = np.zeros(n, dtype=np.intp)
            for i, (feature, _, conds) in enumerate(leaf.conditions):
                case += holds(feature, conds) * (1 << i)
            for (feature, _, _), effect in zip(leaf.conditions, tree.weight * leaf.effects):
                phi[feature] += effect.take(case)
    return phi.T, base


def shapley_values(model: SpendModel, rows: DataFrame, folder: str, id_col: str = "transaction_id", with_value: bool = False) -> DataFrame:
    """Long table (id, feature, contribution, base_value, prediction) for every row.

    The trees go to the executors as a broadcast; rows are explained where they
    live, one Arrow batch at a time. ``with_value`` adds the row's own ``value`` of the
    feature, which is null for a missing one and for the offer type.
    """
    spark = rows.sparkSession
    trees = read_trees(spark, model.gbt, folder)
    tree_bc = spark.sparkContext.broadcast(trees)
    features = list(model.features)
    inputs = vector_inputs(features)
    framed = model_frame(model.score(rows))
    if CATEGORY in features:
        framed = model.pipeline_model.stages[0].transform(framed)
    own = [F.lit(None) if f == CATEGORY else F.col(f) for f in features] if with_value else []
    given = [f"_value{i}" for i in range(len(own))]
    own = [value.cast("double").alias(name) for name, value in zip(given, own)]
    matrix = framed.select(id_col, *[F.col(c).cast("double").alias(c) for c in inputs], "prediction", *own)

    def explain(batches):
        local_trees = tree_bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[inputs].to_numpy(dtype=float)
            phi, base = tree_shap(local_trees, x)
            n = len(pdf)
            values = {"value": pdf[given].to_numpy(dtype=float).reshape(-1)} if with_value else {}
            yield pd.DataFrame(
                {
                    id_col: np.repeat(pdf[id_col].to_numpy(), len(features)),
                    "feature": np.tile(np.array(features, dtype=object), n),
                    "contribution": phi.reshape(-1),
                    "base_value": np.full(n * len(features), base),
                    "prediction": np.repeat(pdf["prediction"].to_numpy(dtype=float), len(features)),
                    **values,
                }
            )

    schema = f"{id_col} bigint, feature string, contribution double, base_value double, prediction double"
    return matrix.mapInPandas(explain, schema + ", value double" * with_value)


def shapley_summary(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Features ranked by mean |contribution|, with approximate 5/50/95th percentiles."""
    q = F.percentile_approx("contribution", [0.05, 0.5, 0.95], accuracy)
    per_feature = values.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"), q.alias("_q"))
    # One row per feature: ranking the summary in one task is fine.
    return per_feature.select(
        "feature",
        F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))).cast("int").alias("rank"),
        "mean_abs",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def shapley_dependence(values: DataFrame, feature_rows: DataFrame, features: list[str], n_bins: int = 20) -> DataFrame:
    """Mean contribution per equal-width value bucket of each feature, plus a null bucket.

    Contributions that come with their ``value`` are read once and stay where they are;
    others are joined to the values of ``feature_rows`` by id.
    """
    numbers = {f: F.col(f).cast("double") for f in features}
    if "value" not in values.columns:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), value.alias("value")) for f, value in numbers.items()]))
        long_values = feature_rows.select("transaction_id", pairs.alias("_fv")).select("transaction_id", "_fv.*")
        values = values.join(long_values, ["transaction_id", "feature"])
    ends = [F.struct(F.lit(f).alias("feature"), F.min(value).alias("_lo"), F.max(value).alias("_hi")) for f, value in numbers.items()]
    stats = feature_rows.agg(F.array(*ends).alias("_ends")).select(F.inline("_ends")).withColumn("_w", (F.col("_hi") - F.col("_lo")) / n_bins)
    bucketed = values.join(F.broadcast(stats), "feature").withColumn(
        "bucket",
        F.when(F.col("value").isNull(), F.lit(None)).otherwise(
            equal_width_bin(F.col("value"), F.col("_lo"), F.col("_w"), n_bins)
        ),
    )
    return bucketed.groupBy("feature", "bucket").agg(
        F.first("_lo").alias("_lo"),
        F.first("_w").alias("_w"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("contribution").alias("mean_contribution"),
    ).select(
        "feature",
        F.col("bucket").cast("int").alias("bucket"),
        F.when(F.col("bucket").isNotNull(), F.col("_lo") + F.col("bucket") * F.col("_w")).alias("lower"),
        F.when(F.col("bucket").isNotNull(), F.col("_lo") + (F.col("bucket") + 1) * F.col("_w")).alias("upper"),
        "rows",
        "mean_contribution",
    )
