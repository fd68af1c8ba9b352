"""Global ranks and running sums that do not funnel all rows into one task.

A window with no partition key sorts every row in a single task. Instead, rows
are range-partitioned by a unique sort key and stored. Each range is totalled, the few totals are prefix-summed,
and a window per range adds its local running sum to its offset. Because the
key is unique (ties are broken by an id), ranges stay balanced even when one
score value holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import stored


def _sort_key(order: list[tuple[str, bool]]) -> Column:
    """A struct that sorts ascending in the wanted order (numeric descending keys negated)."""
    return F.struct(*[(-F.col(c) if desc else F.col(c)).alias(f"k{i}") for i, (c, desc) in enumerate(order)])


def global_running_sum(df: DataFrame, order: list[tuple[str, bool]], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows up to and including this one.

    ``order`` lists (column, descending) pairs whose combination is unique per row;
    descending columns are numeric.
    """
    keyed = stored(df.withColumn("_key", _sort_key(order)))
    ranged = stored(keyed.repartitionByRange("_key").withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_total"))
    # One row per range, of which there are as many as shuffle partitions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + F.sum(weight).over(local))
        .drop("_range", "_key", "_offset")
    )


def average_rank(df: DataFrame, value: str, descending: bool, out: str = "avg_rank") -> DataFrame:
    """Add ``out``: the 1-based rank of ``value`` with ties sharing their average rank.

    Rows are first reduced to distinct values with their counts, so ties never
    need a row order. Rows with a null value get a null rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = global_running_sum(counts, [(value, descending)], "_ties", "_through")
    ranked = ranked.select(
        value, (F.col("_through") - F.col("_ties") + 1 + (F.col("_ties") - 1) / 2.0).alias(out), "_ties"
    )
    return df.join(ranked, value, "left").drop("_ties")


def pearson(df: DataFrame, x: str, y: str) -> Column:
    """Aggregate expression for Pearson's r, null when either column is constant or n < 2."""
    n = F.count(F.lit(1))
    sx, sy = F.sum(x), F.sum(y)
    sxx, syy, sxy = F.sum(F.col(x) * F.col(x)), F.sum(F.col(y) * F.col(y)), F.sum(F.col(x) * F.col(y))
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    denom = F.sqrt(vx * vy)
    return F.when((n >= 2) & (vx > 1e-12 * F.greatest(F.lit(1.0), sxx)) & (vy > 1e-12 * F.greatest(F.lit(1.0), syy)), cov / denom)


def spearman(df: DataFrame, x: str, y: str, group: list[str] | None = None) -> DataFrame:
    """Spearman correlation of ``x`` and ``y``: Pearson's r of their average-tied ranks.

    With ``group`` the ranks and the correlation are taken per group. Returns the
    group columns, ``rows`` and ``spearman``. Rows without one of the values don't count.
    """
    df = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    group = group or []
    if group:
        ranked = grouped_average_rank(grouped_average_rank(df, x, group, "_rx"), y, group, "_ry")
    else:
        ranked = average_rank(average_rank(df, x, False, "_rx"), y, False, "_ry")
    return ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), pearson(ranked, "_rx", "_ry").alias("spearman")
    )


def grouped_average_rank(df: DataFrame, value: str, group: list[str], out: str) -> DataFrame:
    """Ascending average-tied rank of ``value`` within each group.

    Distinct (group, value) pairs are ranked by one global running count in
    (group, value) order, cut into balanced ranges; each group's offset (the rows
    of the groups before it) comes from a table with one row per group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_ties"))
    through = global_running_sum(counts, [(g, False) for g in group] + [(value, False)], "_ties", "_through")
    sizes = counts.groupBy(*group).agg(F.sum("_ties").alias("_size"))
    # One row per group: a small table, prefix-summed in one task.
    offsets = sizes.select(
        *group,
        F.coalesce(
            F.sum("_size").over(Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = through.join(offsets, group).select(
        *group,
        value,
        (F.col("_through") - F.col("_offset") - F.col("_ties") + 1 + (F.col("_ties") - 1) / 2.0).alias(out),
    )
    return df.join(ranked, [*group, value], "left")
