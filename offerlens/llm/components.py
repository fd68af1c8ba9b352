"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import settled


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node that isn't the smallest of its component: ``node`` and ``root``.

    ``links`` has two columns of comparable ids. In each round every node tells
    its larger neighbours, then its smaller ones, of the smallest id next to it,
    until all links point straight at a component's root. The rounds grow with the
    logarithm of the component's size. The minimum is aggregated before it is
    joined back, so a node with very many neighbours is no burden to one task.
    """
    a, b = (F.col(name) for name in links.columns)
    links = settled(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state or not now[0]:
            return links
        state = now
        both = links.unionAll(links.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        wide = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = wide.groupBy("node").agg(F.min("root").alias("low"))
        near = wide.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = settled(near.unionAll(low).distinct())
