"""offerlens: promotional-offer analytics on Spark.

Rebuilds each offer's lifecycle (received, viewed, completed, expired) from a raw
event log, audits the inputs, assembles treated and control cohorts with their
post-offer spend, and fits, tunes, explains and evaluates boosted-tree spend
models. Every operator takes and returns Spark DataFrames so the work stays on
the executors.
"""

__all__ = ["settings"]
