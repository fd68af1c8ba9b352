"""Keeping intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import storage_root

# A table of at most this many short rows may be sent to every executor.
SMALL_ROWS = 50_000


def settled(df: DataFrame) -> DataFrame:
    """The table computed once and kept in the shared checkpoint folder.

    Later steps read it from there, also after an executor is lost. Spark removes
    the files when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """A settled table of short rows, marked for broadcast only if it has few rows."""
    return F.broadcast(df) if len(df.limit(rows + 1).select(F.lit(1)).collect()) <= rows else df


def whole_rows(docs: DataFrame, *used: str) -> DataFrame:
    """All columns of each row as one struct ``row``, beside those that are used.

    Whatever other columns a table has, their names can't clash with an
    operator's own; ``select("row.*")`` gives the table back.
    """
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), *used)
