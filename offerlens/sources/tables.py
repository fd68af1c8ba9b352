"""Readers and writers for the campaign tables.

Every reader declares its schema, so no job pays an inference scan and a payload
field that never occurs in a file still exists as a null column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from offerlens.operators.prepare import assign_event_ids
from offerlens.sources import schemas


def table_file(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_offer_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(schemas.OFFER_CATALOG).parquet(table_file(source_dir, "offer_catalog"))


def read_account_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ACCOUNT_PROFILES).parquet(table_file(source_dir, "account_profiles"))


def read_offer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(schemas.OFFER_EVENTS).parquet(table_file(source_dir, "offer_events"))


def read_event_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(schemas.EVENT_DROPS).parquet(table_file(source_dir, "event_drops"))


# JSON exports: the catalogue as one JSON array, profiles and events as JSON lines
# (or one pretty-printed array with multi_line=True).


def read_offers_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return spark.read.schema(schemas.OFFER_CATALOG).option("multiLine", multi_line).json(path)


def read_profiles_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return spark.read.schema(schemas.ACCOUNT_PROFILES).option("multiLine", multi_line).json(path)


def read_events_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The log of an export; events without an id get one made of their content."""
    return assign_event_ids(spark.read.schema(schemas.OFFER_EVENTS).option("multiLine", multi_line).json(path))


def has_event_ids(spark: SparkSession, path: str) -> bool:
    """Whether any event of an export (JSON lines) came with an id."""
    return spark.read.schema(schemas.OFFER_EVENTS).json(path).agg(F.max("event_id")).first()[0] is not None


def write_table(df: DataFrame, path: str) -> None:
    """Store a table as Parquet, replacing any earlier version at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back; a missing folder is an error, never an empty table."""
    found = read_table_if_present(spark, path)
    if found is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return found


def read_table_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if is_present(spark, path) else None


def is_present(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; any fault of the storage is an error, not a no."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
