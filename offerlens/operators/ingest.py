"""Ingestion of raw JSON drop files into the event log.

Each line is parsed once into a VARIANT, which keeps the JSON types, so a
quoted number, a cut-short line or a non-object is told apart from a valid
event. Valid lines are then read with the declared event schema; the others go
to a quarantine with their file, line number and text. Merging is by event id
and keeps rows already in the log, so applying the same drops twice adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.prepare import flatten_events
from offerlens.session import stored
from offerlens.sources import schemas

_DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"
_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_of(v: Column, field: str) -> Column:
    """JSON type name of a top-level field, or null when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_null_or_absent(v: Column, field: str) -> Column:
    item = F.try_variant_get(v, f"$.{field}", "variant")
    return item.isNull() | F.is_variant_null(item)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def validate_lines(drops: DataFrame) -> DataFrame:
    """Add ``valid`` and ``problem`` to drop lines (drop_file, line_no, line)."""
    # A line is one JSON value only if what follows it is still where it belongs.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(',"'), F.md5("line"), F.lit('"]')))
    parsed = F.when(F.try_variant_get(pair, "$[1]", "string") == F.md5("line"), F.try_variant_get(pair, "$[0]", "variant"))
    lines, v = drops.withColumn("_json", parsed), F.col("_json")  # a column, so that all checks read one parse
    logged_text = F.try_variant_get(v, "$.logged_at", "string")
    checks = [
        ("not_json_object", v.isNull() | ~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))),
        ("bad_event_id", ~F.coalesce(_type_of(v, "event_id").isin(*_INTEGER), F.lit(False))),
        ("bad_event", ~F.coalesce(_type_of(v, "event") == "STRING", F.lit(False))),
        ("bad_time", ~F.coalesce(_is_number(_type_of(v, "time_since_test_start")), F.lit(False))),
        (
            "bad_value",
            ~(_is_null_or_absent(v, "value") | F.coalesce(_type_of(v, "value").startswith("OBJECT"), F.lit(False))),
        ),
        (
            "bad_account_id",
            ~(_is_null_or_absent(v, "account_id") | F.coalesce(_type_of(v, "account_id") == "STRING", F.lit(False))),
        ),
        (
            "bad_logged_at",
            ~F.coalesce(
                (_type_of(v, "logged_at") == "STRING") & logged_text.rlike(_DATE_AND_TIME) & F.try_to_timestamp(logged_text).isNotNull(),
                F.lit(False),
            ),
        ),
    ]
    problem = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        problem = F.when(failed, F.lit(name)).otherwise(problem)
    return lines.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull()).drop("_json")


def parse_valid_lines(validated: DataFrame) -> DataFrame:
    """Valid lines read with the declared event schema, as raw log rows plus their origin."""
    parsed = F.from_json(F.col("line"), schemas.DROP_LINE)
    rows = validated.where("valid").select("drop_file", "line_no", parsed.alias("_e"))
    # The same text-to-time rule that validated the line reads its time.
    return rows.select("drop_file", "line_no", "_e.*").withColumn("logged_at", F.try_to_timestamp(F.col("logged_at")))


def quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid")).select("drop_file", "line_no", "line", "problem")


MERGED_COLUMNS = [
    "transaction_id",
    "account_id",
    "event",
    "time_since_test_start",
    "offer_id",
    "transaction_amount",
    "offer_reward",
    "logged_at",
    "source",
]


def new_drop_events(valid_rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Drop events whose id is not known yet, one per id (the earliest file and line wins)."""
    payload = [c for c in valid_rows.columns if c != "event_id"]
    chosen = (
        valid_rows.groupBy("event_id")
        .agg(F.min_by(F.struct(*payload), F.struct("drop_file", "line_no")).alias("_row"))
        .select("event_id", "_row.*")
    )
    fresh = chosen.join(known_ids.select(F.col("transaction_id").alias("event_id")), "event_id", "left_anti")
    return flatten_events(fresh).withColumn("source", F.lit("drop")).select(*MERGED_COLUMNS)


def merge_drops(log_events: DataFrame, drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged log (one row per event id, log rows kept) and the quarantined lines."""
    validated = stored(validate_lines(drops))  # a filter on ``valid`` would parse each line again for every check
    log_rows = log_events.withColumn("source", F.lit("log")).select(*MERGED_COLUMNS)
    added = new_drop_events(parse_valid_lines(validated), log_events.select("transaction_id"))
    return log_rows.unionByName(added), quarantine(validated)
