"""Declared schemas of the raw inputs; nothing is inferred from the data."""

from pyspark.sql import types as T

OFFER_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("duration", T.DoubleType()),
        T.StructField("min_value", T.LongType()),
        T.StructField("discount_value", T.LongType()),
    ]
)

ACCOUNT_PROFILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("credit_card_limit", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_on", T.StringType()),
    ]
)

EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("offer id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("reward", T.DoubleType()),
    ]
)

OFFER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("value", EVENT_PAYLOAD),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

EVENT_DROPS = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# One JSON line of a drop file: the event layout with logged_at as ISO-8601 text.
DROP_LINE = T.StructType(
    [f if f.name != "logged_at" else T.StructField("logged_at", T.StringType()) for f in OFFER_EVENTS.fields]
)

# The flattened event row every later operator works on.
PREPARED_EVENTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("offer_reward", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
