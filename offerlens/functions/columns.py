"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens import settings


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_flag(channels: Column | str, channel: str) -> Column:
    """1 if the channel list holds ``channel`` exactly, 0 if not, null for a null list.

    ``exists`` compares element by element, so a null element never turns a miss
    into null as ``array_contains`` would.
    """
    arr = col_or_name(channels)
    return F.when(arr.isNull(), F.lit(None)).otherwise(
        F.exists(arr, lambda x: F.coalesce(x == F.lit(channel), F.lit(False))).cast("int")
    )


def compact_date(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text: exactly eight digits forming a calendar date, else null."""
    t = col_or_name(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date")
    return F.when(t.rlike("^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == t), parsed)


def days_before(reference_date: str, date: Column | str) -> Column:
    """Whole days from ``date`` to the reference date; negative for later dates."""
    return F.datediff(F.to_date(F.lit(reference_date)), col_or_name(date))


def account_split(account_id: Column | str, train_share: int = settings.TRAIN_SHARE) -> Column:
    """'train' for about ``train_share`` percent of accounts, 'test' for the rest.

    Spark's ``hash`` equals Murmur3 x86_32 with seed 42 over the UTF-8 bytes for ids of
    a multiple of four bytes; it takes the last bytes of others in its own way. The
    remainder keeps the hash's sign, and taking ``abs`` after it never overflows.
    """
    h = F.hash(col_or_name(account_id))
    return F.when(F.abs(h % 100) < train_share, F.lit("train")).otherwise(F.lit("test"))


def event_epoch_seconds(time_since_test_start: Column | str) -> Column:
    """Event instant in seconds since 1970: test start plus the day offset."""
    return F.lit(float(settings.TEST_START_EPOCH_SECONDS)) + col_or_name(time_since_test_start) * 86400.0


def logging_delay_hours(logged_at: Column | str, time_since_test_start: Column | str) -> Column:
    """Hours from the event instant to the moment the logger stored the row."""
    logged_seconds = F.unix_micros(col_or_name(logged_at)).cast("double") / 1e6
    return (logged_seconds - event_epoch_seconds(time_since_test_start)) / 3600.0


def equal_width_bin(value: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """Bin index in [0, n_bins): the maximum falls in the last bin; zero width gives bin 0."""
    raw = F.floor(F.try_divide(value - lo, width)).cast("int")
    return F.when((width == 0) | width.isNull(), F.lit(0)).otherwise(F.least(raw, F.lit(n_bins - 1)))


def md5_score(key: Column | str) -> Column:
    """A repeatable pseudo-random score: the first 8 hex digits of md5(text of key)."""
    return F.conv(F.substring(F.md5(col_or_name(key).cast("string")), 1, 8), 16, 10).cast("double")
