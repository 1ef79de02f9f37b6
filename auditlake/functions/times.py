"""Timestamp conversions, clock-aligned bins and lookback windows. All times are UTC."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
MONTH = timedelta(days=30)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(value: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to an aware UTC datetime, assuming UTC if naive."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (
        utc(value) - _EPOCH if isinstance(value, datetime) else value
    ) // MICROSECOND


def from_micros(value: int | None) -> datetime | None:
    return None if value is None else _EPOCH + value * MICROSECOND


def bin_start(time_col: Column | str, width: timedelta) -> Column:
    """Return the start of the clock-aligned bin that contains `time_col`."""
    epoch_micros = F.unix_micros(time_col)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(micros(width))))


def count_per_bin(
    events: DataFrame,
    keys: Sequence[str],
    count_col: str,
    width: timedelta,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count events as `count_col` and compute any `extra_aggs`, grouped by `bin_start` and `keys`.

    Also supports streaming. The bins are Spark tumbling windows, so a watermarked stream evicts a
    window's state once the watermark passes it.
    """
    window = F.window("event_time", f"{micros(width)} microseconds")
    counts = events.groupBy(window, *keys).agg(
        F.count("*").alias(count_col), *extra_aggs
    )
    return counts.select(F.col("window.start").alias("bin_start"), *counts.columns[1:])


def from_unix_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp truncated to microseconds; null unless positive."""
    return F.when(
        nanos > 0, F.timestamp_micros(F.call_function("div", nanos, F.lit(1000)))
    )


def within(time_col: str, as_of: datetime, lookback: timedelta | None) -> Column:
    """Check whether `time_col` is in `[as_of - lookback, as_of]`; None means no lower bound."""
    end = utc(as_of)
    return (
        F.col(time_col) <= end
        if lookback is None
        else F.col(time_col).between(end - lookback, end)
    )


def recent(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None,
    time_col: str = "event_time",
) -> DataFrame:
    """Filter to rows `within` the lookback, pruning `event_date` partitions where possible."""
    if (
        time_col == "event_time"
        and lookback is not None
        and "event_date" in events.columns
    ):
        end = utc(as_of)
        events = events.filter(
            F.col("event_date").between((end - lookback).date(), end.date())
        )
    return events.filter(within(time_col, as_of, lookback))


def generate_hour_range(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Generate one `hour` row for every clock hour that begins in `[start, end)`."""
    step = micros(HOUR)
    first = -(-micros(start) // step) * step
    return spark.range(first, micros(end), step).select(
        F.timestamp_micros("id").alias("hour")
    )
