"""UTC time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    stack,
    timestamp_micros,
    try_multiply,
    unix_micros,
    unix_seconds,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(ts: Column | str, bucket_micros: int) -> Column:
    """Round `ts` down to the start of its UTC bucket, which is `bucket_micros` microseconds wide."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(bucket_micros)))


def explode_time_buckets(ts: Column | str) -> Column:
    """Explode `ts` into two (`grain`, `bucket_start`) rows: one for its UTC 'hour' and one for its 'day'."""
    buckets = stack(
        lit(2), lit("hour"), floor_time(ts, HOUR), lit("day"), floor_time(ts, DAY)
    )
    return buckets.alias("grain", "bucket_start")


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add `micros` microseconds to `ts`."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of `ts`."""
    return date_from_unix_date(floor(unix_seconds(ts) / (DAY // SECOND)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return (pmod(unix_micros(ts), lit(DAY)) / HOUR).cast("int")


def epoch_nanos(ts: Column | str) -> Column:
    """Convert `ts` to epoch nanoseconds, or null on BIGINT overflow (outside the years 1677 to 2262)."""
    return try_multiply(unix_micros(ts), lit(1000))


def from_epoch_nanos(nanos_col: str) -> Column:
    """Convert the epoch nanoseconds in `nanos_col` to a timestamp, truncated to microseconds."""
    return expr(f"timestamp_micros(`{nanos_col}` DIV 1000)")
