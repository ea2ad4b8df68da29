"""Decode SNMP wire values to numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

from fleetgauge.functions.text import ASCII_SPACE, regexp_extract_or_null

# Wire tags of the SNMP value types.
INTEGER = 0x02
OCTET_STRING = 0x04
COUNTER32 = 0x41
TIME_TICKS = 0x43
COUNTER64 = 0x46
GAUGE_TAGS = (INTEGER, OCTET_STRING, TIME_TICKS)

MILLIS_PER_TICK = 10
# Maximum number of leading bytes read when parsing a string value as a number.
NUMERIC_TEXT_BYTES = 127

_HEX_PATTERN = r"0x(?:[0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)(?:p[+-]?[0-9]+)?"
_DECIMAL_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
_NUMBER_PATTERN = (
    rf"(?i)\A{ASCII_SPACE}*([+-]?(?:{_HEX_PATTERN}|{_DECIMAL_PATTERN}|inf|nan))"
)


def parse_leading_number(raw_bytes: Column | str) -> Column:
    """Parse the numeric prefix of `raw_bytes` following C's `strtod` rules, or return null if there is none."""
    number = regexp_extract_or_null(
        substring(raw_bytes, 1, NUMERIC_TEXT_BYTES).cast("string"), _NUMBER_PATTERN
    )
    # The JVM parses hexadecimal only with an exponent, and NaN only without a sign.
    number = regexp_replace(number, r"(?i)x[0-9a-f.]+\z", "$0p0")
    return regexp_replace(number, r"(?i)\A[+-]nan", "NaN").cast("double")


def has_gauge_type() -> Column:
    """Return whether `value_tag` is one of the exported types."""
    return col("value_tag").isin(*GAUGE_TAGS)


def decode_reported_value() -> Column:
    """Decode `value_tag`, `int_value` and `raw_value` to a number or null. TimeTicks are converted to milliseconds."""
    tag = col("value_tag")
    int_value = col("int_value").cast("double")
    return (
        when(tag == INTEGER, int_value)
        .when(tag == TIME_TICKS, int_value * MILLIS_PER_TICK)
        .when(tag == OCTET_STRING, parse_leading_number("raw_value"))
    )


def decode_gauge_value() -> Column:
    """Return the value to export: the reported number, or 0 if the device reported none."""
    return coalesce(decode_reported_value(), lit(0.0))


def is_finite(value: Column | str) -> Column:
    """Return whether `value` is finite. The comparison also excludes NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def split_unsigned_counter(raw_bytes: Column | str) -> dict[str, Column]:
    """Split an unsigned big-endian counter of up to nine bytes into two BIGINTs, as `high` * 2**32 + `low`."""
    hex_digits = lpad(F.hex(raw_bytes), 18, "0")
    return {
        "high": conv(substring(hex_digits, 1, 10), 16, 10).cast("bigint"),
        "low": conv(substring(hex_digits, 11, 8), 16, 10).cast("bigint"),
    }
