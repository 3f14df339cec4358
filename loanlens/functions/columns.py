"""Scalar column expressions.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off:
a bad conversion or a zero divisor yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Text that is a plain decimal number, optionally padded with white space:
# "12", " 12.50 ", "-3.", ".5". Exponents, thousands separators and words fail.
PLAIN_DECIMAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"

# Text holding an integer, optionally followed by a fraction that is cut off:
# "7", " 7 ", "100.0", "12.7" -> 12. Group 1 is the integer part.
INTEGER_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Double division that is NULL for a NULL operand or a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def lenient_cast(column: Column, source: DataType, target: DataType) -> Column:
    """Cast that never raises.

    Text to an integral type keeps the integer part of a plain number
    ("100.0" -> 100); text to a fractional type accepts plain decimals only.
    Everything else uses ``try_cast``, so overflow and NaN become NULL
    rather than wrapping, clamping or turning into 0.
    """
    if isinstance(source, StringType):
        if isinstance(target, _INTEGRAL):
            digits = F.nullif(F.regexp_extract(column, INTEGER_TEXT, 1), F.lit(""))
            return digits.try_cast(target)
        if isinstance(target, _FRACTIONAL):
            number = F.nullif(F.regexp_extract(column, PLAIN_DECIMAL, 1), F.lit(""))
            return number.try_cast(target)
        if isinstance(target, DateType):
            return F.trim(column).try_cast(target)
    return column.try_cast(target)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, without time zones."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def as_event_time(ntz: Column) -> Column:
    """A timestamp_ntz as a TIMESTAMP with the same epoch microseconds.

    Event-time watermarks need TIMESTAMP; converting through epoch
    microseconds keeps day windows on the wall-clock days of the data,
    whatever the session time zone.
    """
    return F.timestamp_micros(epoch_micros(ntz))


def wall_clock(ts: Column) -> Column:
    """Inverse of :func:`as_event_time`: back to timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")
