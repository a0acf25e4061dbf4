"""Scalar expressions for integers, ratios and timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, try_divide

_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"


def integer_sql(text: str, sql_type: str = "bigint") -> str:
    """Return SQL that parses ASCII digits with an optional sign and space padding; null if malformed or on overflow."""
    return f"try_cast(regexp_extract({text}, r'{_INTEGER_PATTERN}', 1) AS {sql_type})"


def as_integer(column: str, sql_type: str = "bigint") -> Column:
    """Parse a string column as an integer using `integer_sql`."""
    return F.expr(integer_sql(column, sql_type))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null when the denominator is 0."""
    return try_divide(numerator, denominator)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def size_or_zero(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def array_or_empty(array: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(array, F.array())


def digest(*exprs: str) -> Column:
    """Hash several SQL expressions, distinguishing null from empty strings and preserving value boundaries.

    Uses SHA-256 truncated to 128 bits. The probability of any collision in a trillion distinct inputs is under 1e-14.
    """
    hashes = ", ".join(f"coalesce(sha2(string({expr}), 256), '-')" for expr in exprs)
    return F.expr(f"unhex(left(sha2(concat({hashes}), 256), 32))")


def moment(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Passing the datetime to `F.lit` would shift it by the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would convert it through the session time zone."""
    return F.expr(
        f"cast(date({timestamp_col}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp_col}))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
