"""Exact decimal arithmetic on measured levels, and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVEL_TYPE = "decimal(10,2)"
MEAN_TYPE = "decimal(14,6)"
TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def is_decimal_text(text: Column) -> Column:
    """Check whether ``text`` is only digits with an optional minus sign and fractional part."""
    return text.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def is_json_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal string with an optional exponent."""
    return text.rlike(rf"\A{_DECIMAL_PATTERN}([eE][-+]?[0-9]{{1,3}})?\z")


def parse_level(text: Column) -> Column:
    """Parse and round a decimal string to ``LEVEL_TYPE``. Null on invalid input or overflow."""
    return F.when(is_decimal_text(text), text.try_cast(LEVEL_TYPE))


def level_sum(level: Column | str) -> Column:
    """Sum levels or partial sums exactly, with enough precision to avoid overflow."""
    level = F.col(level) if isinstance(level, str) else level
    return F.sum(level.cast(TOTAL_TYPE)).cast(TOTAL_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half away from zero to six decimal places.

    Spark's ``avg`` may use doubles, and a quotient with a larger scale would be rounded twice.
    With a maximum-precision dividend, Spark rounds directly to six decimal places.
    """
    return F.try_divide(total.cast("decimal(38,2)"), count).cast(MEAN_TYPE)


def mean_level(level: Column | str) -> Column:
    """Compute the exact mean of a group's levels, rounded to six decimal places."""
    return exact_mean(level_sum(level), F.count(level))
