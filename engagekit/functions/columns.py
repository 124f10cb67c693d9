"""Scalar column expressions shared by the operators.

All are built-in Spark expressions, so they compile into whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement_value(action: Column, hours: Column) -> Column:
    """Hours played for a play record, 0 for a purchase, null otherwise.

    The action is matched by a literal, case-sensitive suffix: ``play`` gives
    the record's hours and ``purchase`` gives 0 (a purchase carries a 1.0
    placeholder, not time played).  Anything else (``refund``, ``Play``,
    ``play `` with a trailing space) has no value, and neither has a play whose
    hours aren't a number.
    """
    return (F.when(action.endswith("play") & ~F.isnan(hours), hours)
             .when(action.endswith("purchase"), F.lit(0.0)))


def rating_percent(positive: Column, negative: Column) -> Column:
    """Ceiling of ``positive * 100 / (positive + negative)``, in doubles.

    Multiplying before dividing matters (7 and 93 give 7, not 8).  A zero
    vote total or a null count gives null.
    """
    pos = positive.cast("double")
    total = (positive.cast("double") + negative.cast("double"))
    return F.ceil(F.try_divide(pos * F.lit(100.0), total)).cast("bigint")


def release_year(date: Column) -> Column:
    """Calendar year of a date, as an integer; null for a null date."""
    return F.year(date).cast("int")


def thousands(count: Column) -> Column:
    """A whole number written with a comma every three digits."""
    return F.format_number(count.cast("bigint"), 0)


def exact_hours_sum(hours: Column) -> Column:
    """Sum of hours computed exactly, as a decimal with 18 digits after the point.

    A floating sum depends on the order in which tasks add rows, so its last
    digits (and with them distinct values, ties and quartile breaks) would
    change with partitioning.  There are 20 digits before the point.  Values
    that aren't numbers or don't fit count as missing.
    """
    return F.sum(hours.try_cast("decimal(38,18)")).cast("double")
