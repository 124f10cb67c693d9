"""RFC 4180 parsing of single CSV lines held in a string column.

Delivered files arrive as one row per text line, so parsing is a column
expression: a regular expression checks that the whole line is a sequence
of fields (a quoted field may hold commas and doubled quotes), another
extracts the fields, and a higher-order ``transform`` unquotes them.  All of
it runs in the JVM inside generated code.  Possessive quantifiers keep the
regular expressions linear, so very long titles cannot blow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field with doubled quotes inside, or unquoted text
# without commas or quotes.
FIELD = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole line with a comma appended: fields, each followed by a comma.
WELL_FORMED = f"^(?:{FIELD},)*+$"
EXTRACT = f"({FIELD}),"

INTEGER = "^[+-]?[0-9]+$"
DECIMAL = "^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)$"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def well_formed(line: Column) -> Column:
    """True when the line is a sequence of properly quoted fields."""
    return F.concat(line, F.lit(",")).rlike(WELL_FORMED)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a well-formed line, as ``array<string>``.

    Empty fields (quoted or not) stay empty strings here; callers decide
    whether they mean null.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(EXTRACT), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')))
        .otherwise(f))


def is_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Decimal digits with an optional sign that fit the given integer type."""
    return text.rlike(INTEGER) & _fits(text, spark_type)


def _fits(text: Column, spark_type: str) -> Column:
    return text.try_cast(spark_type).isNotNull()


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL) & text.try_cast("double").isNotNull()


def iso_date(text: Column) -> Column:
    """The date of a ``yyyy-mm-dd`` text that names a real day, else null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)
