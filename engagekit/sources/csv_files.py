"""Readers and writers for catalogue and purchase/play CSV files.

A catalogue file has a header line and the 18 catalogue columns; a log file
has no header and five columns (userid, name, purchase_play, hours, dummy).
Schemas are stated, never inferred, and quoting follows RFC 4180 (a quote
inside a quoted field is doubled).  Spark's CSV reader splits the files
across tasks and prunes unread columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagekit.sources.tables import CATALOGUE_SCHEMA

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("purchase_play", T.StringType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("dummy", T.IntegerType()),
])

# Quotes are doubled inside quoted fields, and text keeps its white space.
_QUOTING = {"quote": '"', "escape": '"', "multiLine": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_catalogue_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Catalogue rows from CSV files with a header line, by the stated schema."""
    return (spark.read.options(**_QUOTING).option("header", "true").option("mode", mode)
            .option("dateFormat", "yyyy-MM-dd").schema(CATALOGUE_SCHEMA).csv(path))


def read_interactions_csv(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Purchase/play rows from headerless CSV files, by the stated schema."""
    return (spark.read.options(**_QUOTING).option("header", "false").option("mode", mode)
            .schema(INTERACTIONS_SCHEMA).csv(path))


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write rows as CSV with RFC 4180 quoting."""
    (df.write.options(**_QUOTING).option("header", str(header).lower())
     .option("dateFormat", "yyyy-MM-dd").mode("errorifexists").csv(path))
