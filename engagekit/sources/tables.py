"""Typed readers for the store's tables.

Each table is a parquet dataset named ``<root>/<name>.parquet``.  Reads go
through ``spark.read.parquet`` so column pruning and filter pushdown reach the
scan; the declared schemas document the columns and are checked on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOGUE_COLUMNS = [
    "appid", "name", "release_date", "english", "developer", "publisher",
    "platforms", "required_age", "categories", "genres", "steamspy_tags",
    "achievements", "positive_ratings", "negative_ratings",
    "average_playtime", "median_playtime", "owners", "price",
]

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("english", T.IntegerType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("platforms", T.StringType()),
    T.StructField("required_age", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("steamspy_tags", T.StringType()),
    T.StructField("achievements", T.IntegerType()),
    T.StructField("positive_ratings", T.LongType()),
    T.StructField("negative_ratings", T.LongType()),
    T.StructField("average_playtime", T.IntegerType()),
    T.StructField("median_playtime", T.IntegerType()),
    T.StructField("owners", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PLAY_LOG_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("purchase_play", T.StringType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("dummy", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "game_catalogue": CATALOGUE_SCHEMA,
    "play_log": PLAY_LOG_SCHEMA,
    "catalogue_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the store's tables, keeping its declared column order."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_catalogue")


def read_play_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log")


def read_catalogue_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue_lines")


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")
