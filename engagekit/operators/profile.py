"""Data profiling: missing values, shapes, summaries, distinct counts, keys.

Every profile is one or a few aggregates over full tables; results are
small tables, never collected rows of the data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.functions.quantiles import exact_quantiles

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType,
                 T.FloatType, T.DecimalType)


def _unpivot(row_df: DataFrame, names: list[str], id_cols: dict[str, str],
             value_name: str) -> DataFrame:
    """Turn a one-row frame with a column per name into a row per name."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    ids = [F.lit(v).alias(k) for k, v in id_cols.items()]
    return (row_df.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value_name})")
            .select(*ids, "column_name", value_name))


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows whose value is null or a floating NaN (one scan)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, FLOAT_TYPES) else c.isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    return _unpivot(df.agg(*aggs), df.columns, {"table_name": table_name}, "nulls")


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """min, exact quartiles, mean, max and null count per numeric column.

    One pass gives the simple statistics of all columns; the quartiles of each
    come from its counted values.
    """
    spark = df.sparkSession
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    probs = [0.25, 0.5, 0.75]
    basic = df.agg(*[F.struct(F.min(c).cast("double").alias("min"),
                              F.avg(c).cast("double").alias("mean"),
                              F.max(c).cast("double").alias("max"),
                              F.count_if(F.col(c).isNull()).alias("nulls")).alias(c)
                     for c in columns]).collect()[0]
    quartiles = {c: exact_quantiles(df, c, probs) for c in columns}
    rows = []
    for c in columns:
        b = basic[c]
        q1, med, q3 = [None if v is None else float(v) for v in quartiles[c]]
        rows.append((c, b["min"], q1, med, b["mean"], q3, b["max"], b["nulls"]))
    schema = ("column_name string, min double, q1 double, median double, mean double, "
              "q3 double, max double, nulls bigint")
    return spark.createDataFrame(rows, schema)


def target_summary(df: DataFrame, target: str = "hours_played") -> DataFrame:
    """Six-number summary of one column (one row)."""
    summary = numeric_summary(df, [target])
    return summary.select("min", "q1", "median", "mean", "q3", "max")


def behaviour_counts(log: DataFrame) -> DataFrame:
    """Play records, purchase records, records of exactly one hour, the rest."""
    action = F.col("purchase_play")
    is_play = action == F.lit("play")
    is_purchase = action == F.lit("purchase")
    return log.agg(
        F.count_if(is_play).alias("play_rows"),
        F.count_if(is_purchase).alias("purchase_rows"),
        F.count_if(F.col("hours") == F.lit(1.0)).alias("hours_one_rows"),
        F.count_if(~F.coalesce(is_play | is_purchase, F.lit(False))).alias("other_rows"))


def distinct_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, null counted as one value when present.

    Counting distinct one-field structs makes null a value; Spark plans all
    columns in one scan through an expand step.
    """
    aggs = [F.count_distinct(F.struct(F.col(c))).alias(c) for c in columns]
    return _unpivot(df.agg(*aggs), columns, {"table_name": table_name}, "distinct_values")


def key_frequencies(df: DataFrame, key: str = "name") -> DataFrame:
    """Rows per non-null key value."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_keys(df: DataFrame, key: str = "name") -> DataFrame:
    return key_frequencies(df, key).where(F.col("rows") > 1)


def split_tokens(df: DataFrame, column: str = "genres", sep: str = ";",
                 id_col: str = "appid") -> DataFrame:
    """One row per row and token, with 1-based position; null gives one null token."""
    pieces = F.split(F.col(column), _regex_literal(sep), -1)
    return (df.select(id_col, F.posexplode_outer(pieces).alias("_pos", "token"))
            .select(id_col, (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int")
                    .alias("position"), "token"))


def _regex_literal(sep: str) -> str:
    return re.escape(sep)


def token_vocabulary(df: DataFrame, column: str = "genres", sep: str = ";",
                     id_col: str = "appid") -> DataFrame:
    """Distinct tokens with the number of rows containing each at least once."""
    tokens = split_tokens(df, column, sep, id_col)
    return (tokens.groupBy("token")
            .agg(F.count_distinct(F.col(id_col)).alias("catalogue_rows")))


def duplicate_key_overlap(catalogue: DataFrame, log: DataFrame, key: str = "name",
                          log_key: str = "name") -> DataFrame:
    """Duplicated catalogue names, and how many of them occur in the log."""
    dups = duplicate_keys(catalogue, key).select(key)
    in_log = dups.join(log.select(F.col(log_key).alias(key)).distinct(), key, "left_semi")
    return (dups.agg(F.count(F.lit(1)).alias("duplicated_names"))
            .crossJoin(in_log.agg(F.count(F.lit(1)).alias("in_log"))))


def dataset_profile(combined: DataFrame) -> DataFrame:
    """Distinct users, items, genre strings, publishers, developers and ranges."""
    def nd(c):
        return F.count_distinct(F.struct(F.col(c)))
    return combined.agg(
        nd("userid").alias("users"), nd("name").alias("items"),
        nd("genres").alias("genre_strings"), nd("publisher").alias("publishers"),
        nd("developer").alias("developers"),
        F.min("hours_played").alias("min_hours"), F.max("hours_played").alias("max_hours"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def headline_counts(combined: DataFrame) -> DataFrame:
    """Users, items and rows written with thousands separators."""
    return combined.agg(
        F.format_number(F.count_distinct("userid"), 0).alias("users"),
        F.format_number(F.count_distinct("name"), 0).alias("items"),
        F.format_number(F.count(F.lit(1)), 0).alias("rows"))


def approx_distinct_counts(combined: DataFrame, lg_k: int = 15, exact_below: int = 1000,
                           columns: dict[str, str] | None = None) -> DataFrame:
    """HyperLogLog sketch estimates of distinct users and names.

    A sketch with 2**15 buckets has a relative standard error near 0.6%, so
    the estimate is within 2% in far more than 99 runs of 100.  The sketch
    is a compact binary buffer merged across tasks (and mergeable across
    days with ``hll_union_agg``).  A column whose estimate is small (below
    twice ``exact_below``) is then counted exactly, which is cheap because a
    small cardinality shrinks to at most that many rows per task before the
    shuffle; so counts below ``exact_below`` are always exact.
    """
    columns = columns or {"users": "userid", "items": "name"}
    est = combined.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(out)
                         for out, c in columns.items()]).collect()[0]
    small = [out for out in columns if est[out] < 2 * exact_below]
    values = {out: est[out] for out in columns}
    if small:
        exact = combined.agg(*[F.count_distinct(columns[out]).alias(out)
                               for out in small]).collect()[0]
        values.update({out: exact[out] for out in small})
    schema = ", ".join(f"{out} bigint" for out in columns)
    return combined.sparkSession.createDataFrame([tuple(values[o] for o in columns)], schema)


def approx_quantiles(df: DataFrame, column: str = "hours_played",
                     probs=(0.25, 0.5, 0.75), accuracy: int = 1000) -> DataFrame:
    """Greenwald-Khanna style quantile estimates with rank error 1/accuracy."""
    arr = F.percentile_approx(F.col(column), list(probs), accuracy)
    names = ["q1", "median", "q3"] if tuple(probs) == (0.25, 0.5, 0.75) else \
        [f"q{int(p * 100)}" for p in probs]
    return (df.agg(arr.alias("_q"))
            .select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]))
