"""Exploratory questions over the combined table, and the data behind charts.

Rankings keep ties: "the top n" means every row whose rank (1 plus the
number of rows strictly ahead of it) is at most n, so more than n rows can
come back.  ``rank`` with a filter on it is planned with a partial
per-task limit before the final sort, so only candidates are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.columns import exact_hours_sum


def top_n_with_ties(df: DataFrame, weight: str, n: int) -> DataFrame:
    """Rows whose ``weight`` ranks at most ``n`` in descending order, ties kept."""
    w = Window.orderBy(F.col(weight).desc_nulls_last())
    return (df.withColumn("rank", F.rank().over(w).cast("int"))
              .where(F.col("rank") <= n))


def user_activity(combined: DataFrame) -> DataFrame:
    """Combined rows per user."""
    return combined.groupBy("userid").agg(F.count(F.lit(1)).alias("rows"))


def item_totals(combined: DataFrame) -> DataFrame:
    """Total hours played per game name, fanned-out rows included."""
    return combined.groupBy("name").agg(
        exact_hours_sum(F.col("hours_played")).alias("total_hours_played"))


def value_shares(combined: DataFrame, value: str = "hours_played") -> DataFrame:
    """Count of each distinct value and its percent of all rows.

    The total is a one-row aggregate joined onto the per-value counts, so
    it is broadcast with a proven size of one row.
    """
    counts = combined.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    total = combined.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(value, "rows",
                    (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("pct_of_total")))


def tail_distribution(combined: DataFrame, threshold: float = 34.9) -> DataFrame:
    """Value shares at or above a threshold; percents stay relative to all rows."""
    return value_shares(combined).where(F.col("hours_played") >= F.lit(threshold))


def tail_share(combined: DataFrame, threshold: float = 34.9) -> DataFrame:
    """Percent of rows whose hours played reach the threshold."""
    return combined.agg(
        (F.lit(100.0) * F.count_if(F.col("hours_played") >= F.lit(threshold))
         / F.count(F.lit(1))).alias("pct"))


def top_users(combined: DataFrame, n: int = 20) -> DataFrame:
    return top_n_with_ties(user_activity(combined), "rows", n).select("userid", "rows", "rank")


def top_values(combined: DataFrame, n: int = 20) -> DataFrame:
    return (top_n_with_ties(value_shares(combined), "rows", n)
            .select("hours_played", "rows", "pct_of_total", "rank"))


def top_items(combined: DataFrame, n: int = 10) -> DataFrame:
    return (top_n_with_ties(item_totals(combined), "total_hours_played", n)
            .select("name", "total_hours_played", "rank"))


def group_size(combined: DataFrame, key: str = "genres") -> DataFrame:
    """Every row with the number of rows sharing its ``key`` (null is a group).

    A grouped count joined back on the key replaces a window, so a hot
    genre string is counted with partial aggregation instead of being
    gathered into one task.
    """
    sizes = combined.groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_rows_"))
    joined = combined.alias("c").join(sizes.alias("s"),
                                      F.col(f"c.{key}").eqNullSafe(F.col(f"s.{key}")))
    return joined.select(F.col("c.userid").alias("userid"), F.col("c.appid").alias("appid"),
                         F.col(f"c.{key}").alias(key),
                         F.col(f"s.{key}_rows_").alias("genre_rows" if key == "genres"
                                                       else f"{key}_rows"))


def genre_counts(combined: DataFrame) -> DataFrame:
    """Rows per whole, unsplit genre string."""
    return combined.groupBy("genres").agg(F.count(F.lit(1)).alias("rows"))


def activity_histogram(combined: DataFrame, bins: int = 30) -> DataFrame:
    """Users binned by their number of combined rows, for a log-scaled chart.

    With ``w = (max - min) / (bins - 1)`` the bin of x is
    ``ceil(x / w - 0.5)``, centred on multiples of w; equal counts give a
    single bin 0.  The range is a one-row aggregate joined onto the users.
    """
    activity = user_activity(combined)
    rng = activity.agg(((F.max("rows") - F.min("rows")) / F.lit(float(bins - 1))).alias("_w"))
    binned = activity.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("_w") == 0, F.lit(0).cast("bigint"))
         .otherwise(F.ceil(F.col("rows") / F.col("_w") - F.lit(0.5))).cast("bigint").alias("bin"),
        "_w")
    return (binned.groupBy("bin", "_w").agg(F.count(F.lit(1)).alias("users"))
            .select("bin", (F.col("bin") * F.col("_w")).alias("center"), "users",
                    F.log10(F.col("users").cast("double")).alias("log10_users")))


def value_density(combined: DataFrame, key: str, width: float = 10.0) -> DataFrame:
    """Rows and largest hours per (key, hours band) for a scatter chart."""
    band = F.floor(F.col("hours_played") / F.lit(float(width))).cast("bigint")
    return (combined.groupBy(key, band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("hours_played").alias("max_hours")))


def item_value_density(combined: DataFrame, width: float = 10.0) -> DataFrame:
    return value_density(combined, "name", width)


def rating_value_density(combined: DataFrame, width: float = 10.0) -> DataFrame:
    return value_density(combined, "user_ratings", width)


def genre_token_engagement(combined: DataFrame, sep: str = ";") -> DataFrame:
    """Rows, users and hours per genre token of the combined table.

    Each row's genre string is split on ``sep`` and its distinct tokens
    kept, byte for byte (an empty token after a trailing separator counts;
    a null genre string is one null token).  A popular token spans a large
    share of rows, so everything is a partial aggregate; hours are added as
    exact decimals, so totals do not depend on partitioning.
    """
    tokens = F.array_distinct(F.split(F.col("genres"), re.escape(sep), -1))
    exploded = combined.select("userid", "hours_played",
                               F.explode_outer(tokens).alias("token"))
    return (exploded.groupBy("token")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userid").alias("users"),
                 exact_hours_sum(F.col("hours_played")).alias("total_hours"))
            .select("token", "rows", "users", "total_hours",
                    (F.col("total_hours") / F.col("rows")).alias("mean_hours")))
