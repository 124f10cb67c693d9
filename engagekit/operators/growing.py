"""A profile of a growing log, from one small record per day.

A day's record holds counts and mergeable sketches of its own rows.  Later deliveries
add records and never read earlier rows; the profile up to a day merges the records up
to it.  Distinct counts have a relative standard error near 0.6 %, quartiles a rank
error well below 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_LG_K = 15
QUANTILE_K = 1_000


def daily_records(log: DataFrame) -> DataFrame:
    """(day, rows, users, names, hours): one record per day of ``loaded_at``; the last three are sketches."""
    played = F.when(F.col("purchase_play").endswith("play") & ~F.isnan("hours"), F.col("hours"))
    return log.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("userid", DISTINCT_LG_K).alias("users"),
        F.hll_sketch_agg("name", DISTINCT_LG_K).alias("names"), F.kll_sketch_agg_double(played, QUANTILE_K).alias("hours"))


def profile_by_day(records: DataFrame) -> DataFrame:
    """The profile of all rows up to each day; a day may have several records, one per load.

    The running merge sees one record per day, so its one task stays small.
    """
    days = records.groupBy("day").agg(F.sum("rows").alias("rows"), F.hll_union_agg("users").alias("users"),
                                      F.hll_union_agg("names").alias("names"), F.kll_merge_agg_double("hours").alias("hours"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.select("day", F.sum("rows").over(upto).alias("rows"),
                         F.hll_sketch_estimate(F.hll_union_agg("users").over(upto)).alias("users"),
                         F.hll_sketch_estimate(F.hll_union_agg("names").over(upto)).alias("names"),
                         F.kll_merge_agg_double("hours").over(upto).alias("hours"))
    return merged.select("day", "rows", "users", "names", *[
        F.when(F.kll_sketch_get_n_double("hours") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(p))).alias(name)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
