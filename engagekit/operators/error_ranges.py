"""How far chance could move the errors of models that are scored on the same rows.

The rows are drawn again and again by hashed Poisson weights (mean 1), which need no
state: any task gives a row the same weight.  A row is hashed once for each resample.
All resamples are added up in one aggregate, with a row per task and resample before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chances that a Poisson number with mean 1 is at most 0, 1, ..., 6.
POISSON = (0.367879, 0.735759, 0.919699, 0.981012, 0.996340, 0.999406, 0.999917)


def resampled_errors(errors: DataFrame, methods: list[str], resamples: int = 200, seed: int | str = 1,
                     keys: tuple[str, ...] = ("userid", "appid")) -> DataFrame:
    """(resample, method, rmse) from ``errors``: the keys, and ``errors`` with one error per method."""
    def digits(resample: Column) -> Column:
        text = F.concat_ws("|", F.lit(str(seed)), resample.cast("string"), *[F.col(k).cast("string") for k in keys])
        return F.substring(F.md5(text), 1, 8)

    # Hex digits of one length sort like their numbers.
    weight = sum((F.when(F.col("digits") >= f"{math.ceil(chance * 16 ** 8):08x}", 1).otherwise(0) for chance in POISSON),
                 F.lit(0))
    # Each row makes much work, so even a small file is dealt to all tasks.
    tasks = int(errors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = (errors.repartition(tasks, *keys)
             .select("errors", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(resamples)), digits)).alias("place", "digits"))
             .select((F.col("place") + 1).alias("resample"), "errors", weight.alias("weight")).where("weight > 0"))
    squares = [F.sum(F.col("weight") * F.col("errors")[k] * F.col("errors")[k]) for k in range(len(methods))]
    return drawn.groupBy("resample").agg(F.array(*[
        F.struct(F.lit(method).alias("method"), F.sqrt(total / F.sum("weight")).alias("rmse"))
        for method, total in zip(methods, squares)]).alias("scores")).select("resample", F.inline("scores"))


def error_ranges(resampled: DataFrame, best: str | None) -> DataFrame:
    """(method, low, high, behind_low, behind_high): where 95 % of the errors lie, and of their distance to ``best``."""
    leader = resampled.where(F.col("method") == F.lit(best)).select("resample", F.col("rmse").alias("leader"))
    behind = F.col("rmse") - F.col("leader")
    return resampled.join(leader, "resample", "left").groupBy("method").agg(
        F.percentile("rmse", 0.025).alias("low"), F.percentile("rmse", 0.975).alias("high"),
        F.percentile(behind, 0.025).alias("behind_low"), F.percentile(behind, 0.975).alias("behind_high"))
