"""Exact quantiles by linear interpolation, computed without one big task.

The quantile at probability p of n sorted values is the value at position
``(n - 1) p`` (0-based), interpolated linearly between its two neighbours
(type 7 of Hyndman and Fan; 1, 2, 3, 10 give 1.75, 2.5, 4.75 for the
quartiles).

Spark's exact ``percentile`` keeps every distinct value of the column in a
single final buffer.  So the distinct values are first counted with a
partial aggregate.  Then the values are cut into ranges by
approximate quantiles of the distinct values and counted per range, and
only the few ranges holding a wanted position are ranked, each in its own
task.  The Spark driver sees the per-range counts (bounded by ``ranges``) and
the handful of values asked for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = (n - 1) * p
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def value_summary(df: DataFrame, column: str, probs: list[float], ranges: int = 1024
                  ) -> tuple[int, float | None, list[float | None]]:
    """Row count, minimum and exact type-7 quantiles of the non-null values.

    Distinct values are counted first (a partial aggregate).  The value ranges
    are cut at approximate quantiles, and only the ranges holding a wanted
    position are ranked.
    """
    values = (df.select(F.col(column).cast("double").alias("v"))
                .where(F.col("v").isNotNull() & ~F.isnan("v")))
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).cache()
    try:
        summary = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"),
                             F.min("v").alias("lo")).collect()[0]
        n = summary["n"]
        if not n:
            return 0, None, [None for _ in probs]
        return int(n), summary["lo"], _bucketed(counts, int(n), int(summary["d"]), probs, ranges)
    finally:
        counts.unpersist()


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    ranges: int = 1024) -> list[float | None]:
    """Exact type-7 quantiles of the non-null values of ``column``.

    Returns one float per probability, or ``None`` for each when the column
    has no non-null value.
    """
    return value_summary(df, column, probs, ranges)[2]


def _bucketed(counts: DataFrame, n: int, distinct: int, probs: list[float],
              ranges: int) -> list[float]:
    """Exact quantiles from (value, count) pairs without one big task."""
    wanted = _positions(n, probs)
    ranks_needed = sorted({r for lo, hi, _ in wanted for r in (lo, hi)})
    if distinct <= ranges:
        bucket = F.lit(0)
    else:
        qs = [i / ranges for i in range(1, ranges)]
        boundaries = sorted(set(counts.agg(
            F.percentile_approx("v", qs, 10 * ranges).alias("b")).collect()[0]["b"]))
        arr = F.array(*[F.lit(float(b)) for b in boundaries])
        # Range index: how many boundaries lie strictly below the value.
        bucket = F.size(F.filter(arr, lambda b: b < F.col("v")))
    bucketed = counts.select("v", "c", bucket.alias("b"))
    per_bucket = (bucketed.groupBy("b").agg(F.sum("c").alias("bc"))
                  .orderBy("b").collect())
    starts = {}
    running = 0
    for row in per_bucket:
        starts[row["b"]] = running
        running += row["bc"]
    needed_buckets = {}
    for r in ranks_needed:
        for row in per_bucket:
            s = starts[row["b"]]
            if s <= r < s + row["bc"]:
                needed_buckets.setdefault(row["b"], []).append(r)
                break
    start_map = F.create_map(*[x for b in needed_buckets
                               for x in (F.lit(b), F.lit(starts[b]))])
    w = (Window.partitionBy("b").orderBy("v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (bucketed.where(F.col("b").isin(list(needed_buckets)))
              .withColumn("end", start_map[F.col("b")] + F.sum("c").over(w))
              .withColumn("start", F.col("end") - F.col("c")))
    cond = None
    for r in ranks_needed:
        c = (F.col("start") <= r) & (F.lit(r) < F.col("end"))
        cond = c if cond is None else (cond | c)
    rows = picked.where(cond).select("v", "start", "end").collect()
    at = {}
    for r in ranks_needed:
        for row in rows:
            if row["start"] <= r < row["end"]:
                at[r] = row["v"]
                break
    return [at[lo] + (at[hi] - at[lo]) * frac for lo, hi, frac in wanted]
