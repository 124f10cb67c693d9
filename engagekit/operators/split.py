"""Seeded, stratified, exact hold-out splits.

A hold-out over rows with salt ``s`` works in four steps:

1. ``lo = min(y)`` and the exact quartiles q1, q2, q3 of y.
2. The stratum of a row is how many of ``y > q1 and q1 > lo``,
   ``y > q2 and q2 > q1``, ``y > q3 and q3 > q2`` hold; tied breaks merge
   strata, so zeros share the first one.
3. ``h`` = lower-case hex MD5 of ``seed|s|userid|appid``.
4. In a stratum of n rows, the first ``ceil(n * fraction)`` rows by
   (h, userid, appid) are held out.

Step 4 is an exact rank per stratum, which a plain window would compute in
one task per stratum.  Instead rows are bucketed by the leading hex digits
of h, which follow the sort order; the buckets are counted, running offsets
over the small (stratum, bucket) table say which bucket holds the last row to
take, and only that bucket's keys are ranked.  All rows are then labelled in
one pass, by comparing them with their stratum's last row.  The result does not
depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.quantiles import value_summary


def hold_out_hash(salt: str, seed: int | str = 1, user: str = "userid",
                  item: str = "appid") -> F.Column:
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt),
                             F.col(user).cast("string"), F.col(item).cast("string")))


def strata(df: DataFrame, target: str) -> F.Column:
    """Stratum column (0 to 3) from the exact quartile breaks of ``target``."""
    _n, lo, (q1, q2, q3) = value_summary(df, target, [0.25, 0.5, 0.75])
    if lo is None:
        return F.lit(0)
    y = F.col(target)
    terms = []
    for q, prev in ((q1, lo), (q2, q1), (q3, q2)):
        if q > prev:
            terms.append(F.when(y > F.lit(q), 1).otherwise(0))
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def stratified_holdout(df: DataFrame, target: str = "hours_played", salt: str = "validation",
                       fraction: float = 0.1, seed: int | str = 1, user: str = "userid",
                       item: str = "appid", prefix_digits: int = 3, materialize=None) -> DataFrame:
    """``df`` with ``stratum`` (int) and ``held_out`` (boolean) columns added.

    (``user``, ``item``) tells rows apart.  ``materialize`` (a function of a
    DataFrame and a label) stores the last row of each stratum, which decides about
    all others.
    """
    keep = materialize or (lambda d, _label: d)
    h = hold_out_hash(salt, seed, user, item)
    base = df.withColumn("stratum", strata(df, target).cast("int"))
    keys = (base.select("stratum", h.alias("_h"), user, item)
            .withColumn("_bucket", F.conv(F.substring("_h", 1, prefix_digits), 16, 10).cast("int")))
    # Small table: at most 4 * 16**prefix_digits rows.
    counts = keys.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    ordered = Window.partitionBy("stratum").orderBy("_bucket")
    take = F.ceil(F.sum("_bn").over(Window.partitionBy("stratum")).cast("double") * F.lit(float(fraction))).cast("bigint")
    # The bucket that holds the last row to take, and that row's place in it.
    last_buckets = (counts.withColumn("_before", F.sum("_bn").over(ordered) - F.col("_bn")).withColumn("_take", take)
                    .where("_before < _take and _take <= _before + _bn")
                    .select("stratum", "_bucket", (F.col("_take") - F.col("_before")).alias("_place")))
    in_bucket = Window.partitionBy("stratum", "_bucket").orderBy("_h", user, item)
    last_rows = keep(keys.join(F.broadcast(last_buckets), ["stratum", "_bucket"])
                 .withColumn("_n", F.row_number().over(in_bucket)).where("_n = _place")
                 .select("stratum", F.struct("_h", user, item).alias("_last")), f"last_{salt}_rows")
    taken = F.struct(h.alias("_h"), F.col(user), F.col(item)) <= F.col("_last")
    return (base.join(F.broadcast(last_rows), "stratum", "left")
            .withColumn("held_out", F.coalesce(taken, F.lit(False))).drop("_last"))


def train_test_validation_split(combined: DataFrame, target: str = "hours_played",
                                fraction: float = 0.1, seed: int | str = 1,
                                user: str = "userid", item: str = "appid",
                                item_name: str = "name",
                                materialize=None) -> DataFrame:
    """Label each row ``train``, ``test``, ``test_cold`` or ``validation``.

    The first hold-out (salt ``validation``) runs over all rows; the second
    (salt ``test``) over the rest, with its breaks recomputed.  A test row
    whose item name or user occurs in no train row is ``test_cold``.  Only
    test loses its cold rows; validation keeps its own.

    ``materialize`` (a function of a DataFrame and a label) stores the last row of
    each hold-out's strata.  Later steps compare rows with it as they read them, so
    neither hold-out is ranked twice and no copy of the whole table is written.
    """
    first = stratified_holdout(combined, target, "validation", fraction, seed, user, item, materialize=materialize)
    validation = first.where("held_out").drop("stratum", "held_out")
    rest = first.where(~F.col("held_out")).drop("stratum", "held_out")
    second = stratified_holdout(rest, target, "test", fraction, seed, user, item, materialize=materialize)
    train = second.where(~F.col("held_out")).drop("stratum", "held_out")
    test = second.where("held_out").drop("stratum", "held_out")
    train_items = train.select(item_name).distinct().withColumn("_warm_item", F.lit(True))
    train_users = train.select(user).distinct().withColumn("_warm_user", F.lit(True))
    labelled_test = (test.join(train_items, item_name, "left")
                         .join(train_users, user, "left")
                         .withColumn("split",
                                     F.when(F.col("_warm_item") & F.col("_warm_user"),
                                            F.lit("test")).otherwise(F.lit("test_cold")))
                         .drop("_warm_item", "_warm_user"))
    return (train.withColumn("split", F.lit("train"))
            .unionByName(labelled_test)
            .unionByName(validation.withColumn("split", F.lit("validation"))))


def warm_start_filter(test: DataFrame, train: DataFrame, user: str = "userid",
                      item_name: str = "name") -> DataFrame:
    """Test rows whose item and whose user each occur somewhere in train.

    Two semi joins, one per key, not one on the pair: the item and the user
    may come from different train rows.  Each key is reduced to its distinct
    values before the join, so a hot item reaches no task with all its rows.
    """
    return (test.join(train.select(item_name).distinct(), item_name, "left_semi")
                .join(train.select(user).distinct(), user, "left_semi"))
