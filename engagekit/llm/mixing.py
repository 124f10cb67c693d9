"""Mix a corpus to target weights over a tree of groups.

The tree has one level for each grouping column, such as domain, language and
source; its leaves are the groups of documents.  A token budget starts at the
root.  Children share their parent's budget by weight.  A child can use at most
``epochs`` times the tokens below it; what it can't use goes to its siblings by
their weights, and leaves the parent only when all of them are full.

A leaf repeats its documents for the whole epochs in its budget and takes the
rest from the start of one more epoch, in an order seeded by hash.  The order
is cut without sorting a leaf in one task: hash ranges are summed first, and
only the range that holds the cut is ranked.

Null groups are groups of their own.  Texts without words have no tokens: they
take part in whole epochs, and in the last one if it reaches them.  Rows that
repeat are taken one by one; equal order keys stay or go together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.stages import stored
from engagekit.llm.text_rules import word_array

# A leaf's hash ranges; the one that holds the cut is ranked in one task.
RANGES = 1 << 12


def share_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[tuple[str | None, ...], float],
                  total_tokens: int | None, epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with ``budget``.

    ``weights`` maps a node, named by its values from the top level down, to
    its weight among its siblings.  Nodes that aren't named weigh 1.

    Siblings fill up in the order of capacity by weight.  Those before the cut
    get their capacity, the others share what is left by weight; window sums
    give the cut in one pass a level.
    """
    nodes = leaves.withColumn("room", F.col("tokens") * epochs)
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = nodes.withColumn("budget", F.lit(float(total_tokens)))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        weight = F.lit(1.0)
        for node, value in weights.items():
            if len(node) == depth:
                named = reduce(and_, (F.col(c).eqNullSafe(F.lit(part)) for c, part in zip(path, node)))
                weight = F.when(named, F.lit(float(value))).otherwise(weight)
        level = budgets.groupBy(*path).agg(F.sum("room").cast("double").alias("room"),
                                           F.first("budget").alias("given")) \
            .withColumn("weight", weight)
        fullest = Window.partitionBy(*parent).orderBy(
            F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).asc_nulls_last(), *path)
        filled = F.coalesce(F.sum("room").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        level = level.withColumn("fill", F.when(F.col("weight") > 0, (F.col("given") - filled) / open_weight)) \
            .withColumn("full", F.coalesce(F.col("fill") * F.col("weight") >= F.col("room"), F.lit(False)))
        first_open = F.min(F.when(~F.col("full"), F.struct(
            (F.col("room") / F.col("weight")).alias("order"), "fill"))).over(Window.partitionBy(*parent))
        level = level.withColumn("budget", F.when(F.col("weight") <= 0, 0.0).when(F.col("full"), F.col("room"))
                                 .otherwise(first_open["fill"] * F.col("weight")))
        same = reduce(and_, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in path))
        budgets = budgets.drop("budget").alias("a").join(level.alias("b"), same).select("a.*", "b.budget")
    return budgets.drop("room")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str | None, ...], float],
        total_tokens: int | None = None, epochs: int = 4, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that the mix takes, with ``copies``.

    ``levels`` names each level's grouping expression, from the top down.  A
    document with ``copies`` 2 is used twice; a column of that name is replaced.  ``total_tokens`` is the size of
    the mix in words; by default, that of the corpus.  A leaf's last epoch ends
    before or after the document that crosses its budget, whichever is nearer;
    rows with equal order keys that cross it together are left out.
    """
    names = [f"_level{k}" for k in range(len(levels))]
    tokens = F.size(word_array(F.col("text"))).cast("long")
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    keyed = docs.drop("copies").withColumns({**{n: c.cast("string") for n, c in zip(names, levels.values())}, "_order": order})
    sizes = stored(keyed.select(*names, "_order", tokens.alias("tokens")), "mix_sizes")
    span = F.shiftright("_order", 64 - RANGES.bit_length() + 1).alias("span")
    ranges = stored(sizes.groupBy(*names, span).agg(F.sum("tokens").alias("tokens")), "mix_ranges")

    leaves = ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = stored(share_budgets(leaves, names, weights, total_tokens, epochs)
                     .withColumn("budget", F.round("budget"))
                     .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                                 .otherwise(0))
                     .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                     .drop("tokens"), "mix_budgets")

    def same(*columns: str) -> Column:
        return reduce(and_, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns))

    in_order = Window.partitionBy(*names).orderBy("span")
    before = F.coalesce(F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (ranges.withColumn("before", before).alias("a").join(budgets.alias("b"), same(*names))
           .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
           .select("a.*", "rest").drop("tokens"))
    ranked = (sizes.withColumn("span", span).alias("a").join(cut.alias("b"), same(*names, "span"))
              .groupBy(*(F.col(f"a.{c}") for c in (*names, "_order")), "before", "rest")
              .agg(F.sum("a.tokens").alias("tokens"), F.count("*").alias("rows"))
              .withColumn("sum", F.col("before")
                          + F.sum("tokens").over(Window.partitionBy(*names).orderBy("_order"))))
    nearer_after = F.col("sum") - F.col("rest") < F.col("rest") - (F.col("sum") - F.col("tokens"))
    stop = (ranked.filter("sum > rest").groupBy(*names)
            .agg(F.min(F.struct("_order", (nearer_after & (F.col("rows") == 1)).alias("included"))).alias("stop")))
    plan = stored(budgets.alias("a").join(stop.alias("b"), same(*names), "left").select("a.*", "stop"), "mix_plan")
    in_last = F.coalesce((F.col("a._order") < F.col("b.stop._order"))
                         | ((F.col("a._order") == F.col("b.stop._order")) & F.col("b.stop.included")),
                         F.lit(False)).cast("long")
    return (keyed.alias("a").join(plan.alias("b"), same(*names))
            .select("a.*", (F.col("b.whole") + in_last).cast("int").alias("copies"))
            .filter("copies > 0").drop(*names, "_order"))
