"""Top-k unowned items per user from an item-then-user bias model.

The predicted hours of user u for item i are ``(mu + b_i) + b_u``, and the
answer orders a user's unowned items by predicted hours descending, then
name ascending.  Adding ``b_u`` to ``mu + b_i`` never reverses an order, so
along one global order of items (b_i descending, name ascending) every
user's predictions never increase.  Hence, with C the first k unowned items
of u along that order and p the prediction of the k-th of them, the answer
is the first k, by predicted hours and name, of C together with the later
unowned items whose prediction equals p exactly (floating rounding can make
two different item effects give one prediction).

C lies among the first ``k + owned(u)`` global ranks, so each user gets
exactly that many candidate ranks (never the user-by-item product), owned
ranks are removed by an anti join, and a per-user top-k keeps the first k.
Candidate ranks are generated in chunks that are spread over tasks, so a
user owning a large share of the catalogue is not expanded in one task.
The later tied items form one run of ranks right after the k-th.  Items
with exactly the k-th's effect follow it in name order, so they can only
enter when the first k already hold a rounding tie; otherwise the run can
only start at the next distinct effect.  One lookup per user at that rank
finds the users whose run is not empty, and only for them windows of
doubling width are added until the run ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.models import AdditiveModel
from engagekit.operators.ranking import rank_by_score

CHUNK = 1024


def recommend_unowned(combined: DataFrame, model: AdditiveModel, k: int = 10,
                      user: str = "userid", item: str = "name",
                      materialize=None) -> DataFrame:
    """``userid, rank, name, predicted`` for ranks 1..k per user of ``combined``."""
    if model.keys != [item, user]:
        raise ValueError("expects a model fitted on the item, then the user")
    items, users = model.effects
    owned = combined.select(user, item).distinct()
    return top_unowned(owned, items, users, model.mu, k, user, item, materialize)


def rank_unplayed(combined: DataFrame, model: AdditiveModel, user: str = "userid", item: str = "name",
                  target: str = "hours_played") -> DataFrame:
    """``userid, name, predicted, rank`` for every game a user has but never played.

    ``model`` is fitted on the item, then the user; an effect it lacks counts
    0.  A user's games are ranked by item effect, rounded so that the order in
    which its sum was taken can't decide, then by name.
    """
    unplayed = combined.where(F.col(target) == 0).select(user, item).distinct()
    effects = model.effects[0].select(item, F.round("effect", 6).alias("_effect"))
    order = Window.partitionBy(user).orderBy(F.coalesce("_effect", F.lit(0.0)).desc(), item)
    return (model.transform(unplayed, cold_start="zero", output="predicted").join(effects, item, "left")
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select(user, item, "predicted", "rank"))


def list_hits(owned: DataFrame, wanted: DataFrame, scores: DataFrame, k: int = 10, user: str = "userid",
              item: str = "name", materialize=None) -> DataFrame:
    """How many ``wanted`` (user, item) pairs are among each user's first ``k`` items not in ``owned``.

    ``scores`` has (item, score) for all items that can be listed; items are in the
    order of score, descending, then item.  One row: users, wanted, listed, hits,
    precision and recall.  No lists are built: an item's place on a user's list is
    its place in the common order less the user's own items before it.  All of
    ``owned`` must have a score, and each wanted pair's user must own something.
    """
    keep = materialize or (lambda df, _label: df)
    ranked = keep(rank_by_score(scores.select(item, F.col("score").cast("double").alias("score")), "score", item, "_place"),
                  "ranked_items").select(item, "_place")
    wanted = keep(wanted.select(user, item).distinct(), "wanted_items")
    # Places are joined first, so that rows are dealt by user once, and as numbers alone.
    placed = (owned.join(ranked, item).select(user, "_place", F.lit(1).alias("_own"))
              .unionAll(wanted.join(ranked, item, "left").select(user, "_place", F.lit(0).alias("_own")))
              .repartition(user).distinct())
    own_before = F.sum("_own").over(Window.partitionBy(user).orderBy("_place"))
    per_user = (placed.withColumn("_hit", (F.col("_own") == 0) & (F.col("_place") - own_before <= k))
                .groupBy(user).agg(F.count_if("_hit").alias("hits"), F.sum("_own").alias("_owned"),
                                   F.count_if(F.col("_own") == 0).alias("_asked")).where("_asked > 0"))
    totals = per_user.crossJoin(F.broadcast(ranked.agg(F.count(F.lit(1)).alias("_items")))).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum(F.least(F.lit(k), F.col("_items") - F.col("_owned"))), F.lit(0)).alias("listed"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"))
    return (totals.crossJoin(F.broadcast(wanted.agg(F.count(F.lit(1)).alias("wanted"))))
            .select("users", "wanted", "listed", "hits", F.try_divide("hits", "listed").alias("precision"),
                    F.try_divide("hits", "wanted").alias("recall")))


def top_unowned(owned: DataFrame, items: DataFrame, users: DataFrame, mu: float,
                k: int = 10, user: str = "userid", item: str = "name",
                materialize=None) -> DataFrame:
    """The k unowned items with the highest ``(mu + item effect) + user effect``.

    ``owned`` holds distinct (user, item) pairs, ``items`` and ``users`` one
    ``effect`` per item and per user.  Users are those of ``owned``; a missing
    user effect counts 0.  ``materialize`` (a function of a DataFrame and a
    label) stores the ranked items and each user's first k candidates, which
    several later steps read.
    """
    keep = materialize or (lambda d, _label: d)
    # _gend: last rank of the row's effect value; the next value starts after it.
    # Stored once: the rank lookup, the item count, the owned ranks and the
    # tie probes all read it.
    ranked = keep(rank_by_score(items.select(item, "effect"), "effect", item, "_gr",
                                score_end="_gend"), "recommend_ranked")
    by_rank = ranked.select("_gr", item, F.col("effect").alias("_bi"), "_gend")
    n_items = ranked.agg(F.count(F.lit(1)).alias("_I"))
    owned_ranks = owned.join(ranked.select(item, "_gr"), item).select(user, "_gr")
    user_eff = users.select(F.col(user), F.col("effect").alias("_bu"))

    budget = (owned.groupBy(user).agg(F.count(F.lit(1)).alias("_m"))
              .crossJoin(F.broadcast(n_items))
              .select(user, F.least(F.col("_m") + F.lit(k), F.col("_I")).alias("_T")))
    chunks = (budget.select(user, "_T", F.explode(F.sequence(
                  F.lit(0), F.floor((F.col("_T") - 1) / F.lit(CHUNK)).cast("bigint")))
                  .alias("_chunk"))
              .repartition(user, "_chunk"))
    candidates = chunks.select(user, F.explode(F.sequence(
        F.col("_chunk") * CHUNK + 1,
        F.least(F.col("_chunk") * CHUNK + CHUNK, F.col("_T")))).alias("_gr"))
    unowned = candidates.join(owned_ranks, [user, "_gr"], "left_anti")
    first_k = (unowned.withColumn("_n", F.row_number().over(
        Window.partitionBy(user).orderBy("_gr")))
        .where(F.col("_n") <= k))

    def predicted(bi: F.Column, bu: F.Column) -> F.Column:
        return (F.lit(mu) + bi) + F.coalesce(bu, F.lit(0.0))

    # Predictions never increase along the ranks, so the k-th candidate has
    # the least prediction and the least effect of the first k.
    whole_user = Window.partitionBy(user)
    first = keep(first_k.join(by_rank, "_gr").join(user_eff, user, "left")
                 .select(user, "_gr", "_n", item, "_bi", "_gend", "_bu",
                         predicted(F.col("_bi"), F.col("_bu")).alias("predicted"))
                 .withColumn("_pk", F.min("predicted").over(whole_user))
                 .withColumn("_bk", F.min("_bi").over(whole_user)), "recommend_first_k")
    pool = first.select(user, item, "predicted")
    rounding_tie = (first.where((F.col("predicted") == F.col("_pk"))
                                & (F.col("_bi") != F.col("_bk")))
                    .select(user).distinct().withColumn("_tie", F.lit(True)))
    kth = (first.where(F.col("_n") == k).join(rounding_tie, user, "left")
           .withColumn("_next", F.when(F.col("_tie"), F.col("_gr") + 1)
                       .otherwise(F.col("_gend") + 1)))
    ties = _tied_after_kth(kth, by_rank, owned_ranks, predicted, user, item)
    if ties is not None:
        pool = pool.unionByName(ties)
    order = Window.partitionBy(user).orderBy(F.col("predicted").desc(), F.col(item).asc())
    return (pool.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select(user, "rank", item, "predicted"))


def _tied_after_kth(kth: DataFrame, by_rank: DataFrame, owned_ranks: DataFrame,
                    predicted, user: str, item: str) -> DataFrame | None:
    """Unowned items after each user's k-th candidate predicted equal to it.

    ``kth`` has the user's k-th candidate (``_pk``, ``_bu``) and ``_next``,
    the first rank whose item could still enter.  The run of equal
    predictions from there is contiguous in rank, so a window is added only
    while the rank right after the covered ones still ties.
    """
    frontier = kth.select(user, "_pk", "_bu", "_next")
    probe_rank = by_rank.select(F.col("_gr").alias("_next"), "_bi")
    windows = []
    width = 1
    while True:
        frontier = (frontier.join(probe_rank, "_next")
                    .where(predicted(F.col("_bi"), F.col("_bu")) == F.col("_pk"))
                    .select(user, "_pk", "_bu", "_next"))
        if frontier.isEmpty():
            break
        windows.append(frontier.select(user, "_pk", "_bu", F.explode(F.sequence(
            F.col("_next"), F.col("_next") + F.lit(width - 1))).alias("_gr")))
        frontier = frontier.withColumn("_next", F.col("_next") + F.lit(width))
        width *= 2
    if not windows:
        return None
    extra = windows[0]
    for w in windows[1:]:
        extra = extra.unionByName(w)
    return (extra.join(owned_ranks, [user, "_gr"], "left_anti")
            .join(by_rank, "_gr")
            .withColumn("predicted", predicted(F.col("_bi"), F.col("_bu")))
            .where(F.col("predicted") == F.col("_pk"))
            .select(user, item, "predicted"))
