"""Top-k unowned items per user within each token (such as a genre) that the user plays.

All users see the items of a token in one order.  The j-th item that a user owns, at
place p, has ``p - j`` others before it.  So the user's r-th other item stands at place
r plus the number of owned items with less than r others before them, and no list of
places has to be written out and searched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.models import AdditiveModel
from engagekit.operators.ranking import number_within_buckets, rank_by_score
from engagekit.session import materialize

CHUNK = 1024


def recommend_within_tokens(combined: DataFrame, model: AdditiveModel, column: str = "genres", token: str = "genre",
                            k: int = 10, sep: str = ";", target: str = "hours_played") -> DataFrame:
    """``userid, <token>, rank, name, predicted`` for ranks 1..k of each token a user plays.

    A token is a distinct piece of ``column`` between separators; null and empty
    pieces are none.  ``model`` is fitted on the item, then the user, of all rows
    of ``combined``.  Items are ranked by effect, rounded to 6 places, then name.
    """
    item, user = model.keys
    effects, users = model.effects
    pieces = F.explode(F.array_distinct(F.split(column, re.escape(sep)))).alias(token)

    def tokens(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, column).distinct().select(key, pieces).where(F.col(token) != "").distinct()

    scored = effects.select(item, (F.round("effect", 6) + 0.0).alias("_score"), F.col("effect").alias("_item_effect"))
    order = materialize(rank_by_score(scored, "_score", item, "_order"), "items_in_order")
    numbered = materialize(number_within_buckets(
        tokens(combined, item).join(order, item), F.struct(token, F.floor(F.col("_order") / CHUNK)), [F.col("_order")],
        "_number").select(token, item, "_item_effect", "_number"), "numbered_items")
    sizes = numbered.groupBy(token).agg(F.min("_number").alias("_first"))
    placed = materialize(numbered.join(sizes, token).withColumn("_place", F.col("_number") - F.col("_first") + 1)
                         .select(token, "_place", item, "_item_effect"), "placed_items")

    played = materialize(tokens(combined.where(F.col(target) > 0), user), "played_tokens")
    owned = materialize(combined.select(user, item).distinct().join(placed.select(token, "_place", item), item)
                        .select(user, token, "_place"), "owned_places")
    others = F.col("_place") - F.row_number().over(Window.partitionBy(user, token).orderBy("_place"))
    firsts = F.array(*[F.lit(r) + F.count_if(F.col("_others") < r) for r in range(1, k + 1)])
    best = materialize(owned.withColumn("_others", others).groupBy(user, token).agg(firsts.alias("_places"))
                       .join(played, [user, token]).join(users.select(user, F.col("effect").alias("_user_effect")), user),
                       "best_places")
    # Most users share few places, so what is looked up is mostly small enough to be sent to all tasks.
    wanted = best.select(token, F.explode("_places").alias("_place")).distinct()
    looked_up = materialize(placed.join(wanted, [token, "_place"], "left_semi").select(token, "_place", item, "_item_effect"),
                            "wanted_items")
    return (best.select(user, token, "_user_effect", F.posexplode("_places").alias("_before", "_place"))
            .join(looked_up, [token, "_place"])
            .select(user, token, (F.col("_before") + 1).alias("rank"), item,
                    (F.lit(model.mu) + F.col("_item_effect") + F.col("_user_effect")).alias("predicted")))
