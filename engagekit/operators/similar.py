"""Items that the same users play.

Two items are as similar as the share of their players that play both.  A user with
``g`` items has ``g * g / 2`` pairs, far too many to store or shuffle.  Items are
therefore dealt into blocks, and each block gets the whole lists of its players, one
copy per user and block.  Its task counts the common players of one item at a time
and passes on only the most similar ones, so pairs never leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.ranking import number_within_buckets
from engagekit.session import materialize as store

NEAREST = "a int, rank int, b int, common long, similarity double"
# List entries that a task gathers at a time, and numbers of players in a row.
PIECE = 1 << 22
SLICE = 1 << 16


def similar_items(played: DataFrame, k: int = 10, user: str = "userid", item: str = "name", part: int = 2048,
                  materialize=None) -> DataFrame:
    """The ``k`` most similar items of each item, ties by item; an item without common users has no row.

    ``played`` has (user, item); repeated rows count once.  A block has about ``part`` items.
    """
    keep = materialize or store
    played = played.select(user, item).where(F.col(item).isNotNull()).distinct()
    # Numbers follow the order of items, so that ties are decided by number.
    ranges = keep(played.groupBy(item).agg(F.count(F.lit(1)).alias("_users")).repartitionByRange(64, item)
                  .withColumn("_range", F.spark_partition_id()), "item_users")
    ids = keep(number_within_buckets(ranges, F.col("_range"), [F.col(item)], "_n")
               .select(item, "_users", (F.col("_n") - 1).cast("int").alias("_id")), "item_ids")
    blocks = max(1, -(-ids.count() // part))
    lists = (played.where(F.col(user).isNotNull()).join(ids, item).groupBy(user)
             .agg(F.sort_array(F.collect_list("_id")).alias("_items")).where(F.size("_items") > 1))
    dealt = lists.select(F.explode(F.array_distinct(F.transform("_items", lambda i: i % blocks))).alias("_block"),
                         F.lit(None).cast("int").alias("_first"), "_items")
    users = (ids.groupBy(F.floor(F.col("_id") / SLICE).alias("_slice"))
             .agg(F.min("_id").alias("_first"), F.sort_array(F.collect_list(F.struct("_id", "_users"))).alias("_all"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), "_first",
                     F.col("_all._users").cast("array<int>").alias("_items")))
    found = keep(dealt.unionAll(users).groupBy("_block").applyInArrow(_nearest(k, blocks), NEAREST), "similar_ids")
    left = ids.select(F.col("_id").alias("a"), item)
    right = ids.select(F.col("_id").alias("b"), F.col(item).alias(f"similar_{item}"))
    return (found.join(left, "a").join(right, "b")
            .select(item, "rank", f"similar_{item}", F.col("common").alias("common_players"), "similarity"))


def _nearest(k: int, blocks: int):
    """Function from a block's lists to the ``k`` items most similar to each of its items.

    Rows with ``_first`` hold how many users the items from that number on have.
    """
    def nearest(table: pa.Table) -> pa.Table:
        is_list = table["_first"].is_null()
        sizes = table.filter(table["_first"].is_valid()).sort_by("_first")["_items"].combine_chunks().flatten().to_numpy()
        lists = table.filter(is_list)["_items"].combine_chunks()
        items, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        own = np.flatnonzero(items % blocks == table["_block"][0].as_py())
        own = own[np.argsort(items[own], kind="stable")]
        players = np.searchsorted(starts, own, side="right") - 1
        first = np.flatnonzero(np.diff(items[own], prepend=-1))
        rows = []
        for begin, end in zip(first, np.append(first[1:], len(own))):
            a = items[own[begin]]
            others, common = _count(items, starts, lengths, players[begin:end], len(sizes))
            others, common = others[others != a], common[others != a]
            similarity = common / (int(sizes[a]) + sizes[others] - common)
            if len(others) > k:
                best = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
                others, common, similarity = others[best], common[best], similarity[best]
            order = np.lexsort((others, -similarity))[:k]
            rows.append((np.full(len(order), a), np.arange(1, len(order) + 1), others[order], common[order], similarity[order]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[]] * 5
        types = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, types)], ["a", "rank", "b", "common", "similarity"])

    return nearest


def _count(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray,
           n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct items of the chosen lists, ascending, and in how many of the lists each is."""
    if lengths[chosen].sum() * 16 < n_items:
        return np.unique(np.concatenate([*_pieces(items, starts, lengths, chosen)]), return_counts=True)
    total = np.zeros(n_items, np.int64)
    for piece in _pieces(items, starts, lengths, chosen):
        total += np.bincount(piece, minlength=n_items)
    found = np.flatnonzero(total)
    return found, total[found]


def _pieces(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> Iterator[np.ndarray]:
    """The items of the chosen lists, some lists at a time."""
    ends = np.cumsum(lengths[chosen])
    for lists in np.split(chosen, np.flatnonzero(np.diff(ends // PIECE)) + 1):
        size = lengths[lists]
        yield items[np.arange(size.sum()) + np.repeat(starts[lists] - np.cumsum(size) + size, size)]
