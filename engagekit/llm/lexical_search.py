"""The best documents for each item of a set of texts, by shared words.

A term's weight falls with the number of documents that have it; a document's
part of a term's score grows with the term's count there and falls with the
document's length.  All scores are whole numbers.

Documents are read once and stored as postings of the items' terms.  The search
goes down two trees at the same time.  A node of the document tree holds, for
each term, the largest part that one of its documents gives it; a node of the item
tree holds the largest weight that one of its items gives it.  The product of two
nodes is a bound on all scores between them.  If it is below the weakest ``k``th
score that the node's items have so far, the whole batch of pairs is left out.
The bound of two leaves is the score itself, so the result is exact.

A first search of a few postings gives each item a score that ``k`` documents
reach.  All tasks start from there and return only documents that can be listed.

Null and empty texts have no terms: such documents are never listed, and such
items get no rows.  Repeated documents are ranked each by itself; one without
``doc_id`` comes last among equals.  Repeated rows of items count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.stages import stored, text_blocks
from engagekit.llm.words import LETTERS_AND_DIGITS, split_words

# Words of items that a task holds; each block of items reads all postings.
ITEM_BLOCK_WORDS = 1_000_000
# Items and documents that meet in one pair of trees, and children of a node.
ITEM_BATCH, DOC_BATCH, FANOUT = 64, 512, 8
# One batch of documents in so many is searched first.
FIRST_SHARE = 32
NO_ID = (1 << 63) - 1

POSTINGS = ("doc_ids array<long>, sizes array<long>, ends array<int>, terms array<int>, counts array<int>, "
            "seen array<int>, docs array<int>")


def item_terms(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The item and the hash of each of its words."""
    words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, fold_case=True)
    return np.repeat(np.arange(len(texts)), words.counts), words.hashes()


def build_postings(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Counts of the terms of ``vocabulary`` (sorted hashes) in batches of documents.

    Of each batch, ``seen`` are its terms and ``docs`` the documents with each.
    """
    def whole(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values).cast(kind))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for block in text_blocks(batches, block_rows=DOC_BATCH):
            words = split_words(block.column("text"), LETTERS_AND_DIGITS, fold_case=True)
            hashes = words.hashes()
            term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[term] == hashes
            doc = np.repeat(np.arange(len(block)), words.counts)[hit]
            pairs, counts = np.unique(doc * len(known) + term[hit], return_counts=True)
            doc, term = np.divmod(pairs, len(known))
            seen, docs_with = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "doc_ids": whole(block.column("doc_id").fill_null(NO_ID), pa.int64()),
                "sizes": whole(words.counts, pa.int64()),
                "ends": whole(np.searchsorted(doc, np.arange(len(block)), side="right"), pa.int32()),
                "terms": whole(term, pa.int32()), "counts": whole(counts, pa.int32()),
                "seen": whole(seen, pa.int32()), "docs": whole(docs_with, pa.int32())})

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(narrow.mapInArrow(emit, POSTINGS), "term_counts")


def tree(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of maxima over ``leaves``, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


def at_height(levels: list[np.ndarray], height: int) -> np.ndarray:
    return levels[min(height, len(levels) - 1)]


def pairs_in_reach(items: list[np.ndarray], docs: list[np.ndarray],
                   weakest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, document, score) of all pairs whose score is above 0 and reaches the item's ``weakest``."""
    reach = [weakest]
    while len(reach[-1]) > 1:
        reach.append(np.minimum.reduceat(reach[-1], np.arange(0, len(reach[-1]), FANOUT)))
    top = max(len(items), len(docs)) - 1
    alive = np.ones((1, 1), bool)
    for height in range(top, -1, -1):
        left, right = at_height(items, height), at_height(docs, height)
        if alive.shape[0] < len(left):
            alive = np.repeat(alive, FANOUT, axis=0)[:len(left)]
        if alive.shape[1] < len(right):
            alive = np.repeat(alive, FANOUT, axis=1)[:, :len(right)]
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        bounds = left[rows] @ right[columns].T
        kept = alive[np.ix_(rows, columns)] & (bounds > 0) & (bounds >= at_height(reach, height)[rows, None])
        if not kept.any():
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, left.dtype)
        alive = np.zeros_like(alive)
        alive[np.ix_(rows, columns)] = kept
    item, doc = np.nonzero(kept)
    return rows[item], columns[doc], bounds[item, doc]


def search_postings(postings: DataFrame, held: Broadcast, k: int) -> DataFrame:
    """(key, doc_id, score): the ``k`` best documents of each task, without those below the item's floor.

    ``held`` has n_docs, n_words, the items' keys, their term weights in batches and their floors.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_words, keys, item_batches, floors = held.value
        weakest = floors.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(floors)
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, ends, terms, counts = (batch.column(c)[row].values.to_numpy().astype(np.int64)
                                                   for c in ("doc_ids", "sizes", "ends", "terms", "counts"))
                lengths = np.diff(ends, prepend=0)
                damping = np.repeat(25 + 75 * sizes * n_docs // n_words, lengths) if n_words else counts
                parts = 1_000_000_000 * counts // (1000 * counts + 8 * damping)
                # Documents with the same most frequent term, as those of one language, are neighbours in the tree.
                doc = np.repeat(np.arange(len(ids)), lengths)
                frequent = np.full(len(ids), -1)
                frequent[lengths > 0] = terms[np.lexsort((-counts, doc))[(ends - lengths)[lengths > 0]]]
                order = np.argsort(frequent, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                for members, own_terms, item_tree in item_batches:
                    column = np.minimum(np.searchsorted(own_terms, terms), len(own_terms) - 1)
                    used = own_terms[column] == terms
                    leaves = np.zeros((len(ids), len(own_terms)), item_tree[0].dtype)
                    leaves[place[doc[used]], column[used]] = parts[used]
                    item, found, score = pairs_in_reach(item_tree, tree(leaves), weakest[members])
                    starts = np.flatnonzero(np.diff(item, prepend=-1))
                    for begin, end in zip(starts, [*starts[1:], len(item)]):
                        at = members[item[begin]]
                        scores = np.concatenate([best[at][0], score[begin:end].astype(np.int64)])
                        docs = np.concatenate([best[at][1], ids[order[found[begin:end]]]])
                        first = np.lexsort((docs, -scores))[:k]
                        best[at] = scores[first], docs[first]
                        if len(first) == k:
                            weakest[at] = max(weakest[at], scores[first[-1]])
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(np.repeat(keys, [len(s) for s, _ in best])),
            "doc_id": pa.array(np.concatenate([d for _, d in best])),
            "score": pa.array(np.concatenate([s for s, _ in best]))})

    return postings.select("doc_ids", "sizes", "ends", "terms", "counts") \
        .mapInArrow(emit, "key long, doc_id long, score long")


def item_batches(item: np.ndarray, term: np.ndarray, weights: np.ndarray, docs_with: np.ndarray) -> list[tuple]:
    """(items, their terms, tree of term weights) of batches of items that share frequent terms."""
    pairs, counts = np.unique(item * len(weights) + term, return_counts=True)
    item, term = np.divmod(pairs, len(weights))
    common = pd.DataFrame({"item": item, "term": term, "docs": docs_with[term]}) \
        .sort_values(["item", "docs", "term"], ascending=[True, False, True]).drop_duplicates("item")
    order = common.sort_values(["term", "item"])["item"].to_numpy()
    value = counts * weights[term]
    exact = np.bincount(item, value).max(initial=0) * 1_000_000 < 1 << 53     # else doubles would round
    batches = []
    for begin in range(0, len(order), ITEM_BATCH):
        members = order[begin:begin + ITEM_BATCH]
        chosen = np.isin(item, members)
        terms = np.unique(term[chosen])
        row = np.zeros(item.max() + 1, np.int64)
        row[members] = np.arange(len(members))
        leaves = np.zeros((len(members), len(terms)), np.float64 if exact else np.int64)
        leaves[row[item[chosen]], np.searchsorted(terms, term[chosen])] = value[chosen]
        batches.append((members, terms, tree(leaves)))
    return batches


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for ``items`` (item_id, text)."""
    key = F.xxhash64(F.col("item_id").cast("string"), "text")
    items = stored(items.filter("text is not null").select(key.alias("key"), "item_id", "text").distinct(), "items")
    letters = items.select(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + letters // (2 * ITEM_BLOCK_WORDS)
    found = reduce(DataFrame.unionAll, [
        best_documents(docs, items.filter(F.pmod(F.xxhash64("key"), F.lit(n_blocks)) == block), k)
        for block in range(n_blocks)])
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(items.select("key", "item_id"), "key")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(key, doc_id, score) with the ``k`` best documents of each item, and some others."""
    spark = docs.sparkSession
    held = items.select("key", "text").toPandas()
    item, hashes = item_terms(held["text"])
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "key long, doc_id long, score long")
    postings = build_postings(docs, spark.sparkContext.broadcast(vocabulary))
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    n_docs, n_words = postings.agg(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(size)).first()
    seen = postings.select(F.explode(F.arrays_zip("seen", "docs")).alias("s")) \
        .groupBy("s.seen").agg(F.sum("s.docs").alias("docs")).toPandas()
    docs_with = np.zeros(len(vocabulary), np.int64)
    docs_with[seen["seen"]] = seen["docs"]
    n_docs, n_words = n_docs or 0, n_words or 0
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in docs_with.tolist()])
    batches = item_batches(item, term, weights, docs_with)

    keys, floors = held["key"].to_numpy(), np.zeros(len(held), np.int64)

    def found(part: DataFrame) -> DataFrame:
        return search_postings(part, spark.sparkContext.broadcast((n_docs, n_words, keys, batches, floors)), k)

    order = Window.partitionBy("key").orderBy(F.desc("score"))
    reached = found(postings.filter(F.pmod(F.xxhash64("doc_ids"), F.lit(FIRST_SHARE)) == 0)) \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k).toPandas()
    floors[pd.Index(keys).get_indexer(reached["key"])] = reached["score"]
    return found(postings)
