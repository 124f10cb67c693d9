"""Benchmark passages in training texts, found with a positional inverted index.

``build_index`` stores the postings of every training word.  The texts are cut
into segments of bounded size; a segment is one row that holds, for each of its
terms, the sorted positions where the term stands.  ``find_passages`` looks up
windows of consecutive benchmark words: it starts from the postings of a
window's rarest term, shifts them by the term's offset in the window, and
intersects them with the shifted postings of the next rarest term until all
terms have been seen.  Nothing but the matches is shuffled.

Terms are 64-bit hashes of lower-cased words.  Null and empty texts have no
words and never match.  Repeated rows are separate texts; a row is told by its
segment and its place there, so ``doc_id`` may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.stages import LARGE_ROWS, stored, text_blocks
from engagekit.llm.words import LETTERS_AND_DIGITS, split_words
from engagekit.session import discard

# Unused positions between two texts of a segment, so that no match spans both.
GAP = 64
# Benchmark words that a task looks up at a time.
QUERY_BLOCK_WORDS = 200_000

INDEX = ("segment long, rows array<struct<doc_id: long, first: int, n_words: int>>, "
         "terms array<long>, term_ends array<int>, positions array<int>")
MATCHES = "segment long, row int, query long, first int, n_words int"


def build_index(docs: DataFrame, label: str = "postings") -> DataFrame:
    """Postings of all words of ``docs`` (doc_id, text), one row per segment."""
    schema = pa.schema([
        ("segment", pa.int64()),
        ("rows", pa.list_(pa.struct([("doc_id", pa.int64()), ("first", pa.int32()),
                                     ("n_words", pa.int32())]))),
        ("terms", pa.list_(pa.int64())), ("term_ends", pa.list_(pa.int32())),
        ("positions", pa.list_(pa.int32()))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches):
            words = split_words(block.column("text"), LETTERS_AND_DIGITS, fold_case=True)
            rows = np.arange(len(block))
            position = np.arange(len(words.starts)) + GAP * np.repeat(rows, words.counts)
            terms, term = np.unique(words.hashes(), return_inverse=True)
            order = np.argsort(term, kind="stable")
            places = pa.StructArray.from_arrays(
                [block.column("doc_id"), pa.array((words.bounds[:-1] + GAP * rows).astype(np.int32)),
                 pa.array(words.counts.astype(np.int32))], ["doc_id", "first", "n_words"])

            def whole(values: pa.Array) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

            yield pa.RecordBatch.from_arrays([
                pa.array([number]), whole(places), whole(pa.array(terms.view(np.int64))),
                whole(pa.array(np.cumsum(np.bincount(term, minlength=len(terms))).astype(np.int32))),
                whole(pa.array(position[order].astype(np.int32)))], schema=schema)
            number += 1

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text").cast("string").alias("text"))
    return stored(narrow.mapInArrow(segments, INDEX), label, **LARGE_ROWS)


def query_windows(texts: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of each text as (row, length, term hashes padded to ``size``).

    A text of fewer words than ``size``, but not none, is one window.
    """
    words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS, fold_case=True)
    row = np.repeat(np.arange(len(texts)), words.counts)
    starts = words.windows(size)
    short = words.bounds[:-1][(words.counts > 0) & (words.counts < size)]
    first = np.concatenate([starts, short]).astype(np.int64)
    length = np.minimum(words.counts[row[first]], size)
    at = first[:, None] + np.arange(size)
    terms = np.append(words.hashes(), np.uint64(0))[np.minimum(at, len(row))]
    terms[np.arange(size) >= length[:, None]] = 0
    table = np.unique(np.column_stack([row[first].astype(np.uint64), length.astype(np.uint64), terms]),
                      axis=0)
    return table[:, 0].astype(np.int64), table[:, 1].astype(np.int64), table[:, 2:]


def occurrences(terms: np.ndarray, term_ends: np.ndarray, positions: np.ndarray,
                lengths: np.ndarray, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, position of its first word) of every occurrence in a segment."""
    size = windows.shape[1]
    used = np.arange(size) < lengths[:, None]
    term = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    found = terms[term] == windows
    candidates = np.flatnonzero((found | ~used).all(axis=1))
    term, used, lengths = term[candidates], used[candidates], lengths[candidates]
    term_starts = np.concatenate([[0], term_ends[:-1]])
    frequency = np.where(used, (term_ends - term_starts)[term], np.iinfo(np.int64).max)
    rarest_first = np.argsort(frequency, axis=1, kind="stable")

    rows = np.arange(len(candidates))
    seed = rarest_first[:, 0]
    counts = frequency[rows, seed]
    window = np.repeat(rows, counts)
    within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = positions[term_starts[term[rows, seed]][window] + within] - seed[window]

    # Posting lists end to end, each shifted to a range of its own, are one sorted list.
    span = int(positions.max()) + 2 * (size + slop) + 2
    postings = positions + np.repeat(np.arange(len(terms)), term_ends - term_starts) * span
    for step in range(1, size):
        more = step < lengths[window]
        offset = rarest_first[window, step]
        wanted = term[window, offset] * span + start + offset
        at = np.searchsorted(postings, wanted - slop)
        hit = postings[np.minimum(at, len(postings) - 1)]
        kept = ~more | ((hit >= wanted - slop) & (hit <= wanted + slop))
        window, start = window[kept], start[kept]
    return candidates[window], start


def find_passages(index: DataFrame, queries: DataFrame, size: int = 10, slop: int = 0) -> DataFrame:
    """Occurrences of ``size`` consecutive words of ``queries`` (query long, text).

    With ``slop`` 0 a match is the exact phrase.  With more, each word may
    stand up to ``slop`` places from where the phrase would have it, as long
    as the text is the same.  Returns (segment, row, query, first, n_words):
    ``first`` counts from the first word of the text.

    The queries are taken in blocks of a bounded number of words, so that a
    task never holds more of them than that; each block reads the index once.
    """
    if slop < 0 or size + slop > GAP:
        raise ValueError(f"size and slop together must be at most {GAP}")
    letters = queries.select(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + letters // (2 * QUERY_BLOCK_WORDS)    # a word and a space have two characters at least
    found = None
    for block in range(n_blocks):
        part = queries.filter(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).toPandas()
        row, lengths, windows = query_windows(part["text"], size)
        query = part["query"].to_numpy(np.int64)[row]
        held = index.sparkSession.sparkContext.broadcast((query, lengths, windows))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            query, lengths, windows = held.value
            for batch in batches:
                for k in range(len(batch)):
                    columns = [batch.column(c)[k].values for c in ("terms", "term_ends", "positions")]
                    if not len(columns[0]) or not len(query):
                        continue
                    terms, term_ends, positions = (c.to_numpy().astype(np.int64) for c in columns)
                    window, start = occurrences(terms.view(np.uint64), term_ends, positions,
                                                lengths, windows, slop)
                    firsts = batch.column("rows")[k].values.field("first").to_numpy()
                    row = np.searchsorted(firsts, start + size - 1, side="right") - 1
                    yield pa.RecordBatch.from_pydict({
                        "segment": pa.array(np.full(len(row), batch.column("segment")[k].as_py())),
                        "row": pa.array(row.astype(np.int32)), "query": pa.array(query[window]),
                        "first": pa.array(np.maximum(0, start - firsts[row]).astype(np.int32)),
                        "n_words": pa.array(lengths[window].astype(np.int32))})

        matches = index.mapInArrow(search, MATCHES)
        found = matches if found is None else found.unionAll(matches)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Every text with its words inside benchmark passages.

    ``benchmark`` has (item_id, text).  Returns doc_id, n_words, n_hit (words
    inside any occurrence of a window of ``size`` item words), items (ids of
    the items with an occurring window, as sorted strings) and n_items.  Items
    that share an id count as one; an item without id marks words as hit but
    isn't listed.
    """
    index = build_index(docs)
    rows = stored(index.select("segment", F.posexplode("rows").alias("row", "doc"))
                  .select("segment", "row", "doc.doc_id", F.col("doc.n_words").cast("long").alias("n_words")), "text_rows")
    items = stored(benchmark.select(F.xxhash64("item_id", "text").alias("query"),
                                    F.col("item_id").cast("string").alias("item_id"),
                                    F.coalesce("text", F.lit("")).alias("text")).distinct(), "benchmark")
    matches = stored(find_passages(index, items.select("query", "text").distinct(), size), "passages")
    discard(index)
    end = F.col("first") + F.col("n_words")
    earlier = Window.partitionBy("segment", "row").orderBy("first", "n_words")
    covered = (matches.select("segment", "row", "first", "n_words").distinct()
               .withColumn("seen", F.coalesce(F.max(end).over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)))
               .groupBy("segment", "row")
               .agg(F.sum(F.greatest(F.lit(0), end - F.greatest("first", "seen"))).alias("n_hit")))
    listed = (matches.select("segment", "row", "query").distinct()
              .join(items.select("query", "item_id"), "query")
              .groupBy("segment", "row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (rows.join(covered, ["segment", "row"], "left").join(listed, ["segment", "row"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("n_items", F.size("items").cast("long")))
