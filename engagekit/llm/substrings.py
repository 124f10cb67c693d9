"""Passages that repeat an earlier document, removed from the later one.

A window is ``size`` consecutive words of one text.  A word goes if a window
that covers it also occurs in a document with a smaller ``doc_id``.  Windows
are compared by Rabin-Karp hashes (64 bits) that Spark counts.

Most windows of a corpus occur once, and shuffling one row for each would move
several times the input.  Equal windows have equal minimisers: the least hash
among the shorter runs of words inside them.  So the job first counts
minimisers, about one for every 17 words, and then hashes and counts only the
windows whose minimiser occurs in two documents or more.  That leaves out no
repeated window.

Null and empty texts have no words.  A null ``doc_id`` counts as larger than
all others.  Rows that share a ``doc_id`` don't remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored, text_blocks
from engagekit.llm.words import BETWEEN_SPACES, Words, joined_by_spaces, range_hashes, split_words

NO_ID = (1 << 63) - 1


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` neighbours, by doubling."""
    out, reach = values, 1
    while reach < size:
        step = min(reach, size - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def window_minimisers(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window."""
    run = max(1, size // 3)
    starts = words.windows(size)
    if not len(starts):
        return starts, np.zeros(0, np.int64)
    at = np.arange(len(hashes) - run + 1)
    runs = range_hashes(hashes, at, at + run)
    return starts, sliding_minimum(runs, size - run + 1)[starts].view(np.int64)


def rows_of(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), words.counts)


def distinct_pairs(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def listed(lists: pa.Array, row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether ``value`` is in the list of its ``row``."""
    out = np.zeros(len(row), bool)
    edges = np.searchsorted(row, np.arange(len(lists) + 1))
    for k in range(len(lists)):
        if edges[k] < edges[k + 1] and lists[k].is_valid:
            own = slice(edges[k], edges[k + 1])
            out[own] = np.isin(value[own], lists[k].values.to_numpy())
    return out


def document_minimisers(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, minimiser), each once in a document."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"), BETWEEN_SPACES)
            starts, least = window_minimisers(words, words.hashes(), size)
            changed = np.ones(len(least), bool)
            changed[1:] = least[1:] != least[:-1]
            changed[1:] |= starts[1:] != starts[:-1] + 1
            row, value = distinct_pairs(rows_of(words)[starts[changed]], least[changed])
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id").take(pa.array(row)),
                                              "minimiser": pa.array(value)})
    return docs.mapInArrow(emit, "doc_id long, minimiser long")


def shared_windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, window) for windows whose minimiser is in the column ``shared``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"), BETWEEN_SPACES)
            hashes = words.hashes()
            starts, least = window_minimisers(words, hashes, size)
            row = rows_of(words)[starts]
            wanted = listed(block.column("shared"), row, least)
            starts = starts[wanted]
            row, value = distinct_pairs(row[wanted],
                                        range_hashes(hashes, starts, starts + size).view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id").take(pa.array(row)),
                                              "window": pa.array(value)})
    return docs.mapInArrow(emit, "doc_id long, window long")


def without_windows(docs: DataFrame, size: int) -> DataFrame:
    """Texts without the words that the windows in column ``repeated`` cover.

    Overlapping and adjoining windows merge into maximal intervals, given in
    ``removed`` as (first word, word after the last).
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("text", pa.string())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = joined_by_spaces(split_words(block.column("text"), BETWEEN_SPACES))
            lists, counts = block.column("repeated"), words.counts
            starts = np.zeros(0, np.int64)
            if lists.null_count < len(lists):
                starts = words.windows(size)
                wanted = listed(lists, rows_of(words)[starts],
                                range_hashes(words.hashes(), starts, starts + size).view(np.int64))
                starts = starts[wanted]
            depth = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + size, -1)
            gone = np.cumsum(depth[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            # Intervals: words that go although the word before stays or is in another text.
            opens, closes = gone.copy(), gone.copy()
            opens[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            edges = words.bounds[:-1][counts > 0]
            opens[edges] = gone[edges]
            closes[words.bounds[1:][counts > 0] - 1] = gone[words.bounds[1:][counts > 0] - 1]
            first, last = np.flatnonzero(opens), np.flatnonzero(closes)
            text_start = words.bounds[:-1][rows_of(words)[first]]
            intervals = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(first, words.bounds).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array((first - text_start).astype(np.int32)),
                                            pa.array((last + 1 - text_start).astype(np.int32))],
                                           ["start", "end"]))
            keep = np.repeat(~gone, words.ends - words.starts + 1)
            size_kept = np.concatenate([[0], np.cumsum(np.where(gone, 0, words.ends - words.starts + 1))])
            kept, at = words.data[keep].tobytes(), size_kept[words.bounds]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(counts),
                pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]]), intervals,
                pa.array([kept[a:max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])], pa.string())],
                schema=schema)

    return docs.mapInArrow(
        emit, "doc_id long, n_words long, n_removed long, "
              "removed array<struct<start: int, end: int>>, text string")


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without passages of earlier documents.

    Returns doc_id, n_words, n_removed, removed (maximal intervals of word
    numbers) and text (the words that stay, joined by one space).
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    minimisers = stored(document_minimisers(docs, size), "minimisers")
    in_two = (minimisers.groupBy("minimiser")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("minimiser"))
    shared = minimisers.join(in_two, "minimiser").groupBy("doc_id") \
        .agg(F.collect_set("minimiser").alias("shared"))
    windows = stored(shared_windows(docs.join(shared, "doc_id"), size), "windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .filter("first < last").select("window", "first")
    repeated = stored(windows.join(first, "window").filter("first < doc_id").groupBy("doc_id")
                      .agg(F.collect_set("window").alias("repeated")), "repeated")
    return (without_windows(docs.join(repeated, "doc_id", "left"), size)
            .withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID})")))
