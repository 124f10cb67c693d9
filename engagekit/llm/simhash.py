"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes
of the text's word shingles.  Texts whose fingerprints differ in at most
``radius`` bits are linked.

To find the links, each bit gets a vector of ``radius + 1`` binary digits.  A
table belongs to a vector v other than zero and compares only the bits whose
vector has an odd product with v.  For any ``radius`` bits there is a v that
is even with all of them, so two fingerprints that differ in these bits only
agree in that table: no link is missed, and a table still compares about half
of the bits.

Texts with equal fingerprints are one node.  Fingerprints that meet in a table
are compared there, and only one edge a member is kept, to the least member it
is connected to.  Where more than ``BUCKET`` fingerprints meet, each is sent to
all points within half the radius instead: two fingerprints share a point
exactly if they are linked, and the members of a point are linked to each
other, so one edge a member is enough.

Null and empty texts have the fingerprint zero and are linked like others.
Rows without ``doc_id`` get the component of their fingerprint; it is null only
if no linked row has an id.  Repeated rows keep their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.components import connected_components
from engagekit.llm.stages import stored, text_blocks
from engagekit.llm.words import BETWEEN_SPACES, joined_by_spaces, split_words

BUCKET = 2_000
SEED = 42


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def majority(hashes: np.ndarray) -> int:
    """Bits set in over half of ``hashes``."""
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
        .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every whole text.

    Shingles are ``shingle`` consecutive words of the text with A-Z in lower
    case, joined by spaces and hashed by XXH64; a shorter text is one shingle.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = joined_by_spaces(split_words(block.column("text"), BETWEEN_SPACES, fold_case=True))
            data, bounds = words.data.tobytes(), words.bounds
            bits = []
            for first, end in zip(bounds[:-1], bounds[1:]):
                last = min(shingle, end - first) - 1
                bits.append(majority(np.array(
                    [xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in
                     zip(words.starts[first:end - last].tolist(), words.ends[first + last:end].tolist())],
                    np.uint64)) if end > first else 0)
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id"),
                                              "bits": pa.array(bits, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text")) \
        .mapInArrow(emit, "doc_id long, bits long")


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """One mask a table; any ``radius`` bits are left out by at least one mask."""
    vectors = [1 + k % ((2 << radius) - 1) for k in range(bits)]
    return [sum(1 << k for k, vector in enumerate(vectors) if (vector & table).bit_count() % 2)
            for table in range(1, 2 << radius)]


def nearby(radius: int, bits: int = 64) -> list[int]:
    """All differences of at most ``radius`` bits."""
    return [sum(1 << k for k in chosen) for n in range(radius + 1)
            for chosen in combinations(range(bits), n)]


def longs(values: list[int]) -> Column:
    """A constant array; written as text, it stays one literal in the plan."""
    return F.split(F.lit(",".join(str(signed(v)) for v in values)), ",").cast("array<long>")


def link_members(groups: DataFrame, radius: int) -> DataFrame:
    """(a, b): each member of an array ``members`` with the least one it is connected to."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                values = np.sort(members.values.to_numpy())
                near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
                root = np.arange(len(values))
                while True:
                    least = np.where(near, root[None, :], len(values)).min(axis=1)
                    if (least == root).all():
                        break
                    root = least
                linked = root != np.arange(len(values))
                a.append(values[linked])
                b.append(values[root[linked]])
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate([*a, np.zeros(0, np.int64)])),
                                              "b": pa.array(np.concatenate([*b, np.zeros(0, np.int64)]))})
    return groups.select("members").mapInArrow(emit, "a long, b long")


def links(nodes: DataFrame, radius: int = 4, bucket: int = BUCKET) -> DataFrame:
    """Edges (a, b) that connect all distinct ``bits`` at most ``radius`` bits apart."""
    if radius < 2 or radius % 2:
        raise ValueError("radius must be an even number from 2")
    tables = nodes.select("bits", F.posexplode(longs(covering_masks(radius))).alias("table", "mask")) \
        .select("bits", "table", F.col("bits").bitwiseAND(F.col("mask")).alias("key"))
    sizes = stored(tables.groupBy("table", "key")
                   .agg(F.count("*").alias("size"), F.min("bits").alias("a"), F.max("bits").alias("b"))
                   .filter("size > 1"), "buckets")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = sizes.filter("size = 2").filter(near).select("a", "b")
    members = tables.join(sizes.filter("size > 2").select("table", "key", "size"), ["table", "key"])
    small = members.filter(F.col("size") <= bucket).groupBy("table", "key") \
        .agg(F.collect_list("bits").alias("members"))
    edges = pairs.unionAll(link_members(small, radius))
    if sizes.filter(F.col("size") > bucket).isEmpty():
        return edges
    large = members.filter(F.col("size") > bucket).select("bits").distinct()
    met = (large.select("bits", F.explode(longs(nearby(radius // 2))).alias("step"))
           .groupBy(F.col("bits").bitwiseXOR(F.col("step")).alias("point"))
           .agg(F.collect_list("bits").alias("members")).filter(F.size("members") > 1))
    return edges.unionAll(met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
                          .filter("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                    bucket: int = BUCKET) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(links(nodes.select("bits"), radius, bucket)) \
        .withColumnRenamed("node", "bits")
    rooted = nodes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("bits", "component_id"), "bits") \
        .select("doc_id", "bits", "component_id")
