"""Language of a text by nearest centroid.

A text is a normalised TF-IDF vector of hashed n-grams of its UTF-8 bytes, with
letters in lower case and other ASCII characters read as spaces.  Each language
has several centroids, found by clustering a sample of its texts on the sphere,
so that different kinds of text in one language don't blur into a single mean.
A centroid that attracts a larger share of another language's texts than of its
own comes from wrong labels and is left out, but each language keeps its best.  The
language of the centroid with the largest cosine wins.  A text is rejected if it is much farther from that centroid than nearly all
texts that the centroid stands for.  Its limit is learned from its own sample, and is
no stricter than that of its whole language: a centroid of very similar texts would
else turn away all others.  Short texts have few n-grams and so a low cosine even in
their own language; their limit falls with the root of the number of different
n-grams.  No limit is below ``min_similarity``.

Null texts and texts without a letter are ``und``, with score 0, and rejected.
Repeated rows get equal results, and count once where the model is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import sampled_texts, stored, text_blocks
from engagekit.llm.words import LETTERS_AND_DIGITS, LOWER, utf8

UNKNOWN = "und"
PLAIN = np.where(LETTERS_AND_DIGITS & (np.arange(256) > 0x39), np.arange(256), 0x20).astype(np.uint8)
DIMENSIONS = 4096
GRAMS = (2, 3)
# Different n-grams from which on a text is long enough for the full limit.
ENOUGH_GRAMS = 200
# Texts whose vectors a task holds at a time.
BLOCK_TEXTS = 1_000


@dataclass
class LanguageModel:
    languages: list[str]       # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray         # least cosine that each centroid accepts
    min_similarity: float


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed n-gram counts, one row a text; n-grams with two spaces in a row don't count."""
    data, at = utf8(texts)
    data = PLAIN[LOWER[data]].astype(np.uint32)
    spaces = (data[1:] == 0x20) & (data[:-1] == 0x20)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    out = np.zeros(len(texts) * DIMENSIONS, np.float32)
    for n in GRAMS:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        gram = np.full(count, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(0x01000193) ^ data[k:k + count]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)      # the 12 highest bits
        inside = row[:count] == row[n - 1:]
        for k in range(n - 1):
            inside &= ~spaces[k:k + count]
        out += np.bincount(row[:count][inside] * DIMENSIONS + gram[inside], minlength=len(out))
    return out.reshape(-1, DIMENSIONS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * idf)


def spherical_clusters(x: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Centroids of unit rows; each starts at the row farthest from those before it."""
    chosen = [unit_rows(x.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(k, len(x)):
        chosen.append(x[np.argmin((x @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(passes):
        nearest = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        filled = np.bincount(nearest, minlength=len(centroids)) > 0
        centroids = unit_rows(sums[filled])
    return centroids


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts with each n-gram, over all of ``docs``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for block in text_blocks(batches, block_rows=BLOCK_TEXTS):
            total[:-1] += (gram_counts(block.column("text")) > 0).sum(axis=0)
            total[-1] += len(block)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(np.arange(DIMENSIONS + 1)),
                                          "texts": pa.array(total)})
    rows = docs.select("text").mapInArrow(emit, "gram long, texts long") \
        .groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas()
    total = np.zeros(DIMENSIONS + 1, np.int64)
    total[rows["gram"]] = rows["texts"]
    return int(total[-1]), total[:-1]


def nearest_centroids(sample: DataFrame, model: LanguageModel) -> pd.DataFrame:
    """How many texts of each language are nearest to each centroid, and the cosine that all but 1 % reach.

    Rows without a centroid stand for the whole language.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_rows=BLOCK_TEXTS):
            cosines = vectors(gram_counts(block.column("text")), model.idf) @ model.centroids.T
            yield pa.RecordBatch.from_pydict({"lang": block.column("lang"), "centroid": pa.array(cosines.argmax(axis=1)),
                                              "cosine": pa.array(cosines.max(axis=1).astype(float))})
    return sample.mapInArrow(emit, "lang string, centroid long, cosine double").rollup("lang", "centroid") \
        .agg(F.count("*").alias("count"), F.percentile_approx("cosine", 0.01, 10_000).alias("least")).toPandas()


def fit_languages(docs: DataFrame, sample: int = 1_500, clusters: int = 6,
                  min_similarity: float = 0.06, slack: float = 0.7) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows that lack either are left out.

    N-gram statistics cover all of these texts.  The centroids of a language
    are clustered from at most about ``sample`` of its texts, copies counted
    once; more would not move them.  A centroid accepts texts down to ``slack``
    times the cosine that 99 % of its own sampled texts reach.
    """
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    n, frequency = document_frequencies(known)
    idf = np.log((1 + n) / (1 + frequency)).astype(np.float32) + 1
    hashes = known.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in hashes.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(0), min_similarity)
    share = F.create_map(*[F.lit(v) for lang, size in sizes.items() for v in (lang, max(sample, 1) / size)])
    texts = stored(sampled_texts(known, share[F.col("lang")]), "language_sample")

    def cluster(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("text")
        parts = [gram_counts(block.column("text")) for block in
                 text_blocks([pa.RecordBatch.from_pydict({"text": pa.array(own["text"], pa.string())})])]
        centroids = spherical_clusters(vectors(np.concatenate(parts), idf), clusters)
        return pd.DataFrame({"lang": own["lang"].iloc[0], "centroid": list(centroids.astype(float))})

    found = texts.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<double>").toPandas() \
        .sort_values("lang", kind="stable")
    model = LanguageModel(found["lang"].tolist(),
                          np.array(found["centroid"].tolist(), np.float32).reshape(-1, DIMENSIONS),
                          idf, np.full(len(found), min_similarity), min_similarity)
    near = nearest_centroids(texts, model).dropna(subset="lang")
    usual = near[near["centroid"].isna()].set_index("lang")["least"]
    near = near.dropna(subset="centroid").astype({"centroid": int})
    near["share"] = near["count"] / near.groupby("lang")["count"].transform("sum")
    most = near["share"] > near.groupby("centroid")["share"].transform("sum") / 2
    own = near[near["lang"] == near["centroid"].map(lambda k: model.languages[k])]
    best = own.sort_values(["share", "centroid"], ascending=[False, True]).drop_duplicates("lang")["centroid"]
    # A language whose texts are all nearest to others' centroids keeps its first.
    first = {lang: k for k, lang in reversed(list(enumerate(model.languages))) if lang not in set(own["lang"])}
    kept = sorted({*own.loc[most[own.index], "centroid"], *best, *first.values()})
    model.limits[own["centroid"]] = np.maximum(min_similarity, slack * np.minimum(own["least"], own["lang"].map(usual)))
    return LanguageModel([model.languages[k] for k in kept], model.centroids[kept], idf, model.limits[kept], min_similarity)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (cosine, 0 to 1) and rejected.

    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    held, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        languages = np.array([*model.languages, UNKNOWN], object)
        for block in text_blocks(batches, "_text", block_rows=BLOCK_TEXTS):
            best = np.full(len(block), len(model.languages))
            score, limit = np.zeros(len(block)), np.ones(len(block))
            if model.languages:
                counts = gram_counts(block.column("_text"))
                cosines = vectors(counts, model.idf) @ model.centroids.T
                enough = np.sqrt(np.minimum(1, (counts > 0).sum(axis=1) / ENOUGH_GRAMS))
                lettered = block.column("_lettered").to_numpy(zero_copy_only=False)
                best = np.where(lettered, cosines.argmax(axis=1), best)
                score = np.where(lettered, cosines.max(axis=1).clip(0, 1), 0.0)
                limit = np.where(lettered, np.maximum(model.min_similarity, enough * model.limits[cosines.argmax(axis=1)]), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in columns), pa.array(languages[best], pa.string()),
                 pa.array(score.astype(float)), pa.array(score < limit)],
                names=[*columns, "lang_pred", "score", "rejected"])

    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    text = F.col("text").cast("string")
    return docs.withColumns({"_text": text, "_lettered": F.coalesce(text.rlike(r"\p{L}"), F.lit(False))}) \
        .mapInArrow(emit, schema)
