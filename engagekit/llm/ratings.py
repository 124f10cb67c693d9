"""Ordinal quality classifier on graded ratings.

A cumulative-link model: one score per text, a weighted sum of its hashed
words, and ordered thresholds between the grades.  The chance of a grade above
k is the logistic of (score - threshold k), so all grades share the same
weights and their chances never cross.  The expected grade ranks texts; the
chance of reaching a grade selects them.

Null and empty texts have no words; their score is the model's start value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import sampled_texts, text_blocks
from engagekit.llm.words import BETWEEN_SPACES, split_words

BITS = 18


@dataclass
class RatingModel:
    grades: list[int]
    weights: np.ndarray        # by hashed word
    thresholds: np.ndarray     # ascending, one fewer than grades


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hashed word) pairs and each pair's value: its share of the text's words."""
    words = split_words(texts, BETWEEN_SPACES, fold_case=True)
    row = np.repeat(np.arange(len(texts)), words.counts)
    pairs, times = np.unique((row << BITS) | (words.hashes() >> np.uint64(64 - BITS)).astype(np.int64),
                             return_counts=True)
    row = pairs >> BITS
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(row, value ** 2, minlength=len(texts)))
    return row, pairs & ((1 << BITS) - 1), value / np.maximum(norm, 1e-12)[row]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_thresholds_and_weights(texts: pa.Array, grade: np.ndarray, n_grades: int, penalty: float,
                               passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Penalised maximum likelihood by full-batch Adam steps."""
    row, word, value = hashed_words(texts)
    used, word = np.unique(word, return_inverse=True)
    above = np.array([(grade > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(above / (1 - above))
    # thresholds = first, then ascending by exponentials
    state = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    n = len(grade)
    for step in range(1, passes + 1):
        weights, first, gaps = state[:len(used)], state[len(used)], np.exp(state[len(used) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[word] * value, minlength=n)
        passed = logistic(score[:, None] - thresholds)                 # chance of a grade above k
        edges = np.column_stack([np.ones(n), passed, np.zeros(n)])
        slopes = np.column_stack([np.zeros(n), passed * (1 - passed), np.zeros(n)])
        at = np.arange(n)
        chance = np.maximum(edges[at, grade] - edges[at, grade + 1], 1e-9)
        by_score = -(slopes[at, grade] - slopes[at, grade + 1]) / chance
        by_threshold = np.array([(np.where(grade == k + 1, slopes[:, k + 1], 0)
                                  - np.where(grade == k, slopes[:, k + 1], 0)) @ (1 / chance)
                                 for k in range(n_grades - 1)]) / n
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(word, by_score[row] * value, minlength=len(used)) / n + penalty * weights,
            later[:1], later[1:] * gaps])
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient ** 2 - spread)
        state -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[used] = state[:len(used)]
    gaps = np.exp(state[len(used) + 1:])
    return weights, state[len(used)] + np.concatenate([[0], np.cumsum(gaps)])


def fit_ratings(rated: DataFrame, sample: int = 10_000, penalty: float = 1e-5,
                passes: int = 150) -> RatingModel:
    """Learn from ``rated`` (text, grade int); rows that lack either are left out.

    The model is fitted in one task on at most about ``sample`` rated texts, copies
    counted once.  With fewer than two grades every text gets the same.
    """
    rated = rated.filter("text is not null and grade is not null")
    # Hashes taken before a join that made ``rated`` spare it the texts.
    digest = F.col("text_hash") if "text_hash" in rated.columns else F.xxhash64("text")
    different = rated.select("grade", digest.alias("text")).distinct()
    rated = rated.select("text", "grade")
    sizes = {r["grade"]: r["count"] for r in different.groupBy("grade").count().collect()}
    grades = sorted(sizes)
    if len(grades) < 2:
        return RatingModel(grades or [0], np.zeros(1 << BITS), np.zeros(0))

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["text", "grade"])
        weights, thresholds = fit_thresholds_and_weights(
            pa.array(texts["text"], pa.string()), np.searchsorted(grades, texts["grade"]), len(grades),
            penalty, passes)
        return pd.DataFrame({"weights": [weights], "thresholds": [thresholds]})

    model = sampled_texts(rated, sample / sum(sizes.values())).groupBy() \
        .applyInPandas(fit, "weights array<double>, thresholds array<double>").toPandas()
    if not len(model):
        return RatingModel(grades[:1], np.zeros(1 << BITS), np.zeros(0))
    return RatingModel(grades, np.array(model["weights"][0]), np.array(model["thresholds"][0]))


def predict_ratings(docs: DataFrame, model: RatingModel, at_least: int) -> DataFrame:
    """(doc_id, expected_grade, tail_probability) for each row of ``docs``.

    ``tail_probability`` is the chance of a grade of ``at_least`` or more.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        grades = np.array(model.grades, float)
        for block in text_blocks(batches):
            row, word, value = hashed_words(block.column("text"))
            score = np.bincount(row, model.weights[word] * value, minlength=len(block))
            reached = np.column_stack([np.ones(len(block)), logistic(score[:, None] - model.thresholds)])
            tail = np.column_stack([reached, np.zeros(len(block))])[:, np.searchsorted(grades, at_least)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"),
                "expected_grade": pa.array(reached @ np.diff(grades, prepend=0)),
                "tail_probability": pa.array(tail)})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .mapInArrow(emit, "doc_id long, expected_grade double, tail_probability double")
