"""Penalty sweep for the regularised item-then-user model, as one plan.

For every penalty ``lam`` on a grid::

    b_i(v)  = S_v / (n_v + lam),           S_v = sum(y - mu) over item v
    b_u(u)  = (R_u - sum_rows S_i / (n_i + lam)) / (c_u + lam)
    rmse    = sqrt(mean((y - mu - b_i - b_u)^2)) over the scored rows

with a missing effect counting 0.  ``S``, ``n`` and ``mu`` do not depend on
``lam``, so they are computed once.  Fit rows and scored rows are dealt by user
together, each with the sums of its item.  The task that has a user's rows adds up
the user's effect for every penalty and takes it from the scored ones at once.  So
only narrow rows are shuffled, and the numbers per user and penalty are never stored.
Grids longer than ``chunk`` penalties are processed in chunks to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.models import AdditiveModel, mean_of

DEFAULT_GRID = list(range(0, 71))


def _identity(df: DataFrame, _label: str) -> DataFrame:
    return df


def _chunks(seq, size):
    for i in range(0, len(seq), size):
        yield seq[i:i + size]


def sweep(fit_rows: DataFrame, scored_rows: DataFrame, lambdas=None, target: str = "hours_played",
          item: str = "name", user: str = "userid", mu: float | None = None,
          chunk: int = 72, materialize=None, within: str | None = None) -> DataFrame:
    """RMSE of the regularised item-then-user model for every penalty.

    Returns one row per penalty: ``lambda`` (int or long when the grid is
    whole numbers, else double) and ``rmse``.  With ``within``, each value of that
    column has a model and a curve of its own, all around the same ``mu``.
    """
    keep = materialize or _identity
    groups = [within] if within else []
    grid = list(DEFAULT_GRID if lambdas is None else lambdas)
    mu_value = mean_of(fit_rows, target) if mu is None else float(mu)
    own_target = F.col(target) - F.lit(mu_value)
    items = keep(fit_rows.groupBy(*groups, F.col(item).alias("_item"))
                 .agg(F.sum(own_target).alias("_S"), F.count(F.lit(1)).alias("_n")), "sweep_items")

    def with_item(rows: DataFrame, how: str, fitted: bool) -> DataFrame:
        same = F.col(f"a.{item}").eqNullSafe(F.col("b._item"))
        for c in groups:
            same = same & (F.col(f"a.{c}") == F.col(f"b.{c}"))
        return rows.select(*groups, user, item, target).alias("a").join(items.alias("b"), same, how).select(
            *[f"a.{c}" for c in (*groups, user)], own_target.alias("_r"), "_S", "_n", F.lit(fitted).alias("_fitted"))

    rows = with_item(fit_rows.where(F.col(user).isNotNull()), "inner", True).unionAll(with_item(scored_rows, "left", False))
    dealt = rows.repartition(*groups, user).sortWithinPartitions(*groups, user)
    key_type = rows.schema[within].dataType.simpleString() if within else "int"
    whole = all(float(x).is_integer() for x in grid)
    lam_type = ("int" if max(grid) < 1 << 31 else "long") if whole else "double"

    results = []
    for part in _chunks(grid, chunk):
        squares = dealt.mapInArrow(_squared_errors([*groups, user], within, part),
                                   f"_within {key_type}, _m long, _e array<double>")
        summed = (squares.select("_within", "_m", F.posexplode("_e").alias("_k", "_e")).groupBy("_within", "_k")
                  .agg(F.sqrt(F.sum("_e") / F.sum("_m")).alias("rmse")))
        penalties = F.array(*[F.lit(lam).cast(lam_type) for lam in part])
        results.append(summed.select(*[F.col("_within").alias(c) for c in groups],
                                     F.get(penalties, F.col("_k")).alias("lambda"), "rmse"))
    return reduce(DataFrame.unionByName, results)


def _whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows cut where ``keys`` change, and where each run of equal keys starts.  Each null is a run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        before = pa.Table.from_batches([*[b.slice(b.num_rows - 1) for b in held[-1:]], batch]).select(keys)
        changed = np.zeros(before.num_rows - 1, bool)
        for column in before.columns:
            changed |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy()
        ends = np.flatnonzero(changed) + (1 if not held else 0)
        if len(ends):
            rows = pa.Table.from_batches([*held, batch.slice(0, ends[-1])])
            first = rows.num_rows - ends[-1]
            yield rows, np.concatenate([[0], first + ends[:-1]])
            held, batch = [], batch.slice(ends[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held), np.zeros(1, int)


def _squared_errors(keys: list[str], within: str | None, lambdas: list[float]):
    """Function from rows sorted by ``keys`` to the scored ones' number and squared errors for each penalty."""
    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_runs(batches, keys):
            r, total, n = (pc.fill_null(rows[c].cast(pa.float64()), 0.0).to_numpy() for c in ("_r", "_S", "_n"))
            fitted, has_item = rows["_fitted"].to_numpy(), n > 0
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(r))))
            count = np.add.reduceat(fitted.astype(float), starts)
            scored = np.flatnonzero(~fitted)
            if not len(scored):
                continue
            has_target = rows["_r"].is_valid().to_numpy()[scored]
            group = np.zeros(len(scored), int)
            values = pa.array([None], pa.int32())
            if within:
                codes = rows[within].combine_chunks().dictionary_encode()
                group, values = codes.indices.to_numpy()[scored], codes.dictionary
            sums = []
            for penalty in map(float, lambdas):
                left = r - np.divide(total, n + penalty, out=np.zeros(len(r)), where=has_item)
                effect = np.add.reduceat(np.where(fitted, left, 0.0), starts)
                effect = np.divide(effect, count + penalty, out=np.zeros(len(starts)), where=count > 0)
                error = np.where(has_target, left[scored] - effect[run[scored]], 0.0)
                sums.append(np.bincount(group, error * error, len(values)))
            yield pa.RecordBatch.from_pydict({
                "_within": values, "_m": pa.array(np.bincount(group, minlength=len(values))),
                "_e": pa.array(list(np.array(sums).T))})

    return errors


def best_lambda(curve: DataFrame) -> DataFrame:
    """The penalty with the least rmse; the smallest penalty wins a tie."""
    return (curve.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
            .orderBy(F.col("rmse").asc(), F.col("lambda").asc()).limit(1))


def widening_search(fit_rows: DataFrame, scored_rows: DataFrame, target: str = "hours_played",
                    first: DataFrame | None = None, materialize=None) -> DataFrame:
    """Sweep grids, each ten times wider, until the best penalty isn't the last one.

    Returns (round, lambda, rmse, chosen) for every penalty tried; ``chosen``
    marks the best of the last round.  A penalty above the number of fit rows
    leaves next to nothing of any effect, so the search ends there.  ``first``
    is the curve of the default grid, if it is known already.
    """
    keep = materialize or _identity
    fit_count = fit_rows.count()
    rounds: list[DataFrame] = []
    while True:
        grid = [penalty * 10 ** len(rounds) for penalty in DEFAULT_GRID]
        curve = first if first is not None and not rounds else \
            keep(sweep(fit_rows, scored_rows, grid, target, materialize=materialize), "wider_curve")
        rounds.append(curve.select(F.lit(len(rounds) + 1).alias("round"),
                                   F.col("lambda").cast("long").alias("lambda"), "rmse"))
        best = best_lambda(curve).collect()
        chosen = best[0]["lambda"] if best else grid[0]
        if chosen < grid[-1] or chosen > fit_count:
            break
    is_best = (F.col("round") == len(rounds)) & (F.col("lambda") == chosen)
    return reduce(DataFrame.unionByName, rounds).withColumn("chosen", is_best)


def fit_regularised(fit_rows: DataFrame, lam: float, target: str = "hours_played",
                    item: str = "name", user: str = "userid", mu: float | None = None,
                    materialize=None) -> AdditiveModel:
    """Regularised item-then-user model at one penalty."""
    from engagekit.operators.models import fit
    return fit(fit_rows, target, [item, user], lam=lam, mu=mu, materialize=materialize)


def score_regularised(model: AdditiveModel, scored_rows: DataFrame) -> DataFrame:
    """RMSE with missing effects counted as 0 (one row, ``rmse``)."""
    from engagekit.operators.models import score
    return score(model, scored_rows, cold_start="zero")
