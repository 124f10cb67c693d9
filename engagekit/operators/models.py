"""Additive bias models of engagement, fitted one key after another.

For ordered keys k1..km and penalty lam::

    mu      = mean(y) over the fit rows (or a given mean)
    b_j(v)  = sum(y - mu - b_1 - ... - b_(j-1)) / (n + lam)
              over the n fit rows with k_j = v
    predict = mu + b_1(k1) + ... + b_m(km)

It is one forward pass, so key order matters, and predictions are not
clipped.  Key values are compared exactly and null is a level of its own,
so effect lookups are null-safe equi-joins.  Effect tables stay distributed;
only ``mu`` reaches the Spark driver.  Each lookup join is sized by the planner at
run time: an effect table that turns out small is broadcast, a large one is
sort-merge joined with hot keys split across tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _identity(df: DataFrame, _label: str) -> DataFrame:
    return df


@dataclass
class AdditiveModel:
    """A fitted mean and one effect table per key, in fitting order."""

    target: str
    keys: list[str]
    lam: float
    mu: float
    effects: list[DataFrame] = field(default_factory=list)

    def effect_column(self, j: int) -> str:
        return f"b_{j}"

    def transform(self, df: DataFrame, cold_start: str = "null",
                  output: str = "prediction") -> DataFrame:
        """Add a prediction column.

        ``cold_start='null'`` gives a null prediction for a level absent from
        the fit rows; ``'zero'`` counts a missing effect as 0.
        """
        out = df
        pred = F.lit(self.mu)
        for j, (key, table) in enumerate(zip(self.keys, self.effects)):
            col = self.effect_column(j)
            out = _lookup(out, table, key, col)
            eff = F.col(col)
            if cold_start == "zero":
                eff = F.coalesce(eff, F.lit(0.0))
            pred = pred + eff
        cols = [self.effect_column(j) for j in range(len(self.keys))]
        return out.withColumn(output, pred).drop(*cols)


def _lookup(df: DataFrame, table: DataFrame, key: str, col: str) -> DataFrame:
    """Left join of an effect table on ``key``, null matching null."""
    right = table.select(F.col(key).alias("_k"), F.col("effect").alias(col))
    return df.join(right, df[key].eqNullSafe(right["_k"]), "left").drop("_k")


def mean_of(df: DataFrame, target: str) -> float:
    return df.agg(F.avg(target).alias("mu")).collect()[0]["mu"]


def _mean_and_nulls(df: DataFrame, target: str) -> tuple[float | None, int]:
    row = df.agg(F.avg(target).alias("mu"),
                 F.count_if(F.col(target).isNull()).alias("nulls")).collect()[0]
    return row["mu"], row["nulls"]


def fit(train: DataFrame, target: str, keys: list[str], lam: float = 0.0,
        mu: float | None = None, materialize=None) -> AdditiveModel:
    """Fit effects for ``keys`` in order.

    ``mu`` defaults to the mean of the fit rows; pass another mean to fit
    around it.  ``materialize`` (a function of a DataFrame and a label)
    stores each effect table so later keys and predictions start from files
    instead of an ever-growing plan.
    """
    keep = materialize or _identity
    fit_mean, nulls = _mean_and_nulls(train, target)
    if nulls:
        raise ValueError(f"{target} has nulls in the fit rows")
    mu_value = fit_mean if mu is None else float(mu)
    model = AdditiveModel(target, list(keys), float(lam), mu_value, [])
    resid = train.select(*keys, (F.col(target) - F.lit(mu_value)).alias("_r"))
    for j, key in enumerate(keys):
        table = (resid.groupBy(key)
                 .agg((F.sum("_r") / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("effect"),
                      F.count(F.lit(1)).alias("rows")))
        table = keep(table, f"effect_{j}_{key}")
        model.effects.append(table)
        if j + 1 < len(keys):
            col = model.effect_column(j)
            resid = (_lookup(resid, table, key, col)
                     .withColumn("_r", F.col("_r") - F.col(col)).drop(col))
    return model


def rmse(df: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """One row, ``rmse``: null when any prediction or target is null."""
    return df.agg(_root_mean_square(F.col(target) - F.col(prediction)).alias("rmse"))


def _root_mean_square(err: Column) -> Column:
    return F.when(F.count_if(err.isNull()) > 0, F.lit(None).cast("double")) \
            .otherwise(F.sqrt(F.avg(err * err)))


def score(model: AdditiveModel, evaluation: DataFrame, cold_start: str = "null") -> DataFrame:
    """RMSE of a fitted model on evaluation rows (one row, ``rmse``)."""
    cols = list(dict.fromkeys([model.target, *model.keys]))
    return rmse(model.transform(evaluation.select(*cols), cold_start), model.target)


def errors_together(candidates: dict[str, tuple[AdditiveModel, str]], evaluation: DataFrame, *others: str) -> DataFrame:
    """``errors``, one for each of several models, for every evaluation row, and the columns ``others``.

    ``candidates`` maps a method's label to its model and ``cold_start``.  Models
    that share an effect table share its lookup.
    """
    target = next(iter(candidates.values()))[0].target
    keys = dict.fromkeys([*others, *(key for model, _ in candidates.values() for key in model.keys)])
    rows = evaluation.select(target, *keys)
    columns: dict[int, str] = {}
    errors = []
    for model, cold_start in candidates.values():
        prediction = F.lit(model.mu)
        for key, table in zip(model.keys, model.effects):
            if id(table) not in columns:
                columns[id(table)] = f"_b{len(columns)}"
                rows = _lookup(rows, table, key, columns[id(table)])
            effect = F.col(columns[id(table)])
            prediction = prediction + (F.coalesce(effect, F.lit(0.0)) if cold_start == "zero" else effect)
        errors.append(F.col(target) - prediction)
    return rows.select(*others, F.array(*errors).alias("errors"))


def score_together(candidates: dict[str, tuple[AdditiveModel, str]], evaluation: DataFrame) -> DataFrame:
    """RMSE of several models (``method``, ``rmse``) in one pass over the evaluation rows."""
    scores = [F.struct(F.lit(method).alias("method"), _root_mean_square(F.col("errors")[k]).alias("rmse"))
              for k, method in enumerate(candidates)]
    return errors_together(candidates, evaluation).agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def with_token_effects(model: AdditiveModel, train: DataFrame, evaluation: DataFrame, column: str,
                       sep: str = ";") -> AdditiveModel:
    """``model`` with one more effect: the mean effect of the tokens in ``column``.

    A token's effect is the mean residual of the train rows that have it; null
    text is one null token.  Residuals are summed per whole text before the
    texts are split, and the result is an effect per text of the evaluation
    rows, null if one of its tokens occurs in no train row.
    """
    text = F.col(column)
    tokens = F.explode(F.coalesce(F.array_distinct(F.split(text, re.escape(sep))),
                                  F.array(F.lit(None).cast("string"))))
    residual = F.col(model.target) - F.col("prediction")
    per_token = (model.transform(train.select(*dict.fromkeys([*model.keys, column, model.target])))
                 .groupBy(column).agg(F.sum(residual).alias("total"), F.count(F.lit(1)).alias("n"))
                 .select(tokens.alias("token"), "total", "n")
                 .groupBy(F.col("token").alias("known"))
                 .agg((F.sum("total") / F.sum("n")).alias("token_effect")))
    texts = evaluation.select(column).distinct().select(column, tokens.alias("token"))
    per_text = (texts.join(per_token, F.col("token").eqNullSafe(F.col("known")), "left")
                .groupBy(column)
                .agg(F.when(F.count("token_effect") == F.count(F.lit(1)), F.avg("token_effect")).alias("effect")))
    return AdditiveModel(model.target, [*model.keys, column], model.lam, model.mu, [*model.effects, per_text])


def score_constant(evaluation: DataFrame, target: str, value: float) -> DataFrame:
    """RMSE of predicting one constant for every row."""
    return rmse(evaluation.select(target).withColumn("prediction", F.lit(value)), target)
