"""The store's modelling pipeline as a chain of materialised stages.

Stages that several jobs build on are computed once per Spark application
and written to the checkpoint folder (see ``engagekit.session.materialize``):

    play_log ──dedupe──> events ──clean──> interactions ─┐
    game_catalogue ──clean──> catalogue_clean ───────────┴─join─> combined
    combined ──hold-out twice──> split  (combined rows + split label)
    split ──fit──> effect tables, sweeps, chosen penalties

Scalars (means, chosen penalties, quartile breaks) are the only values the
Spark driver keeps.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import dedupe, models, prepare, split, tuning
from engagekit.session import materialize
from engagekit.sources import deliveries, tables

TARGET = "hours_played"

_pipelines: dict[tuple[str, str, type], "StorePipeline"] = {}
_guard = threading.Lock()


def pipeline(spark: SparkSession, root: str, kind: type["StorePipeline"] | None = None) -> "StorePipeline":
    """The pipeline over the tables in ``root`` for this Spark application."""
    kind = kind or StorePipeline
    key = (spark.sparkContext.applicationId, root.rstrip("/"), kind)
    with _guard:
        if key not in _pipelines:
            _pipelines[key] = kind(spark, root)
        return _pipelines[key]


def reset_pipelines() -> None:
    """Forget every pipeline, so the next call re-reads its tables."""
    with _guard:
        _pipelines.clear()


class StorePipeline:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._memo: dict = {}
        self._lock = threading.RLock()

    def _once(self, key, build):
        with self._lock:
            if key not in self._memo:
                self._memo[key] = build()
            return self._memo[key]

    # Raw tables -------------------------------------------------------
    def catalogue(self) -> DataFrame:
        return tables.read_catalogue(self.spark, self.root)

    def play_log(self) -> DataFrame:
        return tables.read_play_log(self.spark, self.root)

    def catalogue_lines(self) -> DataFrame:
        return tables.read_catalogue_lines(self.spark, self.root)

    def log_lines(self) -> DataFrame:
        return tables.read_log_lines(self.spark, self.root)

    # Cleaning and joining ----------------------------------------------
    def deduped_log(self) -> DataFrame:
        return self._once("log", lambda: materialize(
            dedupe.dedupe_play_log(self.play_log()), "dedupe_play_log"))

    def catalogue_clean(self) -> DataFrame:
        return prepare.clean_catalogue(self.catalogue())

    def actions(self) -> DataFrame:
        """What each event of the log adds to a user's hours of a game."""
        return dedupe.dedupe_actions(self.play_log(), materialize)

    def interactions(self) -> DataFrame:
        return self._once("interactions", lambda: materialize(
            prepare.clean_interactions(self.actions()), "interactions"))

    def combined(self) -> DataFrame:
        return self._once("combined", lambda: materialize(
            prepare.combine(self.interactions(), self.catalogue_clean()), "combined"))

    # Split -------------------------------------------------------------
    def split(self) -> DataFrame:
        """Combined rows with a ``split`` label."""
        return self._once("split", lambda: materialize(
            split.train_test_validation_split(self.combined(), TARGET,
                                              materialize=materialize), "split"))

    def rows(self, *labels: str) -> DataFrame:
        return self.split().where(F.col("split").isin(list(labels)))

    def train(self) -> DataFrame:
        return self.rows("train")

    def test(self) -> DataFrame:
        return self.rows("test")

    def validation(self) -> DataFrame:
        return self.rows("validation")

    def model_rows(self) -> DataFrame:
        """Every row not held out for validation (train, test, test_cold)."""
        return self.rows("train", "test", "test_cold")

    def train_mean(self) -> float:
        return self._once("mu_train", lambda: models.mean_of(self.train(), TARGET))

    # Models ------------------------------------------------------------
    def additive(self, keys: tuple[str, ...]) -> models.AdditiveModel:
        """Unregularised model on train; models sharing a key prefix share tables."""
        def build():
            if len(keys) > 1:
                prefix = self.additive(keys[:-1])
                return _extend(prefix, self.train(), keys[-1])
            return models.fit(self.train(), TARGET, list(keys), mu=self.train_mean(),
                              materialize=materialize)
        return self._once(("additive", keys), build)

    def test_curve(self) -> DataFrame:
        return self._once("test_curve", lambda: materialize(
            tuning.sweep(self.train(), self.test(), target=TARGET, materialize=materialize),
            "test_curve"))

    def validation_curve(self) -> DataFrame:
        return self._once("validation_curve", lambda: materialize(
            tuning.sweep(self.model_rows(), self.validation(), target=TARGET,
                         materialize=materialize), "validation_curve"))

    def best_test_lambda(self) -> int:
        return self._once("best_test_lambda", lambda: tuning.best_lambda(
            self.test_curve()).collect()[0]["lambda"])

    def best_validation_lambda(self) -> int:
        return self._once("best_validation_lambda", lambda: tuning.best_lambda(
            self.validation_curve()).collect()[0]["lambda"])

    def regularised(self) -> models.AdditiveModel:
        """Item-then-user model on train at the best test penalty."""
        return self._once("regularised", lambda: tuning.fit_regularised(
            self.train(), self.best_test_lambda(), TARGET, materialize=materialize))

    def final_model(self) -> models.AdditiveModel:
        """Refit on all model rows at the validation penalty around the train mean."""
        return self._once("final_model", lambda: tuning.fit_regularised(
            self.model_rows(), self.best_validation_lambda(), TARGET, mu=self.train_mean(),
            materialize=materialize))

    def full_model(self) -> models.AdditiveModel:
        """Item-then-user model on every combined row at the validation penalty."""
        return self._once("full_model", lambda: tuning.fit_regularised(
            self.combined(), self.best_validation_lambda(), TARGET, materialize=materialize))


class DeliveryPipeline(StorePipeline):
    """The same stages over delivered text files: log lines, and the catalogue with its exports applied."""

    def catalogue(self) -> DataFrame:
        return self._once("catalogue", lambda: materialize(
            deliveries.ingest_catalogue_exports(super(DeliveryPipeline, self).catalogue(), self.catalogue_lines()),
            "delivered_catalogue"))

    def deduped_log(self) -> DataFrame:
        """Every valid line of the deliveries; each is an event of its own."""
        return self._once("log", lambda: materialize(
            deliveries.parse_log_deliveries(self.log_lines()), "delivered_log"))

    def actions(self) -> DataFrame:
        return self.deduped_log()


def _extend(prefix: models.AdditiveModel, train: DataFrame, key: str) -> models.AdditiveModel:
    """Add one more key to a fitted model, reusing its effect tables."""
    resid = prefix.transform(train.select(*prefix.keys, key, TARGET), cold_start="null",
                             output="_pred")
    resid = resid.select(key, (F.col(TARGET) - F.col("_pred")).alias("_r"))
    table = (resid.groupBy(key)
             .agg((F.sum("_r") / F.count(F.lit(1))).alias("effect"),
                  F.count(F.lit(1)).alias("rows")))
    table = materialize(table, f"effect_{key}")
    return models.AdditiveModel(prefix.target, [*prefix.keys, key], prefix.lam, prefix.mu,
                                [*prefix.effects, table])
