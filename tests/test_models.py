"""Bias models, the penalty sweep and the regularised fit, on hand-worked rows."""

from __future__ import annotations

import math

import pytest

from engagekit.operators import models, tuning

TRAIN = [(1, "A", 10.0), (1, "B", 0.0), (2, "A", 6.0), (3, "B", 4.0)]
EVAL = [(2, "B", 1.0), (3, "A", 8.0), (4, "A", 5.0)]
SCHEMA = "userid long, name string, hours_played double"


def _frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(EVAL, SCHEMA)


def _rmse(spark_df):
    return spark_df.collect()[0]["rmse"]


@pytest.mark.parametrize("lam, expected", [(0.0, 2.160247), (2.0, 1.776910)])
def test_item_then_user_by_hand(spark, lam, expected):
    train, ev = _frames(spark)
    model = tuning.fit_regularised(train, lam)
    assert model.mu == 5.0
    items = {r["name"]: r["effect"] for r in model.effects[0].collect()}
    users = {r["userid"]: r["effect"] for r in model.effects[1].collect()}
    if lam == 0.0:
        assert items == {"A": 3.0, "B": -3.0}
        assert users == pytest.approx({1: 0.0, 2: -2.0, 3: 2.0})
    else:
        assert items == pytest.approx({"A": 1.5, "B": -1.5})
        assert users == pytest.approx({1: 0.0, 2: -1 / 6, 3: 1 / 6})
    assert _rmse(tuning.score_regularised(model, ev)) == pytest.approx(expected, abs=1e-6)


def test_cold_level_gives_null_rmse(spark):
    train, ev = _frames(spark)
    model = models.fit(train, "hours_played", ["name", "userid"])
    assert _rmse(models.score(model, ev, "null")) is None


def test_warm_rows_only_at_lambda_zero(spark):
    train, ev = _frames(spark)
    warm = ev.join(train.select("userid"), "userid", "left_semi") \
             .join(train.select("name"), "name", "left_semi")
    model = models.fit(train, "hours_played", ["name", "userid"])
    assert _rmse(models.score(model, warm, "null")) == pytest.approx(1.581139, abs=1e-6)


def test_null_key_is_a_level(spark):
    rows = [(1, None, 4.0), (2, None, 6.0), (3, "x", 2.0)]
    df = spark.createDataFrame(rows, "userid long, genres string, hours_played double")
    model = models.fit(df, "hours_played", ["genres"])
    effects = {r["genres"]: r["effect"] for r in model.effects[0].collect()}
    assert effects == pytest.approx({None: 1.0, "x": -2.0})
    pred = model.transform(df).orderBy("userid").collect()
    assert [r["prediction"] for r in pred] == pytest.approx([5.0, 5.0, 2.0])


def test_fit_rejects_null_target(spark):
    df = spark.createDataFrame([(1, "a", None)], SCHEMA)
    with pytest.raises(ValueError):
        models.fit(df, "hours_played", ["name"])


def test_sweep_equals_separate_fits(spark):
    train, ev = _frames(spark)
    grid = [0, 1, 2, 5, 70]
    curve = {r["lambda"]: r["rmse"] for r in tuning.sweep(train, ev, grid).collect()}
    for lam in grid:
        model = tuning.fit_regularised(train, lam)
        assert curve[lam] == pytest.approx(_rmse(tuning.score_regularised(model, ev)), rel=1e-12)


def test_sweep_of_users_with_more_rows_than_a_batch_equals_separate_fits(spark):
    train = spark.range(60).selectExpr("id % 7 as userid", "concat('g', id % 5) as name", "double(id % 11) as hours_played")
    ev = spark.range(20).selectExpr("id % 9 as userid", "concat('g', id % 6) as name", "double(id % 4) as hours_played")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "2")
    try:
        curve = {r["lambda"]: r["rmse"] for r in tuning.sweep(train, ev, [0, 3]).collect()}
    finally:
        spark.conf.set(batch, before)
    for lam in (0, 3):
        model = tuning.fit_regularised(train, lam)
        assert curve[lam] == pytest.approx(_rmse(tuning.score_regularised(model, ev)), rel=1e-12)


def test_sweep_shuffles_no_sums_per_user_and_penalty(spark):
    plan = tuning.sweep(*_frames(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_sum") < 10


def test_sweep_in_chunks_matches_one_pass(spark):
    train, ev = _frames(spark)
    grid = list(range(0, 10))
    whole = {r["lambda"]: r["rmse"] for r in tuning.sweep(train, ev, grid).collect()}
    chunked = {r["lambda"]: r["rmse"] for r in tuning.sweep(train, ev, grid, chunk=3).collect()}
    assert whole == pytest.approx(chunked)


def test_huge_penalty_tends_to_the_mean(spark):
    train, ev = _frames(spark)
    model = tuning.fit_regularised(train, 1e12)
    mean_only = _rmse(models.score_constant(ev, "hours_played", 5.0))
    assert _rmse(tuning.score_regularised(model, ev)) == pytest.approx(mean_only, rel=1e-9)


def test_best_lambda_prefers_smallest_on_tie(spark):
    curve = spark.createDataFrame([(3, 1.0), (1, 1.0), (2, 2.0), (4, float("nan"))],
                                  "lambda int, rmse double")
    best = tuning.best_lambda(curve).collect()[0]
    assert (best["lambda"], best["rmse"]) == (1, 1.0)


def test_given_mean_is_used_in_effects_and_predictions(spark):
    train, ev = _frames(spark)
    model = tuning.fit_regularised(train, 0.0, mu=4.0)
    items = {r["name"]: r["effect"] for r in model.effects[0].collect()}
    assert items == pytest.approx({"A": 4.0, "B": -2.0})
    pred = {r["userid"]: r["prediction"]
            for r in model.transform(ev, cold_start="zero").collect()}
    assert pred[4] == pytest.approx(8.0)
    assert not any(math.isnan(v) for v in pred.values())
