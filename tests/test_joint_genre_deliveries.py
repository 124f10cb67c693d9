"""Joint effects, recommendations by genre and the analysis of delivered files, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from engagekit.operators.models import AdditiveModel
from engagekit.operators.recommend_by_token import recommend_within_tokens
from engagekit.operators.tuning import fit_regularised
from engagekit.plans import queries as q
from engagekit.plans.pipeline import pipeline


def test_recommendations_within_genres(spark):
    draw = random.Random(5)
    genres = {f"n{i:02}": draw.choice(["A", "A;B", "B;A;A", "C;;B", "", None, "D"]) for i in range(40)}
    have = {(u, f"n{int(draw.random() ** 2 * 40):02}") for u in range(12) for _ in range(draw.randrange(1, 25))}
    have |= {(99, name) for name in genres}                                  # has everything, so gets nothing
    rows = [(u, n, genres[n], float(draw.randrange(3))) for u, n in sorted(have)]
    rows.append((0, "n00", "E;A", 2.0))                                      # another catalogue row of the name
    effects = {n: float(draw.randrange(4)) for n in genres}                  # many ties
    model = AdditiveModel("hours_played", ["name", "userid"], 1.0, 2.0, [
        spark.createDataFrame(list(effects.items()), "name string, effect double"),
        spark.createDataFrame([(u, u / 8) for u in {r[0] for r in rows}], "userid long, effect double")])

    def pieces(text):
        return {g for g in (text or "").split(";") if g}

    of_name = {n: set().union(*(pieces(r[2]) for r in rows if r[1] == n)) for n in genres}
    expected = []
    for user in {r[0] for r in rows}:
        for genre in set().union(*(pieces(r[2]) for r in rows if r[0] == user and r[3] > 0)):
            others = sorted((-effects[n], n) for n in genres if genre in of_name[n] and (user, n) not in {x[:2] for x in rows})
            expected += [(user, genre, rank, n, 2.0 - e + user / 8) for rank, (e, n) in enumerate(others[:3], 1)]
    combined = spark.createDataFrame(rows, "userid long, name string, genres string, hours_played double")
    got = recommend_within_tokens(combined, model, k=3)
    assert got.columns == ["userid", "genre", "rank", "name", "predicted"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert recommend_within_tokens(combined.withColumn("genres", F.lit(None).cast("string")), model).count() == 0


def test_recommendations_within_genres_write_out_no_lists_of_places(spark, monkeypatch):
    from engagekit.operators import recommend_by_token
    plans = {}

    def keep(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return df

    monkeypatch.setattr(recommend_by_token, "materialize", keep)
    combined = spark.createDataFrame([(1, "a", "x", 2.0), (2, "b", "x", 1.0)],
                                     "userid long, name string, genres string, hours_played double")
    rows = recommend_within_tokens(combined, fit_regularised(combined, 1.0)).collect()
    assert sorted((r["userid"], r["name"]) for r in rows) == [(1, "b"), (2, "a")]
    assert "sequence(" not in plans["best_places"]


def test_delivered_files_give_the_errors_of_equal_tables(spark, tmp_path):
    source = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{source}/log_lines.parquet"):
        pytest.skip("no delivered lines")
    events = q.ingest_log_deliveries(spark, source).withColumn(
        "event_id", F.xxhash64("file_name", "line_no")).withColumn("loaded_at", F.lit("2020-01-01").cast("timestamp"))
    log = pipeline(spark, source).play_log()
    events.select(*[F.col(f.name).cast(f.dataType) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name)
                    for f in log.schema]).write.parquet(f"{tmp_path}/play_log.parquet")
    q.ingest_catalogue_exports(spark, source).write.parquet(f"{tmp_path}/game_catalogue.parquet")
    expected = q.model_leaderboard(spark, str(tmp_path)).collect()
    got = q.analyse_delivered_files(spark, source).collect()
    assert [(r["ordinal"], r["method"]) for r in sorted(got)] == [(r["ordinal"], r["method"]) for r in sorted(expected)]
    for mine, other in zip(sorted(got), sorted(expected)):
        assert mine["rmse"] == (None if other["rmse"] is None else pytest.approx(other["rmse"], rel=1e-9))
