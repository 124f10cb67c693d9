"""The refreshed combined table, models scored together, genre tokens and the widening search."""

from __future__ import annotations

import datetime
import math
import tempfile

import pytest

from compare import data_root
from engagekit.operators import models, tuning
from engagekit.plans import jobs
from engagekit.plans import queries as q
from engagekit.sources import tables

ROWS = "userid long, name string, genres string, hours_played double"


def _store(spark, games, plays):
    """A folder of tables: games (appid, name), plays (userid, name, hours)."""
    root = tempfile.mkdtemp(prefix="run-store-")
    loaded = datetime.datetime(2026, 1, 1)
    written = {
        "game_catalogue": [(appid, name, datetime.date(2001, 5, 2), 1, "dev", "pub", "windows", 0, "cat", "a;b", "tag",
                            0, 7, 93, 0, 0, "0-20000", 1.5) for appid, name in games],
        "play_log": [(user, event, name, "play", hours, 0, "f", loaded)
                     for event, (user, name, hours) in enumerate(plays)],
        "catalogue_lines": [],
    }
    for name, rows in written.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(tables.table_path(root, name))
    return root


def test_refresh_merges_inserted_changed_and_removed_pairs(spark):
    out = tempfile.mkdtemp(prefix="run-refresh-")

    def combined():
        return sorted((r["userid"], r["appid"], r["hours_played"]) for r in jobs.read_combined(spark, out).collect())

    plays = [(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)]
    first = _store(spark, [(1, "a"), (2, "b")], plays)
    assert jobs.refresh_combined_table(spark, first, out)
    assert combined() == [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0)]
    assert not jobs.refresh_combined_table(spark, first, out)

    # User 2 plays on, user 3 is new, and game 2 has a name that nobody played.
    later = _store(spark, [(1, "a"), (2, "c")], [*plays, (2, "a", 0.5), (3, "a", 4.0)])
    assert jobs.refresh_combined_table(spark, later, out)
    assert combined() == [(1, 1, 1.0), (2, 1, 3.5), (3, 1, 4.0)]
    assert not jobs.refresh_combined_table(spark, later, out)
    assert spark.read.parquet(f"{out}/versions").count() == 2


def test_leaderboard_equals_each_model_alone(spark):
    root = f"{data_root()}/sf0.001"
    board = q.model_leaderboard(spark, root).collect()
    assert [r["ordinal"] for r in sorted(board, key=lambda r: r["ordinal"])] == list(range(1, 11))
    scores = {r["method"]: r["rmse"] for r in board}
    for job in (q.model_mean, q.model_item, q.model_item_user, q.model_genre, q.model_rating, q.model_price,
                q.model_user, q.model_user_item, q.model_regularised, q.final_validation):
        alone = job(spark, root).collect()[0]
        assert scores[alone["method"]] == pytest.approx(alone["rmse"], rel=1e-9)


def test_token_effects_by_hand(spark):
    train = spark.createDataFrame([(1, "x", "a;b", 10.0), (2, "x", "b", 0.0), (3, "x", "a", 6.0), (4, "x", None, 4.0)],
                                  ROWS)
    scored = spark.createDataFrame([(1, "x", "b;a", 0.0), (2, "x", "a;b;a", 0.0), (3, "x", None, 0.0),
                                    (4, "x", "a;new", 0.0)], ROWS)
    base = models.AdditiveModel("hours_played", [], 0.0, 5.0)
    model = models.with_token_effects(base, train, scored, "genres")
    predicted = {r["userid"]: r["prediction"] for r in model.transform(scored).collect()}
    assert predicted == pytest.approx({1: 6.5, 2: 6.5, 3: 4.0, 4: None})
    assert models.score(model, scored).collect()[0]["rmse"] is None
    known = scored.where("userid < 4")
    assert models.score(model, known).collect()[0]["rmse"] == pytest.approx(math.sqrt((6.5**2 * 2 + 16) / 3))


def test_search_widens_until_the_best_penalty_is_inside_or_above_the_rows(spark):
    # Games played long in the fit rows aren't in the scored ones, so less effect is always better.
    fit = spark.createDataFrame([(i, "AB"[i % 2], None, 10.0 * (i % 2 == 0)) for i in range(100)], ROWS)
    scored = spark.createDataFrame([(1000, "A", None, 0.0)], ROWS)
    tried = tuning.widening_search(fit, scored).collect()
    assert [(r["round"], r["lambda"]) for r in tried if r["chosen"]] == [(2, 700)]
    assert len(tried) == 142
    assert next(r["rmse"] for r in tried if r["chosen"]) == pytest.approx(5 + 250 / 750)

    agreeing = spark.createDataFrame([(1000, "A", None, 10.0)], ROWS)
    tried = tuning.widening_search(fit, agreeing).collect()
    assert [(r["round"], r["lambda"]) for r in tried if r["chosen"]] == [(1, 0)]
    assert len(tried) == 71
