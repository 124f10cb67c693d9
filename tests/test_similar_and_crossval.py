"""Similar games, cross-validation and list hits against brute force."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from compare import data_root
from engagekit.operators import recommend, similar
from engagekit.plans import queries as q
from engagekit.plans.pipeline import pipeline


def plain_similar(played, k):
    players = defaultdict(set)
    for user, item in played:
        players[item].add(user)
    rows = []
    for a, users in players.items():
        found = [(-len(users & other) / len(users | other), b.encode(), b, len(users & other))
                 for b, other in players.items() if b != a and users & other]
        rows += [(a, rank, b, common, -s) for rank, (s, _, b, common) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("part", [3, 256])
def test_similar_items_count_every_player(spark, part):
    draw = random.Random(3)
    played = [(u, f"é{draw.randrange(40)}") for u in range(60) for _ in range(draw.randrange(8))]
    played += [(99, f"é{i}") for i in range(40)] + played[:5]                 # a user who plays everything
    got = similar.similar_items(spark.createDataFrame(played, "userid long, name string"), 4, part=part)
    assert sorted(map(tuple, got.collect())) == plain_similar(played, 4)
    assert similar.similar_items(spark.createDataFrame([(1, "a"), (2, "b")], "userid long, name string")).count() == 0


def test_similar_items_store_no_pairs(spark):
    stored = []

    def keep(df, _label):
        df = df.localCheckpoint()
        stored.append(df.count())
        return df

    played = spark.range(300).selectExpr("id % 2 userid", "'game ' || id name").unionAll(
        spark.range(300).selectExpr("7L userid", "'game ' || id name"))
    assert similar.similar_items(played, 2, part=50, materialize=keep).count() == 600
    assert max(stored) == 600                                                 # one player has 44,850 pairs


def test_similar_games_of_the_tables(spark):
    root = f"{data_root()}/sf0.001"
    played = [tuple(r) for r in pipeline(spark, root).combined().where("hours_played > 0").select("userid", "name").collect()]
    assert sorted(map(tuple, q.similar_games(spark, root).collect())) == plain_similar(played, 10)


def separate_fits(rows, chain, lam, folds):
    """RMSE of each fold's model, fitted by itself; rows have fold and target."""
    errors = []
    for k in range(folds):
        fit, own = [r for r in rows if r["fold"] != k], [r for r in rows if r["fold"] == k]
        own = [r for r in own if {r["name"]} <= {f["name"] for f in fit} and {r["userid"]} <= {f["userid"] for f in fit}]
        if not own:
            continue
        mu = statistics.fmean(r["hours_played"] for r in fit)
        left = {id(r): r["hours_played"] - mu for r in rows}
        for key in chain:
            levels = defaultdict(list)
            for r in fit:
                levels[r[key]].append(left[id(r)])
            effect = {v: sum(x) / (len(x) + lam) for v, x in levels.items()}
            for r in rows:
                left[id(r)] -= effect.get(r[key], 0.0)
        errors.append(math.sqrt(statistics.fmean(left[id(r)] ** 2 for r in own)))
    return errors


def test_hits_equal_written_out_lists(spark):
    draw = random.Random(5)
    items = [f"g{i:02}" for i in range(30)]
    scores = {i: float(draw.randrange(6)) for i in items}
    owned = {(u, i) for u in range(20) for i in draw.sample(items, draw.choice([1, 5, 28]))}
    wanted = {(u, i) for u in range(20) for i in draw.sample([*items, "unknown"], 3)} - owned
    lists = {u: [i for i in sorted(items, key=lambda i: (-scores[i], i)) if (u, i) not in owned][:4]
             for u in {u for u, _ in wanted}}
    hits, listed = sum(i in lists[u] for u, i in wanted), sum(map(len, lists.values()))
    frame = "userid long, name string"
    got = recommend.list_hits(spark.createDataFrame(sorted(owned), frame), spark.createDataFrame(sorted(wanted), frame),
                              spark.createDataFrame(list(scores.items()), "name string, score double"), k=4).first()
    assert tuple(got) == (len(lists), len(wanted), listed, hits, hits / listed, hits / len(wanted))


def test_list_hits_deal_rows_by_user_once(spark):
    pairs = "userid long, name string"
    owned = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "b")], pairs)
    wanted = spark.createDataFrame([(1, "c"), (2, "c"), (2, "unknown")], pairs)
    scores = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 1.0)], "name string, score double")
    hits = recommend.list_hits(owned, wanted, scores, k=1, materialize=lambda df, _label: df.localCheckpoint())
    assert [tuple(r)[:4] for r in hits.collect()] == [(2, 3, 2, 1)]
    plan = hits._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning(userid") == 1
