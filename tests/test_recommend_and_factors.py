"""Recommendations against a brute-force version; factors against the mean."""

from __future__ import annotations

from engagekit.operators import profile, recommend, tuning


def _combined(spark, rows):
    return spark.createDataFrame(
        [(u, i, f"g{n}", h) for i, (u, n, h) in enumerate(rows)],
        "userid long, appid long, name string, hours_played double")


def _rows():
    rows = []
    for u in range(1, 30):
        for n in range(0, 25):
            if (u * 7 + n * 3) % 5 < 2 or (u == 1 and n < 22):
                rows.append((u, n, float((u * n) % 13)))
    rows.append((1, 3, 4.0))  # a second row for a pair
    return rows


def test_recommendations_match_brute_force(spark):
    combined = _combined(spark, _rows())
    model = tuning.fit_regularised(combined, 3.0)
    got = recommend.recommend_unowned(combined, model, k=10).collect()
    items = {r["name"]: r["effect"] for r in model.effects[0].collect()}
    users = {r["userid"]: r["effect"] for r in model.effects[1].collect()}
    owned = {}
    for u, n, _ in _rows():
        owned.setdefault(u, set()).add(f"g{n}")
    expected = set()
    for u, have in owned.items():
        cands = sorted((-(model.mu + items[n] + users[u]), n) for n in items if n not in have)
        for rank, (neg, n) in enumerate(cands[:10], start=1):
            expected.add((u, rank, n))
    assert {(r["userid"], r["rank"], r["name"]) for r in got} == expected
    # User 1 owns most names, so fewer than ten candidates remain.
    assert sum(1 for r in got if r["userid"] == 1) == 25 - len(owned[1]) < 10


def test_recommendations_break_rounding_ties_by_name(spark):
    # Doubles near 2**53 are 2 apart, so effects 0.1 to 0.9 added to that
    # user effect all round to one prediction and the name must decide.
    mu, huge = 1.5, float(2 ** 53)
    letters = {chr(ord("a") + j): (j + 1) / 10 for j in range(9)}
    item_effects = {"big": 4.0, **letters}
    user_effects = {1: huge, 2: 0.0, 3: huge}
    owned = {1: {"h"}, 2: {"big"}, 3: {"a", "b"}, 4: {"i"}}
    items = spark.createDataFrame(list(item_effects.items()), "name string, effect double")
    users = spark.createDataFrame(list(user_effects.items()), "userid long, effect double")
    pairs = spark.createDataFrame([(u, n) for u, names in owned.items() for n in names],
                                  "userid long, name string")
    got = recommend.top_unowned(pairs, items, users, mu, k=3).collect()
    expected = set()
    for u, have in owned.items():
        bu = user_effects.get(u, 0.0)
        cands = sorted((-((mu + bi) + bu), n) for n, bi in item_effects.items() if n not in have)
        for rank, (neg, n) in enumerate(cands[:3], start=1):
            expected.add((u, rank, n, -neg))
    assert {(r["userid"], r["rank"], r["name"], r["predicted"]) for r in got} == expected
    assert {(r["userid"], r["rank"], r["name"]) for r in got if r["userid"] == 1} == {
        (1, 1, "big"), (1, 2, "a"), (1, 3, "b")}


def test_recommendations_match_brute_force_with_many_near_ties(spark):
    import random
    rnd = random.Random(7)
    mu, k = 0.25, 4
    # Effects repeat exactly or differ by amounts that vanish when added to
    # a user effect near 2**52 or 2**53, so exact and rounding ties mix.
    base = [3.0, 1.0, 0.5, 0.0, -0.5]
    item_effects = {f"i{n:02d}": rnd.choice(base) + rnd.choice([0.0, 0.0, 0.3, 0.6, 1e-9])
                    for n in range(40)}
    names = list(item_effects)
    user_effects = {u: rnd.choice([0.0, -2.0, float(2 ** 52), float(2 ** 53)])
                    for u in range(1, 16)}
    owned = {u: set(rnd.sample(names, rnd.choice([0, 2, 10, 30, 37])) or {names[0]})
             for u in range(1, 17)}
    items = spark.createDataFrame(list(item_effects.items()), "name string, effect double")
    users = spark.createDataFrame(list(user_effects.items()), "userid long, effect double")
    pairs = spark.createDataFrame([(u, n) for u, have in owned.items() for n in have],
                                  "userid long, name string")
    got = recommend.top_unowned(pairs, items, users, mu, k=k).collect()
    expected = set()
    for u, have in owned.items():
        bu = user_effects.get(u, 0.0)
        cands = sorted((-((mu + bi) + bu), n) for n, bi in item_effects.items() if n not in have)
        for rank, (neg, n) in enumerate(cands[:k], start=1):
            expected.add((u, rank, n, -neg))
    assert {(r["userid"], r["rank"], r["name"], r["predicted"]) for r in got} == expected


def test_approximations_stay_within_their_bounds(spark):
    n = 20000
    df = spark.createDataFrame([(i, f"g{i % 1500}", float(i % 997)) for i in range(n)],
                               "userid long, name string, hours_played double")
    est = profile.approx_distinct_counts(df).collect()[0]
    assert est["items"] == 1500 or abs(est["items"] - 1500) <= 0.02 * 1500
    assert abs(est["users"] - n) <= 0.02 * n
    small = profile.approx_distinct_counts(df.where("userid < 900")).collect()[0]
    assert small["users"] == 900
    qs = profile.approx_quantiles(df).collect()[0]
    values = sorted(float(i % 997) for i in range(n))
    for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        lo = sum(1 for v in values if v < qs[name])
        hi = sum(1 for v in values if v <= qs[name])
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
