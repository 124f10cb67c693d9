"""Jobs without SQL, checked on the real tables against plain versions and laws."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from compare import data_root
from engagekit.plans import queries as q
from engagekit.plans.pipeline import pipeline


def _root(dataset="sf0.01"):
    root = f"{data_root()}/{dataset}"
    if not os.path.exists(f"{root}/play_log.parquet"):
        pytest.skip(f"no tables in {root}")
    return root


def test_recommendations_equal_brute_force(spark):
    root = _root()
    p = pipeline(spark, root)
    model = p.full_model()
    items = model.effects[0].select("name", "effect").toPandas()
    users = model.effects[1].select("userid", "effect").toPandas()
    owned = p.combined().select("userid", "name").distinct().toPandas()
    cand = users.merge(items, how="cross", suffixes=("_u", "_i"))
    cand = cand.merge(owned.assign(_own=1), on=["userid", "name"], how="left")
    cand = cand[cand["_own"].isna()].copy()
    cand["predicted"] = model.mu + cand["effect_i"] + cand["effect_u"]
    cand["_name_bytes"] = cand["name"].map(lambda s: s.encode())
    cand = cand.sort_values(["userid", "predicted", "_name_bytes"],
                            ascending=[True, False, True])
    cand["rank"] = cand.groupby("userid").cumcount() + 1
    expected = cand[cand["rank"] <= 10][["userid", "rank", "name", "predicted"]]
    got = q.recommend_unowned_items(spark, root).toPandas()
    key = ["userid", "rank"]
    merged = expected.merge(got, on=key, how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["name_e"] == merged["name_g"]).all()
    assert (merged["predicted_e"] - merged["predicted_g"]).abs().max() < 1e-9


def test_approximate_jobs_within_bounds(spark):
    root = _root()
    exact = q.dataset_profile(spark, root).collect()[0]
    est = q.approx_distinct_counts(spark, root).collect()[0]
    for col in ("users", "items"):
        if exact[col] < 1000:
            assert est[col] == exact[col]
        else:
            assert abs(est[col] - exact[col]) <= 0.02 * exact[col]
    hours = sorted(r["hours_played"] for r in
                   pipeline(spark, root).combined().select("hours_played").collect())
    n = len(hours)
    qs = q.approx_target_quantiles(spark, root).collect()[0]
    for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        v = qs[col]
        assert v in set(hours)
        lo = sum(1 for h in hours if h < v)
        hi = sum(1 for h in hours if h <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
