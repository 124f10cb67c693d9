"""Quantiles, strata and the exact seeded hold-out."""

from __future__ import annotations

import hashlib
import math

import pytest

from engagekit.functions.quantiles import exact_quantiles, value_summary
from engagekit.operators import split


def _df(spark, ys):
    rows = [(i + 1, 100 + i, float(y)) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "userid long, appid long, hours_played double")


def test_quartiles_interpolate_linearly(spark):
    df = _df(spark, [1, 2, 3, 10])
    assert exact_quantiles(df, "hours_played", [0.25, 0.5, 0.75]) == pytest.approx(
        [1.75, 2.5, 4.75])


def test_bucketed_quantiles_equal_exact(spark):
    ys = [((i * 37) % 101) / 10 for i in range(3000)] + [0.0] * 500
    df = _df(spark, ys)
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    n, lowest, bucketed = value_summary(df, "hours_played", probs, ranges=16)
    exact = df.selectExpr(f"percentile(hours_played, array({', '.join(map(str, probs))}))").first()[0]
    assert (n, lowest) == (3500, 0.0)
    assert bucketed == pytest.approx(exact, rel=1e-12)


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(1, None)], "userid long, hours_played double")
    assert exact_quantiles(df, "hours_played", [0.5]) == [None]


def test_strata_and_held_out_counts(spark):
    df = _df(spark, [0, 0, 0, 0, 1, 2, 3, 4, 100])
    out = split.stratified_holdout(df).collect()
    sizes = {}
    held = 0
    for r in out:
        sizes[r["stratum"]] = sizes.get(r["stratum"], 0) + 1
        held += r["held_out"]
    assert sorted(sizes.values()) == [2, 2, 5]
    assert held == 3


def _expected_holdout(rows, salt, fraction=0.1):
    """Plain single-machine version of the hold-out, for comparison."""
    ys = sorted(r[2] for r in rows)
    n = len(ys)

    def q(p):
        pos = (n - 1) * p
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        return ys[lo] + (ys[hi] - ys[lo]) * (pos - lo)
    lo, q1, q2, q3 = ys[0], q(0.25), q(0.5), q(0.75)

    def stratum(y):
        return (int(y > q1 and q1 > lo) + int(y > q2 and q2 > q1) + int(y > q3 and q3 > q2))
    by = {}
    for u, a, y in rows:
        h = hashlib.md5(f"1|{salt}|{u}|{a}".encode()).hexdigest()
        by.setdefault(stratum(y), []).append((h, u, a))
    held = set()
    for items in by.values():
        items.sort()
        take = math.ceil(len(items) * fraction)
        held.update((u, a) for _, u, a in items[:take])
    return held


def test_holdout_matches_plain_version_and_partitioning(spark):
    rows = [(u, a, float((u * 7 + a * 3) % 23) if (u + a) % 3 else 0.0)
            for u in range(1, 60) for a in range(1, 30) if (u * a) % 4]
    df = spark.createDataFrame(rows, "userid long, appid long, hours_played double")
    expected = _expected_holdout(rows, "validation")
    for parts in (1, 7):
        got = {(r["userid"], r["appid"]) for r in
               split.stratified_holdout(df.repartition(parts), prefix_digits=1)
               .where("held_out").collect()}
        assert got == expected


def test_split_labels_cover_rows_and_cold_rows(spark):
    rows = [(u, a, f"item {a % 17}", float((u + a) % 11))
            for u in range(1, 80) for a in range(1, 12) if (u + 2 * a) % 3]
    rows.append((999, 1, "lonely item", 3.0))
    df = spark.createDataFrame(rows, "userid long, appid long, name string, hours_played double")
    labelled = split.train_test_validation_split(df).collect()
    assert len(labelled) == len(rows)
    assert len({(r["userid"], r["appid"]) for r in labelled}) == len(rows)
    train = [r for r in labelled if r["split"] == "train"]
    users = {r["userid"] for r in train}
    names = {r["name"] for r in train}
    for r in labelled:
        if r["split"] == "test":
            assert r["userid"] in users and r["name"] in names
        if r["split"] == "test_cold":
            assert r["userid"] not in users or r["name"] not in names


def test_warm_filter_uses_each_key_separately(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b")], "userid long, name string")
    test = spark.createDataFrame([(1, "b"), (3, "a"), (2, "c")], "userid long, name string")
    kept = {tuple(r) for r in split.warm_start_filter(test, train).collect()}
    assert kept == {(1, "b")}


def test_split_stores_only_the_last_rows_of_strata(spark):
    rows = spark.range(500).selectExpr("id as userid", "id % 20 as appid", "concat('g', id % 20) as name",
                                       "double(id % 13) as hours_played")
    stored = []

    def keep(df, _label):
        stored.append(df.count())
        return df

    labels = split.train_test_validation_split(rows, materialize=keep)
    assert labels.count() == 500
    assert len(stored) == 2 and max(stored) <= 4
