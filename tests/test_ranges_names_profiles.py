"""Error ranges, near names and the growing profile against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile

import numpy as np
import pytest

from compare import data_root
from engagekit.operators import error_ranges
from engagekit.plans import jobs
from engagekit.plans import queries as q
from engagekit.plans.pipeline import pipeline


def test_error_ranges_equal_written_out_resamples(spark):
    rows = [(u, a, [float(u - a), a / 2]) for u in range(12) for a in range(7)]
    resampled = error_ranges.resampled_errors(spark.createDataFrame(rows, "userid long, appid long, errors array<double>"),
                                              ["a", "b"], resamples=20)
    got = {r["method"]: r for r in error_ranges.error_ranges(resampled, "b").collect()}
    errors = []
    for r in range(1, 21):
        u = [int(hashlib.md5(f"1|{r}|{user}|{app}".encode()).hexdigest()[:8], 16) / 16 ** 8 for user, app, _ in rows]
        weight = np.array([sum(x >= c for c in error_ranges.POISSON) for x in u])
        errors.append(np.sqrt(weight @ np.array([e for *_, e in rows]) ** 2 / weight.sum()))
    errors = np.array(errors)
    for k, method in enumerate("ab"):
        behind = errors[:, k] - errors[:, 1]
        assert list(got[method])[1:] == pytest.approx([*np.quantile(errors[:, k], [.025, .975]), *np.quantile(behind, [.025, .975])])


def test_resampling_hashes_each_row_once(spark):
    errors = spark.createDataFrame([(1, 2, [0.5])], "userid long, appid long, errors array<double>")
    plan = error_ranges.resampled_errors(errors, ["a"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("md5(") == 1


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_near_names(lost, known):
    def key(name):
        return "".join(c for c in name.upper() if c.isalpha() or c.isdecimal())

    return sorted((a, b, edits(key(a), key(b))) for a in lost for b in known if key(a) and key(b)
                  and re.sub(r"\D", "", key(a)) == re.sub(r"\D", "", key(b))
                  and 5 * edits(key(a), key(b)) <= max(len(key(a)), len(key(b))))


def test_profile_grows_by_load_and_stays_within_its_bounds(spark):
    root, out = f"{data_root()}/sf0.001", tempfile.mkdtemp(prefix="run-")
    log = pipeline(spark, root).play_log()
    whole = sorted(map(tuple, q.growing_log_profile(spark, root).collect()))
    for half in (0, 1, 1):                                       # the second load arrives twice
        jobs.extend_log_profile(log.where(f"pmod(xxhash64(file_name), 2) = {half}"), f"part{half}", out)
    assert [r[:2] for r in sorted(map(tuple, jobs.read_log_profile(spark, out).collect()))] == [r[:2] for r in whole]
    rows = log.toPandas()
    for day, n, users, names, *quartiles in whole[::25] + whole[-1:]:
        covered = rows[rows["loaded_at"].dt.date <= day]
        assert n == len(covered)
        assert math.isclose(users, covered["userid"].nunique(), rel_tol=0.02)
        assert math.isclose(names, covered["name"].nunique(), rel_tol=0.02)
        hours = np.sort(covered[covered["purchase_play"].str.endswith("play")]["hours"].dropna().to_numpy())
        for p, value in zip((.25, .5, .75), quartiles):
            low, high = np.searchsorted(hours, value), np.searchsorted(hours, value, "right")
            assert high > low and low - 0.01 * len(hours) - 1 <= p * len(hours) <= high + 0.01 * len(hours) + 1


def test_ranges_of_the_leaderboard(spark):
    rows = q.leaderboard_error_ranges(spark, f"{data_root()}/sf0.001").orderBy("ordinal").collect()
    assert [r["ordinal"] for r in rows] == list(range(1, 10))
    known = [r for r in rows if r["rmse"] is not None]
    assert all(r["low"] <= r["high"] for r in known) and [r["behind_low"] for r in known if r["rmse"] == min(k["rmse"] for k in known)][0] == 0
