"""Every job with reference SQL equals DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import data_root, diff, duck_rows
from engagekit.plans import queries as q
from engagekit.plans import sql

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(sql.BY_QUERY))
def test_job_matches_sql(spark, dataset, name):
    root = f"{data_root()}/{dataset}"
    if not os.path.exists(f"{root}/play_log.parquet"):
        pytest.skip(f"no tables in {root}")
    df = getattr(q, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(root, sql.BY_QUERY[name])
    assert df.columns == cols
    problem = diff(got, expected, rel=1e-7)
    assert problem is None, problem
