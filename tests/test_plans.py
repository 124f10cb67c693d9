"""Plan properties of every job: no Python UDFs, no unbounded cross joins."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from compare import data_root
from engagekit.plans import queries as q

JOBS = sorted(name for name, fn in vars(q).items()
              if inspect.isfunction(fn) and not name.startswith("_")
              and fn.__module__ == q.__name__ and list(inspect.signature(fn).parameters)[:2]
              == ["spark", "root"])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_unbounded_cross_join(spark, name):
    root = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{root}/play_log.parquet"):
        pytest.skip(f"no tables in {root}")
    df = getattr(q, name)(spark, root)
    df.limit(1).collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # A nested-loop join may only pair rows with a one-row global aggregate.
    for match in re.finditer(r"BroadcastNestedLoopJoin[^\n]*\n((?:.*\n){0,40})", plan):
        build_side = match.group(1)
        assert re.search(r"HashAggregate\(keys=\[\]", build_side) or "LocalTableScan" in build_side


def _partial_before_exchange(plan: str, function: str) -> bool:
    """Whether ``function`` is partially aggregated below the first shuffle.

    The plan string is printed top-down, so the partial step sits below
    (after) the exchange in the text.
    """
    exchange = plan.find("Exchange")
    return exchange >= 0 and plan.find(f"partial_{function}", exchange) > exchange


def test_log_dedupe_reduces_copies_before_the_shuffle(spark):
    from engagekit.operators import dedupe
    from engagekit.sources.tables import PLAY_LOG_SCHEMA
    log = spark.createDataFrame([], PLAY_LOG_SCHEMA)
    plan = _plan(dedupe.dedupe_play_log(log))
    assert _partial_before_exchange(plan, "min_by")


def test_delivery_line_dedupe_and_audit_use_hash_aggregates(spark):
    from engagekit.operators import dedupe
    from engagekit.sources import deliveries
    from engagekit.sources.tables import PLAY_LOG_SCHEMA
    lines = spark.createDataFrame([("f1", 1, "1,a,play,2.0,0")],
                                  "file_name string, line_no long, line string")
    for df in (deliveries.parse_log_deliveries(lines), deliveries.log_delivery_rejects(lines),
               dedupe.delivery_audit(spark.createDataFrame([], PLAY_LOG_SCHEMA))):
        plan = _plan(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_modelling_deals_narrow_log_rows_by_event_before_sorting_them(spark, tmp_path):
    from engagekit.plans.pipeline import StorePipeline
    from engagekit.sources.tables import PLAY_LOG_SCHEMA
    spark.createDataFrame([], PLAY_LOG_SCHEMA).write.parquet(str(tmp_path / "play_log.parquet"))
    plan = _plan(StorePipeline(spark, str(tmp_path)).actions())
    assert "file_name" not in plan and plan.count("Exchange") == 1
    assert max(plan.rfind("Sort ["), plan.rfind("partial_min_by")) < plan.index("Exchange")
