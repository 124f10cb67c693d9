"""Hour totals, log loads that fail or repeat, and log loads that arrive late."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from engagekit.operators.dedupe import dedupe_actions, dedupe_play_log
from engagekit.operators.prepare import clean_interactions
from engagekit.plans import jobs
from engagekit.sources import deliveries, tables
from engagekit.streaming import play_log

LOG = "userid long, name string, purchase_play string, hours double"


def _total(spark, *hours):
    rows = spark.createDataFrame([(1, "g", "play", h) for h in hours], LOG)
    return [r["hours_played"] for r in clean_interactions(rows.repartition(3)).collect()]


def test_hours_add_up_without_loss_or_overflow(spark):
    assert _total(spark, 1e-7, 2e-7) == pytest.approx([3e-7], rel=1e-12)
    assert _total(spark, 1 / 3) == pytest.approx([1 / 3], rel=1e-15)
    assert _total(spark, 6e12, 6e12) == [1.2e13]
    assert _total(spark, 0.1, 0.2, math.nan) == [0.3]
    assert _total(spark, math.nan) == []


def _lines(spark, *rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_a_file_of_rejected_lines_is_loaded_once(spark):
    out = tempfile.mkdtemp(prefix="run-")
    lines = _lines(spark, ("bad.csv", 1, "x,y,z"), ("good.csv", 1, "7,,play,1.5,0"))
    assert [jobs.append_log_deliveries(spark, lines, f"{out}/log", f"{out}/bad") for _ in range(3)] == [2, 0, 0]
    assert jobs.read_loads(spark, f"{out}/bad", f"{out}/log").count() == 1
    assert [r["name"] for r in jobs.read_loads(spark, f"{out}/log", f"{out}/log").collect()] == [""]


def test_a_load_that_failed_between_its_writes_is_repeated(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-")
    lines = _lines(spark, ("a.csv", 1, "7,g,play,1.5,0"), ("a.csv", 2, "x"))

    def fail(_lines):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "log_delivery_rejects", fail)
        with pytest.raises(OSError):
            jobs.append_log_deliveries(spark, lines, f"{out}/log", f"{out}/bad")
    assert jobs.append_log_deliveries(spark, lines, f"{out}/log", f"{out}/bad") == 1
    assert jobs.read_loads(spark, f"{out}/log", f"{out}/log").count() == 1
    assert jobs.read_loads(spark, f"{out}/bad", f"{out}/log").count() == 1


def test_streamed_loads_may_arrive_in_any_order(spark):
    out = tempfile.mkdtemp(prefix="run-")
    start = dt.datetime(2026, 1, 1)

    def load(name, day, *events):
        rows = [(1, e, f"game {e}", "play", 1.0, 0, name, start + dt.timedelta(day)) for e in events]
        spark.createDataFrame(rows, tables.PLAY_LOG_SCHEMA).coalesce(1).write.parquet(f"{out}/landing/{name}-{day}")
        stream = play_log.read_log_stream(spark, f"{out}/landing/*", tables.PLAY_LOG_SCHEMA)
        query = play_log.start_dedupe(stream, f"{out}/batches", f"{out}/checkpoint")
        query.processAllAvailable()
        query.stop()

    load("b", 45, 2, 3)
    load("b", 5, 2)                  # 40 days older than the newest load
    load("a", 0, 1, 1)
    load("a", 72, 1)                 # delivered again 72 days later
    log = {r["event_id"]: (r["loaded_at"] - start).days for r in play_log.read_log(spark, f"{out}/batches").collect()}
    assert log == {1: 0, 2: 5, 3: 45}
    totals = play_log.read_totals(spark, f"{out}/batches").collect()
    assert sorted((r["name"], r["hours_played"]) for r in totals) == [("game 1", 1.0), ("game 2", 1.0), ("game 3", 1.0)]


def test_each_event_is_stored_once_and_totals_follow_changes(spark):
    out = tempfile.mkdtemp(prefix="run-")
    start = dt.datetime(2026, 1, 1)

    def apply(number, *rows):
        """Rows are (event, day of load, user, name, action, hours), made up for the test."""
        play_log.apply_batch(spark.createDataFrame(
            [(user, event, name, action, hours, 0, f"f{day}", start + dt.timedelta(day)) for event, day, user, name, action, hours
             in rows], tables.PLAY_LOG_SCHEMA), number, out, buckets=4)
        log = play_log.read_log(spark, out)
        assert log.count() == log.select("event_id").distinct().count()
        totals = sorted(map(tuple, play_log.read_totals(spark, out).collect()))
        assert totals == sorted(map(tuple, clean_interactions(log).select("userid", "name", "hours_played").collect()))
        return totals

    late = (1, 9, 1, "a", "play", 2.5), (30_000, 9, 1, "b", "purchase", 1.0), (2, 9, 2, None, "play", 4.0)
    assert apply(0, *late) == [(1, "a", 2.5), (1, "b", 0.0)]
    assert apply(1, *late, late[0]) == [(1, "a", 2.5), (1, "b", 0.0)]
    assert not os.path.exists(f"{out}/events/batch=1")                         # nothing changed, nothing written
    earlier = (1, 3, 1, "c", "play", 0.1), (3, 3, 1, "b", "play", 0.2), (4, 3, 5, "b", "play", math.nan)
    for _ in range(2):                                                         # a stopped job repeats its last batch
        assert apply(2, *earlier) == [(1, "b", 0.2), (1, "c", 0.1)]
    assert spark.read.parquet(f"{out}/totals/batch=2").count() == 3            # the pairs of changed events alone
    assert sorted(b for b in os.listdir(f"{out}/events/batch=2") if b.startswith("bucket")) != []


def test_a_batch_writes_only_the_events_that_it_adds(spark):
    out = tempfile.mkdtemp(prefix="run-")
    start = dt.datetime(2026, 1, 1)
    for number, events in enumerate(({1: 9, 2: 9, 3: 9}, {2: 5, 3: 12, 4: 12}, {2: 1})):          # day of load by event
        rows = [(1, e, "g", "play", 1.0, 0, f"f{day}", start + dt.timedelta(day)) for e, day in events.items()]
        play_log.apply_batch(spark.createDataFrame(rows, tables.PLAY_LOG_SCHEMA), number, out, buckets=1)
    stored = spark.read.parquet(f"{out}/events").select("batch", "event_id").collect()
    assert sorted(map(tuple, stored)) == [(0, 1), (0, 2), (0, 3), (1, 2), (1, 4), (2, 2)]
    log = {r["event_id"]: (r["loaded_at"] - start).days for r in play_log.read_log(spark, out).collect()}
    assert log == {1: 9, 2: 1, 3: 9, 4: 12} and play_log.read_log(spark, out).count() == 4
    assert [tuple(r) for r in play_log.read_totals(spark, out).collect()] == [(1, "g", 4.0)]


def test_events_count_once_when_later_loads_name_another_game(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(1, 1, "a", "play", 2.0, 5), (1, 1, "b", "play", 2.0, 3), (1, 1, "b", "play", 2.0, 3),      # earliest load: b
            (2, 2, "a", "purchase", 1.0, 1), (3, 2, "a", "play", 4.0, 9), (3, 2, "a", "play", 1.5, 2),
            (4, 7, None, "play", 1.0, 1), (4, 7, "a", "play", 1.0, 2), (5, 7, "c", "other", 1.0, 1)]
    columns = "event_id long, userid long, name string, purchase_play string, hours double, day int"
    stored = []

    def keep(df, label):
        stored.append(label)
        return df.localCheckpoint()

    for chosen, total in ((rows, [(1, "b", 2.0), (2, "a", 1.5)]), (rows[3:6], [(2, "a", 1.5)])):
        log = spark.createDataFrame(chosen, columns).withColumn("loaded_at", F.lit(start) + F.make_dt_interval("day"))
        sums = clean_interactions(dedupe_actions(log, keep))
        assert sorted(map(tuple, sums.collect())) == total
        assert sorted(map(tuple, clean_interactions(dedupe_play_log(
            log, ["userid", "name", "purchase_play", "hours"])).collect())) == total
    # Without such events, sums need the one shuffle by user and game.
    assert sums._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1
