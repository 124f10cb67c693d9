"""CSV round trips and the table-writing jobs, rerun on the smallest tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from compare import data_root
from engagekit.plans import jobs
from engagekit.plans import queries as q
from engagekit.sources import csv_files
from engagekit.sources.tables import CATALOGUE_SCHEMA, read_log_lines


def _scratch():
    return tempfile.mkdtemp(prefix="run-jobs-")


def _root():
    root = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{root}/play_log.parquet"):
        pytest.skip(f"no tables in {root}")
    return root


def test_catalogue_csv_round_trip_keeps_quoted_names(spark):
    rows = [
        (1, 'A "B", C', datetime.date(2001, 2, 3), 1, "dev", "pub", "windows", 0, "c",
         "a;b", "t", 1, 7, 93, 0, 0, "0-20000", 1.5),
        (2, "plain", None, 0, None, "pub ", "windows;mac", 18, "c", None, "t", 0, 0, 0, 5, 3,
         "20000-50000", None),
    ]
    df = spark.createDataFrame(rows, CATALOGUE_SCHEMA)
    path = f"{_scratch()}/catalogue"
    csv_files.write_csv(df, path, header=True)
    back = csv_files.read_catalogue_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_interactions_csv_round_trip(spark):
    rows = [(1, 'x, "y"', "play", 2.5, 0), (2, "z", "purchase", 1.0, 0)]
    df = spark.createDataFrame(rows, csv_files.INTERACTIONS_SCHEMA)
    path = f"{_scratch()}/log"
    csv_files.write_csv(df, path, header=False)
    assert sorted(map(tuple, csv_files.read_interactions_csv(spark, path).collect())) == rows


def test_catalogue_ingest_job_is_rerunnable(spark):
    root, out = _root(), _scratch()
    jobs.ingest_catalogue(spark, root, out)
    first = sorted(map(tuple, spark.read.parquet(f"{out}/game_catalogue_merged").collect()))
    jobs.ingest_catalogue(spark, root, out)
    again = sorted(map(tuple, spark.read.parquet(f"{out}/game_catalogue_merged").collect()))
    assert first == again
    expected = sorted(map(tuple, q.ingest_catalogue_exports(spark, root).collect()))
    assert first == expected


def test_log_append_loads_each_file_once(spark):
    root, out = _root(), _scratch()
    lines = read_log_lines(spark, root)
    files = lines.select("file_name").distinct().count()
    assert jobs.append_log_deliveries(spark, lines, f"{out}/log", f"{out}/quarantine") == files
    assert jobs.append_log_deliveries(spark, lines, f"{out}/log", f"{out}/quarantine") == 0
    table = sorted(map(tuple, jobs.read_loads(spark, f"{out}/log", f"{out}/log").collect()))
    assert table == sorted(map(tuple, q.ingest_log_deliveries(spark, root).collect()))
