"""Ingest jobs against a plain Python reading of the same delivered lines."""

from __future__ import annotations

import datetime
import os
import re

import pyarrow.parquet as pq
import pytest

from compare import data_root
from engagekit.plans import queries as q
from engagekit.sources.tables import CATALOGUE_COLUMNS

DATASETS = ["sf0.01", "odd"]
INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
INT_FIELDS = {"appid": 63, "english": 31, "required_age": 31, "achievements": 31,
              "positive_ratings": 63, "negative_ratings": 63, "average_playtime": 31,
              "median_playtime": 31}


def parse_line(line: str) -> list[str] | None:
    """RFC 4180 fields of one line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


def _int_ok(text: str, bits: int) -> bool:
    return bool(INTEGER.match(text)) and -(2 ** bits) <= int(text) < 2 ** bits


def _date(text: str):
    if not ISO.match(text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _root(dataset):
    root = f"{data_root()}/{dataset}"
    if not os.path.exists(f"{root}/log_lines.parquet"):
        pytest.skip(f"no tables in {root}")
    return root


def expected_log(root):
    good, bad = {}, set()
    for r in _rows(root, "log_lines"):
        key = (r["file_name"], r["line_no"])
        f = parse_line(r["line"])
        ok = (f is not None and len(f) == 5 and _int_ok(f[0], 63) and _int_ok(f[4], 31)
              and bool(DECIMAL.match(f[3])))
        if ok:
            good[key] = (int(f[0]), f[1], f[2], float(f[3]), int(f[4]))
        else:
            bad.add(key)
    return good, bad


@pytest.mark.parametrize("dataset", DATASETS)
def test_log_ingest_matches_plain_reading(spark, dataset):
    root = _root(dataset)
    good, bad = expected_log(root)
    got = {(r["file_name"], r["line_no"]): (r["userid"], r["name"], r["purchase_play"],
                                            r["hours"], r["dummy"])
           for r in q.ingest_log_deliveries(spark, root).collect()}
    assert got == good
    rejects = q.log_delivery_rejects(spark, root).collect()
    assert {(r["file_name"], r["line_no"]) for r in rejects} == bad
    assert len(rejects) == len(bad)


def expected_catalogue(root):
    base = {r["appid"]: r for r in _rows(root, "game_catalogue")}
    latest, bad = {}, set()
    for r in _rows(root, "catalogue_lines"):
        if r["line_no"] == 1 or r["line"] == "":
            continue
        f = parse_line(r["line"])
        ok = f is not None and len(f) == len(CATALOGUE_COLUMNS)
        if ok:
            v = dict(zip(CATALOGUE_COLUMNS, f))
            ok = (all(_int_ok(v[c], b) for c, b in INT_FIELDS.items())
                  and (v["release_date"] == "" or _date(v["release_date"]) is not None)
                  and (v["price"] == "" or bool(DECIMAL.match(v["price"]))))
        if not ok:
            bad.add((r["file_name"], r["line_no"]))
            continue
        row = {}
        for c in CATALOGUE_COLUMNS:
            text = v[c]
            if text == "":
                row[c] = None
            elif c == "release_date":
                row[c] = _date(text)
            elif c in INT_FIELDS:
                row[c] = int(text)
            elif c == "price":
                row[c] = float(text)
            else:
                row[c] = text
        order = (r["file_name"].encode(), r["line_no"])
        if row["appid"] not in latest or latest[row["appid"]][0] < order:
            latest[row["appid"]] = (order, row)
    merged = dict(base)
    for appid, (_, row) in latest.items():
        merged[appid] = row
    return base, merged, bad


@pytest.mark.parametrize("dataset", DATASETS)
def test_catalogue_ingest_matches_plain_reading(spark, dataset):
    root = _root(dataset)
    base, merged, bad = expected_catalogue(root)
    got = {r["appid"]: r.asDict() for r in q.ingest_catalogue_exports(spark, root).collect()}
    assert got == merged
    rejects = {(r["file_name"], r["line_no"]) for r in
               q.catalogue_export_rejects(spark, root).collect()}
    assert rejects == bad
    changes = {r["appid"]: (r["change"], r["changed_columns"]) for r in
               q.catalogue_changes(spark, root).collect()}
    expected_changes = {}
    for appid, row in merged.items():
        if appid not in base:
            expected_changes[appid] = ("insert", [])
        else:
            diff = [c for c in CATALOGUE_COLUMNS if c != "appid" and row[c] != base[appid][c]]
            if diff:
                expected_changes[appid] = ("update", diff)
    assert changes == expected_changes


@pytest.mark.parametrize("dataset", DATASETS)
def test_refresh_equals_combine_over_merged_catalogue(spark, dataset):
    root = _root(dataset)
    from engagekit.operators import prepare
    from engagekit.plans.pipeline import pipeline
    from engagekit.sources import deliveries
    p = pipeline(spark, root)
    merged = deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines())
    full = prepare.combine(p.interactions(), prepare.clean_catalogue(merged))
    refreshed = q.refresh_combined(spark, root)
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))
    from engagekit.operators.changes import touched_names
    names = touched_names(p.catalogue(), merged)
    kept_now = refreshed.join(names, "name", "left_anti")
    kept_before = p.combined().join(names, "name", "left_anti")
    assert sorted(map(tuple, kept_now.collect())) == sorted(map(tuple, kept_before.collect()))
