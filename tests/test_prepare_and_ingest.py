"""Cleaning, joining, deduplication and CSV ingest on small hand-made rows."""

from __future__ import annotations

import datetime

from engagekit.operators import changes, dedupe, explore, prepare, profile
from engagekit.sources import deliveries
from engagekit.sources.tables import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA, PLAY_LOG_SCHEMA

T0 = datetime.datetime(2026, 1, 1, 0, 0)
T1 = datetime.datetime(2026, 1, 5, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame(rows, PLAY_LOG_SCHEMA)


def _catalogue_row(appid, name, genres="a;b", pos=7, neg=93, date=datetime.date(2001, 5, 2),
                   price=1.5):
    return (appid, name, date, 1, "dev", "pub", "windows", 0, "cat", genres, "tag", 0,
            pos, neg, 0, 0, "0-20000", price)


def test_clean_interactions_values(spark):
    rows = [
        (1, 1, "g", "purchase", 1.0, 0, "f", T0),
        (2, 2, "g", "purchase", 1.0, 0, "f", T0),
        (2, 3, "g", "play", 1.0, 0, "f", T0),
        (2, 4, "g", "play", 2.5, 0, "f", T0),
        (3, 5, "g", "refund", 1.0, 0, "f", T0),
        (4, 6, "g", "Play", 3.0, 0, "f", T0),
        (4, 7, "g", "play ", 3.0, 0, "f", T0),
        (5, 8, None, "play", 3.0, 0, "f", T0),
        (6, 9, "g", "play", None, 0, "f", T0),
    ]
    got = {(r["userid"], r["name"]): r["hours_played"]
           for r in prepare.clean_interactions(_log(spark, rows)).collect()}
    assert got == {(1, "g"): 0.0, (2, "g"): 3.5}


def test_hour_sums_do_not_depend_on_partitioning(spark):
    rows = [(1, i, "g", "play", 0.1, 0, "f", T0) for i in range(1000)]
    df = _log(spark, rows)
    a = prepare.clean_interactions(df.repartition(1)).collect()[0]["hours_played"]
    b = prepare.clean_interactions(df.repartition(13)).collect()[0]["hours_played"]
    assert a == b == 100.0


def test_dedupe_keeps_earliest_load_and_ignores_copies(spark):
    rows = [(1, 10, "g", "play", 2.0, 0, "f1", T1),
            (1, 10, "g", "play", 2.0, 0, "f1", T0),
            (1, 10, "g", "play", 2.0, 0, "f1", T0),
            (2, 11, None, "refund", None, 0, "f1", T0)]
    out = dedupe.dedupe_play_log(_log(spark, rows)).orderBy("event_id").collect()
    assert [(r["event_id"], r["loaded_at"]) for r in out] == [(10, T0), (11, T0)]
    more = dedupe.dedupe_play_log(_log(spark, rows + [rows[0]])).orderBy("event_id").collect()
    assert [tuple(r) for r in more] == [tuple(r) for r in out]


def test_delivery_audit_counts(spark):
    rows = [(1, 10, "g", "play", 2.0, 0, "f1", T0),
            (1, 10, "g", "play", 2.0, 0, "f1", T0),
            (1, 11, "g", "play", 2.0, 0, "f1", T0),
            (1, 10, "g", "play", 2.0, 0, "f1", T1),
            (1, 11, "g", "play", 2.0, 0, "f1", T1)]
    r = dedupe.delivery_audit(_log(spark, rows)).collect()[0]
    assert (r["rows"], r["events"], r["loads"], r["repeated_rows"]) == (5, 2, 2, 1)
    assert (r["first_loaded_at"], r["last_loaded_at"]) == (T0, T1)


def test_rating_percent_and_year(spark):
    cat = spark.createDataFrame([_catalogue_row(1, "a", pos=7, neg=93),
                                 _catalogue_row(2, "b", pos=1, neg=2),
                                 _catalogue_row(3, "c", pos=0, neg=5),
                                 _catalogue_row(4, "d", pos=0, neg=0, date=None)],
                                CATALOGUE_SCHEMA)
    out = {r["appid"]: (r["user_ratings"], r["year"])
           for r in prepare.clean_catalogue(cat).collect()}
    assert out == {1: (7, 2001), 2: (34, 2001), 3: (0, 2001), 4: (None, None)}


def test_combine_fans_out_and_drops_unknown(spark):
    cat = prepare.clean_catalogue(spark.createDataFrame(
        [_catalogue_row(1, "dup"), _catalogue_row(2, "dup"), _catalogue_row(3, "Solo")],
        CATALOGUE_SCHEMA))
    inter = spark.createDataFrame([(1, "dup", 2.0), (1, "solo", 1.0), (2, "missing", 3.0)],
                                  "userid long, name string, hours_played double")
    out = prepare.combine(inter, cat).collect()
    assert sorted((r["userid"], r["appid"]) for r in out) == [(1, 1), (1, 2)]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "x long")
    r = profile.distinct_counts(df, "t", ["x"]).collect()[0]
    assert r["distinct_values"] == 2


def test_genre_tokens_and_vocabulary(spark):
    cat = spark.createDataFrame([_catalogue_row(1, "a", genres="a;b"),
                                 _catalogue_row(2, "b", genres="b;a"),
                                 _catalogue_row(3, "c", genres="x;"),
                                 _catalogue_row(4, "d", genres=None)], CATALOGUE_SCHEMA)
    tokens = {(r["appid"], r["position"], r["token"]) for r in profile.split_tokens(cat).collect()}
    assert (3, 2, "") in tokens and (4, 1, None) in tokens
    vocab = {r["token"]: r["catalogue_rows"] for r in profile.token_vocabulary(cat).collect()}
    assert vocab == {"a": 2, "b": 2, "x": 1, "": 1, None: 1}


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 5), (3, 5), (4, 1)], "userid long, rows long")
    out = explore.top_n_with_ties(df, "rows", 2).collect()
    assert sorted(r["rows"] for r in out) == [5, 5, 9]


def test_tail_share(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (2.0,), (6.0,)], "hours_played double")
    assert explore.tail_share(df, 2.0).collect()[0]["pct"] == 50.0


def test_histogram_single_bin(spark):
    df = spark.createDataFrame([(1, 1), (2, 1)], "userid long, appid long")
    out = explore.activity_histogram(df).collect()
    assert [(r["bin"], r["users"]) for r in out] == [(0, 2)]


# CSV lines: made-up export and delivery lines, some deliberately broken.
HEADER = ",".join(CATALOGUE_COLUMNS)


def _export_line(appid, name, date="2001-02-03", price="1.5", extra=""):
    return (f'{appid},{name},{date},1,dev,pub,windows,0,cat,"a;b",tag,0,7,93,0,0,'
            f'0-20000,{price}{extra}')


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_export_lines_validate_and_upsert(spark):
    lines = _lines(spark, [
        ("e1", 1, HEADER),
        ("e1", 2, _export_line(5, '"A ""B"", C"')),
        ("e1", 3, ""),
        ("e1", 4, _export_line(6, "bad", date="13/03/2019")),
        ("e1", 5, _export_line(7, "free", price="Free")),
        ("e1", 6, _export_line(8, "extra", extra=",x")),
        ("e1", 7, '9,"unterminated'),
        ("e2", 2, _export_line(5, "renamed", date="", price="")),
        ("e2", 3, _export_line(10, "feb", date="2021-02-30")),
    ])
    parsed = {r["appid"]: r for r in deliveries.parse_catalogue_exports(lines).collect()}
    assert set(parsed) == {5}
    rejects = {(r["file_name"], r["line_no"]) for r in
               deliveries.catalogue_export_rejects(lines).collect()}
    assert rejects == {("e1", 4), ("e1", 5), ("e1", 6), ("e1", 7), ("e2", 3)}
    base = spark.createDataFrame([_catalogue_row(1, "old"), _catalogue_row(5, "five")],
                                 CATALOGUE_SCHEMA)
    merged = deliveries.ingest_catalogue_exports(base, lines)
    rows = {r["appid"]: r for r in merged.collect()}
    assert set(rows) == {1, 5}
    assert rows[5]["name"] == "renamed" and rows[5]["release_date"] is None
    assert rows[5]["price"] is None
    again = deliveries.ingest_catalogue_exports(merged, lines)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_first_export_line_unquotes_fields(spark):
    lines = _lines(spark, [("e1", 2, _export_line(5, '"A ""B"", C"'))])
    r = deliveries.parse_catalogue_exports(lines).collect()[0]
    assert r["name"] == 'A "B", C' and r["genres"] == "a;b"


def test_catalogue_changes_lists_columns(spark):
    before = spark.createDataFrame([_catalogue_row(1, "a"), _catalogue_row(2, "b")],
                                   CATALOGUE_SCHEMA)
    after = spark.createDataFrame([_catalogue_row(1, "a"), _catalogue_row(2, "b", price=None),
                                   _catalogue_row(3, "c")], CATALOGUE_SCHEMA)
    out = {r["appid"]: (r["change"], r["changed_columns"])
           for r in deliveries.catalogue_changes(before, after).collect()}
    assert out == {2: ("update", ["price"]), 3: ("insert", [])}


def test_refresh_combined_equals_full_rebuild(spark):
    before = spark.createDataFrame([_catalogue_row(1, "a"), _catalogue_row(2, "b")],
                                   CATALOGUE_SCHEMA)
    after = spark.createDataFrame([_catalogue_row(1, "a"), _catalogue_row(2, "b2"),
                                   _catalogue_row(3, "b")], CATALOGUE_SCHEMA)
    inter = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "b2", 3.0)],
                                  "userid long, name string, hours_played double")
    current = prepare.combine(inter, prepare.clean_catalogue(before))
    refreshed = changes.refresh_combined(current, before, after, inter)
    full = prepare.combine(inter, prepare.clean_catalogue(after))
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))


def test_log_lines_parse_and_reject(spark):
    lines = _lines(spark, [
        ("d1", 1, '1,"A ""B"", C",play,2.5,0'),
        ("d1", 1, '1,"A ""B"", C",play,2.5,0'),
        ("d1", 2, "2,g,play,n/a,0"),
        ("d1", 3, "user3,g,play,1.0,0"),
        ("d1", 4, '4,"g, two",play'),
        ("d1", 5, "5,g,refund,1.0,0"),
    ])
    parsed = deliveries.parse_log_deliveries(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["name"], r["purchase_play"]) for r in parsed] == [
        (1, 'A "B", C', "play"), (5, "g", "refund")]
    rejects = deliveries.log_delivery_rejects(lines).select("line_no").collect()
    assert sorted(r["line_no"] for r in rejects) == [2, 3, 4]
    loaded = spark.createDataFrame([("d1",)], "file_name string")
    assert deliveries.parse_log_deliveries(lines, loaded).count() == 0


def test_no_python_udfs_in_plans(spark):
    lines = _lines(spark, [("d1", 1, "1,g,play,2.5,0")])
    plan = deliveries.parse_log_deliveries(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
