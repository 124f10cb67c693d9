"""Profiles and explorations of small tables, with results worked out by hand."""

from __future__ import annotations

import pytest

from engagekit.operators import explore, profile

COLUMNS = ("userid long, appid long, name string, hours_played double, developer string, publisher string, "
           "genres string, price double, user_ratings double, year int")
A = ("d", "p", "X;Y", 1.0, 50.0, 2010)
B = ("d", None, "X", 2.5, 90.0, 2012)
ROWS = [(1, 10, "A", 0.0, *A), (2, 10, "A", 12.5, *A), (3, 10, "A", 0.0, *A), (1, 20, "B", 40.0, *B), (2, 20, "B", 40.0, *B),
        (2, 30, "C", 5.0, None, "q", None, None, None, None)]


@pytest.fixture(scope="module")
def combined(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_activity_and_totals(combined):
    assert rows(explore.user_activity(combined)) == {(1, 2), (2, 3), (3, 1)}
    assert rows(explore.top_users(combined, 1)) == {(2, 3, 1)}
    assert rows(explore.item_totals(combined)) == {("A", 12.5), ("B", 80.0), ("C", 5.0)}
    assert rows(explore.top_items(combined, 2)) == {("B", 80.0, 1), ("A", 12.5, 2)}


def test_shares_of_values(combined):
    third, sixth = pytest.approx(100 / 3), pytest.approx(100 / 6)
    shares = {r["hours_played"]: (r["rows"], r["pct_of_total"]) for r in explore.value_shares(combined).collect()}
    assert shares == {0.0: (2, third), 40.0: (2, third), 12.5: (1, sixth), 5.0: (1, sixth)}
    assert [tuple(r) for r in explore.tail_distribution(combined).collect()] == [(40.0, 2, third)]
    assert {(r["hours_played"], r["rank"]) for r in explore.top_values(combined, 1).collect()} == {(0.0, 1), (40.0, 1)}


def test_groups_and_bands(combined):
    assert rows(explore.genre_counts(combined)) == {("X;Y", 3), ("X", 2), (None, 1)}
    assert rows(explore.group_size(combined)) == {
        (1, 10, "X;Y", 3), (2, 10, "X;Y", 3), (3, 10, "X;Y", 3), (1, 20, "X", 2), (2, 20, "X", 2), (2, 30, None, 1)}
    assert rows(explore.item_value_density(combined)) == {("A", 0, 2, 0.0), ("A", 1, 1, 12.5), ("B", 4, 2, 40.0), ("C", 0, 1, 5.0)}
    assert rows(explore.rating_value_density(combined)) == {
        (50.0, 0, 2, 0.0), (50.0, 1, 1, 12.5), (90.0, 4, 2, 40.0), (None, 0, 1, 5.0)}


def test_profile_counts_null_as_a_value(spark, combined):
    assert rows(profile.dataset_profile(combined)) == {(3, 3, 3, 3, 2, 0.0, 40.0, 2010, 2012, 1.0, 2.5)}
    many = spark.range(1234).selectExpr("id userid", "'A' name")
    assert rows(profile.headline_counts(many)) == {("1,234", "1", "1,234")}


def test_summaries_interpolate_quartiles(spark, combined):
    assert rows(profile.target_summary(combined)) == {(0.0, 1.25, 8.75, 16.25, 33.125, 40.0)}
    table = spark.createDataFrame([(1, None), (10, None), (None, None), (3, None), (2, None)], "n int, none double")
    assert rows(profile.numeric_summary(table)) == {
        ("n", 1.0, 1.75, 2.5, 4.0, 4.75, 10.0, 1), ("none", None, None, None, None, None, None, 5)}


def test_missing_values_and_shape(spark):
    table = spark.createDataFrame([(1, float("nan"), ""), (None, None, None), (2, 0.0, "x")], "a int, b double, c string")
    assert rows(profile.missing_values(table, "t")) == {("t", "a", 1), ("t", "b", 2), ("t", "c", 1)}
    assert rows(profile.table_shape(table, "t")) == {("t", 3, 3)}


def test_log_records_and_repeated_names(spark):
    log = spark.createDataFrame([("play", 1.0, "A"), ("play", 3.0, "a"), ("purchase", 1.0, "A"), ("refund", 2.0, None),
                                 (None, None, "C")], "purchase_play string, hours double, name string")
    assert rows(profile.behaviour_counts(log)) == {(2, 1, 2, 2)}
    games = spark.createDataFrame([("A",), ("A",), ("B",), ("B",), ("C",), (None,), (None,)], "name string")
    assert rows(profile.key_frequencies(games)) == {("A", 2), ("B", 2), ("C", 1)}
    assert rows(profile.duplicate_keys(games)) == {("A", 2), ("B", 2)}
    assert rows(profile.duplicate_key_overlap(games, log)) == {(2, 1)}
