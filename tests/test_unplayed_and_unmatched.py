"""Unplayed games and names without a catalogue entry, worked by hand and against plain Python."""

from __future__ import annotations

import unicodedata

import pytest

from compare import data_root
from engagekit.operators import recommend, tuning
from engagekit.plans import queries as q


def test_unplayed_games_are_ranked_by_item_effect(spark):
    rows = [(1, "a", 4.0), (2, "b", 2.0), (1, "b", 0.0), (1, "c", 0.0), (1, "c", 0.0), (3, "a", 0.0), (3, "b", 0.0),
            (3, "c", 0.0)]
    combined = spark.createDataFrame(rows, "userid long, name string, hours_played double")
    model = tuning.fit_regularised(combined.where("hours_played > 0"), 1.0)
    # mean 3; item effects a = 1/2, b = -1/2; user effects 1: (4-3-0.5)/2 = 0.25, 2: -0.25
    assert {tuple(r) for r in recommend.rank_unplayed(combined, model).collect()} == {
        (1, "c", 3.25, 1), (1, "b", 2.75, 2), (3, "a", 3.5, 1), (3, "c", 3.0, 2), (3, "b", 2.5, 3)}


def test_every_unplayed_pair_of_the_tables_appears_once(spark):
    root = f"{data_root()}/sf0.001"
    pairs = {(r["userid"], r["name"]) for r in q.combine(spark, root).where("hours_played = 0").collect()}
    got = q.predict_unplayed_games(spark, root).collect()
    assert len(got) == len(pairs) and {(r["userid"], r["name"]) for r in got} == pairs
