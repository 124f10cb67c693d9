"""Log deduplication and delivery monitoring.

A delivered log row keeps its source ``event_id`` when it is repeated inside
a file or when the whole file is loaded again later.  Deduplication keeps one
row per event, from its earliest load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import engagement_value
from engagekit.sources.tables import PLAY_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in PLAY_LOG_SCHEMA.fields]


def dedupe_play_log(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``, taken from its earliest ``loaded_at``, with all columns or only ``columns``.

    Rows with equal (event_id, loaded_at) are copies, so the earliest load
    determines the row.  ``min_by`` is an aggregate with a map-side partial
    step: every task reduces its own repeats before the shuffle, so a
    redelivered file costs one shuffled row per event and task at most.
    Null names and odd actions are kept; cleaning decides about them later.
    """
    columns = columns or ["userid", "event_id", *[c for c in LOG_COLUMNS if c not in ("userid", "event_id")]]
    rest = [c for c in columns if c != "event_id"]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col("loaded_at"))
    return (log.groupBy("event_id")
               .agg(best.alias("_row"))
               .select(*[F.col(c if c == "event_id" else f"_row.{c}").alias(c) for c in columns]))


def dedupe_actions(log: DataFrame, materialize) -> DataFrame:
    """The hours that each event adds to a user and game: ``userid, name, purchase_play, hours``.

    The earliest load of an event counts, as in ``dedupe_play_log``.  A purchase is given as a
    play of 0 hours; hours are null if the event adds nothing.  Copies of an event nearly always
    name one user and game.  Rows are therefore dealt by these, which leaves sums per user and
    game in place, so the log is shuffled once.  Events that were delivered with different users
    or games are found by hashes first and taken apart.
    """
    rows = log.select("event_id", "loaded_at", "userid", "name", F.lit("play").alias("purchase_play"),
                      engagement_value(F.col("purchase_play"), F.col("hours")).alias("hours"))
    pair = F.xxhash64("userid", "name")
    moved = materialize(rows.groupBy("event_id").agg(F.min(pair).alias("_least"), F.max(pair).alias("_most"))
                        .where("_least != _most").select(F.col("event_id").alias("_moved")), "moved_events")
    any_moved = not moved.isEmpty()
    is_moved = F.col("event_id").eqNullSafe(F.col("_moved"))
    settled = rows.join(moved, is_moved, "left_anti") if any_moved else rows
    actions = (settled.repartition("userid", "name").groupBy("userid", "name", "event_id")
               .agg(F.min_by("hours", "loaded_at").alias("hours"))
               .select("userid", "name", F.lit("play").alias("purchase_play"), "hours"))
    if not any_moved:
        return actions
    return actions.unionByName(dedupe_play_log(rows.join(moved, is_moved, "left_semi"), actions.columns))


def delivery_audit(log: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct events, loads and in-file repeats.

    ``repeated_rows`` counts the rows of the file's first load beyond its
    distinct events.  A first pass finds each file's first load (one row per
    load, so its counts are picked by plain ``min_by`` on numbers, a hash
    aggregate); joining it back is a join against one row per file.
    """
    per_load = (log.groupBy("file_name", "loaded_at")
                   .agg(F.count(F.lit(1)).alias("load_rows"),
                        F.count_distinct("event_id").alias("load_events")))
    first_load = (per_load.groupBy("file_name")
                  .agg(F.min_by("load_rows", "loaded_at").alias("_first_rows"),
                       F.min_by("load_events", "loaded_at").alias("_first_events"),
                       F.count(F.lit(1)).alias("loads"),
                       F.min("loaded_at").alias("first_loaded_at"),
                       F.max("loaded_at").alias("last_loaded_at")))
    per_file = (log.groupBy("file_name")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("event_id").alias("events")))
    return (per_file.join(first_load, "file_name")
            .select("file_name", "rows", "events", F.col("loads").cast("bigint").alias("loads"),
                    (F.col("_first_rows") - F.col("_first_events"))
                    .cast("bigint").alias("repeated_rows"),
                    "first_loaded_at", "last_loaded_at"))
