"""Incremental refresh of the combined table.

After new log records or catalogue changes, only pairs whose game name is
touched are rebuilt: names of inserted or changed catalogue rows (old and
new spelling both), and (user, name) pairs with new log records.  Every
other row is kept as it is, so a rerun without new input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.prepare import COMBINED_COLUMNS, clean_catalogue, combine
from engagekit.sources.deliveries import catalogue_changes


def touched_names(catalogue_before: DataFrame, catalogue_after: DataFrame) -> DataFrame:
    """Names on catalogue rows that were inserted, changed or removed."""
    changed = catalogue_changes(catalogue_before, catalogue_after).select("appid")
    removed = catalogue_before.select("appid").join(catalogue_after.select("appid"),
                                                    "appid", "left_anti")
    ids = changed.unionByName(removed)
    names_before = catalogue_before.join(ids, "appid", "left_semi").select("name")
    names_after = catalogue_after.join(ids, "appid", "left_semi").select("name")
    return names_before.unionByName(names_after).where(F.col("name").isNotNull()).distinct()


def changed_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """(userid, name) pairs whose hours were added, changed or removed."""
    old = before.select("userid", "name", F.struct("hours_played").alias("_before"))
    new = after.select("userid", "name", F.struct("hours_played").alias("_after"))
    return old.join(new, ["userid", "name"], "full") \
        .where(~F.col("_before").eqNullSafe(F.col("_after"))).select("userid", "name")


def refresh_combined(current: DataFrame, catalogue_before: DataFrame,
                     catalogue_after: DataFrame, interactions: DataFrame,
                     touched_pairs: DataFrame | None = None) -> DataFrame:
    """The combined table for ``catalogue_after`` and ``interactions``.

    ``current`` is the combined table built from ``catalogue_before``;
    ``interactions`` are the cleaned (user, name) totals after the new log
    records, and ``touched_pairs`` the (userid, name) pairs those records
    changed (none when the log is unchanged).
    """
    names = touched_names(catalogue_before, catalogue_after)
    keep = current.join(names, "name", "left_anti")
    rebuild = interactions.join(names, "name", "left_semi")
    if touched_pairs is not None:
        pairs = touched_pairs.select("userid", "name").distinct()
        keep = keep.join(pairs, ["userid", "name"], "left_anti")
        rebuild = rebuild.unionByName(
            interactions.join(pairs, ["userid", "name"], "left_semi")
                        .join(names, "name", "left_anti"))
    rebuilt = combine(rebuild, clean_catalogue(catalogue_after))
    return keep.select(*COMBINED_COLUMNS).unionByName(rebuilt.select(*COMBINED_COLUMNS))
