"""Cleaning and joining: from the raw tables to the modelling table.

``combine`` is the modelling data set: one row per (user, catalogue row)
with the hours the user played the game and the game's model attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.columns import (engagement_value, exact_hours_sum, rating_percent,
                                         release_year)

CLEAN_CATALOGUE_COLUMNS = ["appid", "name", "developer", "publisher", "genres",
                           "price", "user_ratings", "year"]
COMBINED_COLUMNS = ["userid", "appid", "name", "hours_played", "developer",
                    "publisher", "genres", "price", "user_ratings", "year"]


def clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """Keep the attributes the models use and derive rating percent and year.

    Text columns are copied unchanged (no trimming, case change or
    splitting), so the join key stays byte for byte what the catalogue says.
    """
    return catalogue.select(
        "appid", "name", "developer", "publisher", "genres", "price",
        rating_percent(F.col("positive_ratings"), F.col("negative_ratings")).alias("user_ratings"),
        release_year(F.col("release_date")).alias("year"),
    )


def clean_interactions(log: DataFrame, user: str = "userid", item: str = "name",
                       action: str = "purchase_play", hours: str = "hours") -> DataFrame:
    """Hours played per (user, item) from deduplicated log records.

    A play contributes its hours, a purchase 0, anything else nothing.
    Records with no value, a play with null hours, or a null item are
    dropped before grouping.  The sum is a partial aggregate, so a hot item
    or heavy user is reduced inside each task before the shuffle.

    Hours are summed exactly as decimals, so the total does not depend on the
    order in which tasks add rows up: a floating sum would give different
    last digits on different partitionings, and with them different distinct
    values, quartile breaks and strata.
    """
    value = engagement_value(F.col(action), F.col(hours))
    return (log.select(F.col(user).alias("userid"), F.col(item).alias("name"),
                       value.alias("_value"))
               .where(F.col("_value").isNotNull() & F.col("name").isNotNull()
                      & F.col("userid").isNotNull())
               .groupBy("userid", "name")
               .agg(exact_hours_sum(F.col("_value")).alias("hours_played")))


def combine(interactions: DataFrame, catalogue_clean: DataFrame) -> DataFrame:
    """Inner join of (user, name) totals with catalogue attributes on name.

    Names match byte for byte; an unmatched name vanishes and a name on two
    catalogue rows gives two rows, so (userid, appid) is the row key.  The
    planner sizes the join at run time: a small catalogue is broadcast, a
    large one is sort-merge joined with hot names split across tasks.
    """
    cat = catalogue_clean.where(F.col("name").isNotNull())
    return (interactions.join(cat, "name", "inner")
            .select(*COMBINED_COLUMNS))
