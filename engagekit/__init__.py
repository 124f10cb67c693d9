"""engagekit: user-item engagement analytics on Spark.

The library turns a game catalogue and a purchase/play log into a modelling
table, profiles it, splits it reproducibly, and fits additive bias models that
predict hours played per (user, game).  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole job and nothing passes
through the Spark driver except scalars and small parameter lists.
"""

from engagekit.session import build_session, checkpoint_root, materialize

__all__ = ["build_session", "checkpoint_root", "materialize"]
