"""Scheduled jobs that write the store's tables.

Each job reads its inputs, runs the operators and writes its outputs as
parquet under a given folder.  The jobs are safe to rerun:

* the merged catalogue and its quarantine are a pure function of the base
  catalogue and the export lines, so a rerun writes the same tables;
* log deliveries are loaded only for files that no completed load lists, so a
  file is never loaded twice, even if all of its lines were rejected;
* modelling tables and model outputs are rebuilt from their inputs and
  replace the previous version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from engagekit.operators import changes, growing, prepare
from engagekit.operators.models import AdditiveModel
from engagekit.plans import queries as q
from engagekit.plans.pipeline import DeliveryPipeline, pipeline, reset_pipelines
from engagekit.session import materialize
from engagekit.sources import deliveries


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def ingest_catalogue(spark: SparkSession, root: str, out: str) -> None:
    """Write the merged catalogue, its change feed and the quarantined lines."""
    reset_pipelines()
    p = pipeline(spark, root)
    merged = deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines())
    _write(merged, f"{out}/game_catalogue_merged")
    _write(deliveries.catalogue_changes(p.catalogue(), merged), f"{out}/catalogue_changes")
    _write(deliveries.catalogue_export_rejects(p.catalogue_lines()),
           f"{out}/catalogue_quarantine")


def append_log_deliveries(spark: SparkSession, lines: DataFrame, log_table: str,
                          quarantine: str) -> int:
    """Load parsed delivery lines of files that haven't been loaded yet.

    Returns the number of files loaded.  A run writes its log rows and its
    rejected lines to a load folder of its own, and lists its files in
    ``<log_table>_files`` last.  ``read_loads`` reads listed loads only, so what
    a failed run leaves behind is never seen and its files are loaded again.
    """
    listed = f"{log_table}_files"
    if _exists(spark, listed):
        lines = lines.join(spark.read.parquet(listed).select("file_name").distinct(), "file_name",
                           "left_anti")
    load = uuid.uuid4().hex
    files = materialize(lines.select("file_name").distinct().withColumn("load", F.lit(load)), "new_files")
    count = files.count()
    if count:
        deliveries.parse_log_deliveries(lines).write.parquet(f"{log_table}/load={load}")
        deliveries.log_delivery_rejects(lines).write.parquet(f"{quarantine}/load={load}")
        files.write.mode("append").parquet(listed)
    return count


def read_loads(spark: SparkSession, table: str, log_table: str) -> DataFrame:
    """Rows of ``table`` (the log or its quarantine) from completed loads."""
    loads = spark.read.parquet(f"{log_table}_files").select("load").distinct()
    return spark.read.parquet(table).join(F.broadcast(loads), "load", "left_semi").drop("load")


def extend_log_profile(rows: DataFrame, load: str, out: str) -> None:
    """Add the log rows of one load to the profile in ``out``; a repeated load replaces itself."""
    growing.daily_records(rows).write.mode("overwrite").parquet(f"{out}/load={load}")


def read_log_profile(spark: SparkSession, out: str) -> DataFrame:
    """The profile of all loads so far, up to each day."""
    return growing.profile_by_day(spark.read.parquet(out))


def build_modelling_tables(spark: SparkSession, root: str, out: str) -> None:
    """Write the deduplicated log, cleaned tables, and combined rows with split labels."""
    reset_pipelines()
    p = pipeline(spark, root)
    _write(p.deduped_log(), f"{out}/play_log_deduped")
    _write(p.catalogue_clean(), f"{out}/catalogue_clean")
    _write(p.interactions(), f"{out}/interactions_clean")
    _write(p.combined(), f"{out}/combined")
    _write(p.split(), f"{out}/split_labels")


def refresh_combined_table(spark: SparkSession, root: str, out: str) -> bool:
    """Merge new log records and catalogue exports into the combined table.

    Returns whether anything changed.  Each refresh writes a version of its own
    and lists it last, so readers never see one that is half written, and a
    refresh that failed is simply repeated.
    """
    reset_pipelines()
    p = pipeline(spark, root)
    catalogue = materialize(deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines()), "merged_catalogue")
    interactions = materialize(p.interactions(), "interactions")
    number = 1
    if _exists(spark, f"{out}/versions"):
        latest = _latest_version(spark, out)
        number = latest["number"] + 1
        before = {name: spark.read.parquet(f"{out}/{name}/{latest['version']}")
                  for name in ("combined", "catalogue", "interactions")}
        pairs = materialize(changes.changed_pairs(before["interactions"], interactions), "changed_pairs")
        if pairs.isEmpty() and changes.touched_names(before["catalogue"], catalogue).isEmpty():
            return False
        combined = changes.refresh_combined(before["combined"], before["catalogue"], catalogue, interactions, pairs)
    else:
        combined = prepare.combine(interactions, prepare.clean_catalogue(catalogue))
    version = uuid.uuid4().hex
    for name, table in (("combined", combined), ("catalogue", catalogue), ("interactions", interactions)):
        table.write.parquet(f"{out}/{name}/{version}")
    spark.createDataFrame([(number, version)], "number int, version string") \
        .write.mode("append").parquet(f"{out}/versions")
    return True


def _latest_version(spark: SparkSession, out: str) -> Row:
    return spark.read.parquet(f"{out}/versions").orderBy(F.desc("number"), "version").first()


def read_combined(spark: SparkSession, out: str) -> DataFrame:
    """The combined table as of the last complete refresh."""
    return spark.read.parquet(f"{out}/combined/{_latest_version(spark, out)['version']}")


def write_model_outputs(spark: SparkSession, root: str, out: str) -> None:
    """Write the leaderboard, the fitted regularised model, predictions and recommendations."""
    reset_pipelines()
    p = pipeline(spark, root)
    _write(q.model_leaderboard(spark, root), f"{out}/model_leaderboard")
    _write_model(p.regularised(), f"{out}/model")
    _write_model(q.joint_model(p), f"{out}/joint_model")
    _write(q.predict_hours(spark, root), f"{out}/predictions")
    _write(q.recommend_unowned_items(spark, root), f"{out}/recommendations")
    _write(q.recommend_unowned_items_by_genre(spark, root), f"{out}/recommendations_by_genre")


def _write_model(model: AdditiveModel, out: str) -> None:
    spark = model.effects[0].sparkSession
    _write(spark.createDataFrame([(float(model.mu), float(model.lam))], "mu double, lambda double"), f"{out}/mean")
    _write(model.effects[0].select("name", "rows", "effect"), f"{out}/item_effects")
    _write(model.effects[1].select("userid", "rows", "effect"), f"{out}/user_effects")


def analyse_deliveries(spark: SparkSession, root: str, out: str) -> None:
    """Run the whole analysis on delivered text files.

    Writes rejected lines of both kinds, the combined table with its split
    labels, and the error of every model.
    """
    reset_pipelines()
    p = pipeline(spark, root, DeliveryPipeline)
    _write(deliveries.log_delivery_rejects(p.log_lines()), f"{out}/log_quarantine")
    _write(deliveries.catalogue_export_rejects(p.catalogue_lines()), f"{out}/catalogue_quarantine")
    _write(p.split(), f"{out}/split_labels")
    _write(q.analyse_delivered_files(spark, root), f"{out}/model_errors")


def read_model_predictions(spark: SparkSession, out: str, rows: DataFrame) -> DataFrame:
    """Score rows (userid, name) with a model written by ``write_model_outputs``."""
    mean = spark.read.parquet(f"{out}/model/mean")
    items = spark.read.parquet(f"{out}/model/item_effects").select("name", F.col("effect").alias("_bi"))
    users = spark.read.parquet(f"{out}/model/user_effects").select("userid", F.col("effect").alias("_bu"))
    return (rows.join(items, "name", "left").join(users, "userid", "left")
            .crossJoin(F.broadcast(mean.select("mu")))
            .withColumn("prediction", F.col("mu") + F.coalesce("_bi", F.lit(0.0))
                        + F.coalesce("_bu", F.lit(0.0)))
            .drop("_bi", "_bu", "mu"))
