"""Streaming application of catalogue exports.

Export files arrive as text lines (``file_name, line_no, line``) and are
read one file per micro-batch.  Each batch is validated with the same line
rules as the batch ingest: valid rows go to a change log and rejected lines
to a quarantine, both stored under the batch id so a replayed batch
overwrites its own output instead of adding to it.  The catalogue is the
base table with the change log applied by appid (latest line wins), which
``read_catalogue`` computes and ``compact_catalogue`` can write out as a new
snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from engagekit.sources import deliveries
from engagekit.sources.tables import LINES_SCHEMA


def read_lines_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1
                      ) -> DataFrame:
    return (spark.readStream.schema(LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def apply_exports_batch(changes: str, quarantine: str):
    """A foreachBatch writer that validates one batch of export lines."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (deliveries.parse_catalogue_exports(batch)
             .write.mode("overwrite").parquet(f"{changes}/batch={batch_id}"))
            (deliveries.catalogue_export_rejects(batch)
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_catalogue_upsert(lines_stream: DataFrame, changes: str, quarantine: str,
                           checkpoint: str) -> StreamingQuery:
    return (lines_stream.writeStream
            .foreachBatch(apply_exports_batch(changes, quarantine))
            .option("checkpointLocation", checkpoint)
            .start())


def read_catalogue(spark: SparkSession, base: DataFrame, changes: str) -> DataFrame:
    """The base catalogue with every stored valid export row applied by appid."""
    rows = spark.read.parquet(changes).drop("batch")
    return deliveries.upsert_catalogue(base, rows)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.parquet(quarantine).drop("batch")


def compact_catalogue(spark: SparkSession, base: DataFrame, changes: str, snapshot: str) -> None:
    """Write the merged catalogue as a new snapshot at ``snapshot``."""
    read_catalogue(spark, base, changes).write.mode("errorifexists").parquet(snapshot)
