"""The log as a table with one row per event, and hours per player and game, kept current from a stream.

Deliveries land as parquet files in a folder, in any order and any number of times.
A micro-batch adds only events that are new or that it brings from an earlier load than
the table has.  It never writes stored events again:

* ``events/batch=<n>/bucket=<b>``: the events that the batch adds, dealt into buckets.
  ``replaces`` is the batch whose row of the event they take the place of, if any.
* ``replaced/batch=<n>/bucket=<b>``: the rows that no longer count, by event and batch.
* ``totals/batch=<n>``: the new totals of the (userid, name) pairs that changed events
  belong to, from their old totals and the difference that the changes make.
* ``listed/batch=<n>``: which buckets the batch wrote.  This is written last.

Readers see listed batches only, without replaced rows.  A job that was stopped repeats its
last batch under the same number, from the state before it, and so neither loses nor repeats
rows.  No event is ever too late.  Consecutive event ids share a bucket, so a usual load is
compared with few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from engagekit.functions.columns import engagement_value
from engagekit.operators.dedupe import LOG_COLUMNS, dedupe_play_log
from engagekit.sources.tables import PLAY_LOG_SCHEMA

# Consecutive event ids that share a bucket.
EVENT_BLOCK = 10_000
EVENTS = StructType([*PLAY_LOG_SCHEMA.fields, StructField("replaces", LongType()), StructField("batch", LongType()),
                     StructField("bucket", IntegerType())])
REPLACED = "event_id long, replaces long, batch long, bucket int"
TOTALS = "userid long, name string, total decimal(38,18), numbers long, records long, batch long"


def read_log_stream(spark: SparkSession, landing: str, schema, files_per_trigger: int = 1
                    ) -> DataFrame:
    """Stream of log rows from parquet files arriving in ``landing``."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def start_dedupe(log_stream: DataFrame, table: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Keep the log and the totals under ``table`` current; ``buckets`` stays the same for its whole life."""
    return (log_stream.writeStream.foreachBatch(lambda batch, number: apply_batch(batch, number, table, buckets))
            .option("checkpointLocation", checkpoint).start())


def apply_batch(batch: DataFrame, number: int, table: str, buckets: int = 64) -> None:
    """Merge log rows into the table as batch ``number``, on top of the batches before it."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(F.floor(F.col("event_id") / EVENT_BLOCK)), F.lit(buckets)).cast("int").alias("bucket")
    brought = {r["bucket"] for r in batch.select(bucket).distinct().collect()}
    before = _listed(spark, table, number)
    stored = (_read(spark, table, "events", EVENTS, [v for v in before if v["bucket"] in brought])
              .groupBy("event_id").agg(F.min("loaded_at").alias("_loaded_at"), F.max("batch").alias("replaces")))
    changes = (dedupe_play_log(batch).join(stored, "event_id", "left")
               .where("replaces is null or loaded_at < _loaded_at"))
    # Only folders that get rows are made or written anew.
    changes.select(*LOG_COLUMNS, "replaces", F.lit(number).cast("long").alias("batch"), bucket).write \
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(f"{table}/events")
    added = spark.read.schema(EVENTS).parquet(f"{table}/events").where(F.col("batch") == number)
    written = added.groupBy("batch", "bucket").agg((F.count("replaces") > 0).alias("replaces")).collect()
    if not written:
        return
    replacing = [v for v in written if v["replaces"]]
    if replacing:
        added.where("replaces is not null").select("event_id", "replaces", "bucket").write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{table}/replaced/batch={number}")
    old = _by_bucket(spark, table, [v for v in before if v["bucket"] in {r["bucket"] for r in replacing}], replacing, "left_semi")
    _changed_totals(added, old, _read_totals(spark, table, before)).write.mode("overwrite").parquet(f"{table}/totals/batch={number}")
    spark.createDataFrame([(v["bucket"], v["replaces"]) for v in written], "bucket int, replaces boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{table}/listed/batch={number}")


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The log so far: one row per event, from its earliest load."""
    listed = _listed(spark, table)
    return _by_bucket(spark, table, listed, [v for v in listed if v["replaces"]], "left_anti").select(*LOG_COLUMNS)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Hours played per (userid, name) over the log so far."""
    return (_read_totals(spark, table, _listed(spark, table)).where("records > 0")
            .select("userid", "name", F.when(F.col("numbers") > 0, F.col("total").cast("double")).alias("hours_played")))


def _listed(spark: SparkSession, table: str, before: int | None = None) -> list[Row]:
    """(bucket, batch, replaces) of the listed batches, all or those before a number."""
    try:
        listed = spark.read.schema("bucket int, replaces boolean, batch long").parquet(f"{table}/listed")
    except AnalysisException:                                   # nothing has been listed yet
        return []
    return (listed if before is None else listed.where(F.col("batch") < before)).collect()


def _read(spark: SparkSession, table: str, part: str, schema: StructType | str, versions: list[Row]) -> DataFrame:
    paths = [f"{table}/{part}/batch={v['batch']}/bucket={v['bucket']}" for v in versions]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/{part}").parquet(*paths)


def _by_bucket(spark: SparkSession, table: str, events: list[Row], replaced: list[Row], how: str) -> DataFrame:
    """Stored events that are among the replaced ones (``left_semi``) or are not (``left_anti``).

    Each bucket is joined by itself: its list of replaced rows is short, so events stay where they are.
    """
    listed = {v["bucket"] for v in replaced}
    rest = [v for v in events if v["bucket"] not in listed] if how == "left_anti" else []
    parts = [_read(spark, table, "events", EVENTS, rest)]
    for bucket in sorted(listed):
        rows = _read(spark, table, "events", EVENTS, [v for v in events if v["bucket"] == bucket])
        gone = _read(spark, table, "replaced", REPLACED, [v for v in replaced if v["bucket"] == bucket]) \
            .select("event_id", F.col("replaces").alias("batch"))
        parts.append(rows.join(gone, ["event_id", "batch"], how).select(*EVENTS.names))
    return reduce(DataFrame.unionByName, parts)


def _read_totals(spark: SparkSession, table: str, listed: list[Row]) -> DataFrame:
    """The last totals of each pair: userid, name, total, numbers (hours that are numbers) and records."""
    paths = [f"{table}/totals/batch={batch}" for batch in sorted({v["batch"] for v in listed})]
    if not paths:
        return spark.createDataFrame([], TOTALS).drop("batch")
    totals = spark.read.schema(TOTALS).option("basePath", f"{table}/totals").parquet(*paths)
    if len(paths) == 1:
        return totals.drop("batch")
    return (totals.groupBy("userid", "name").agg(F.max_by(F.struct("total", "numbers", "records"), "batch").alias("_last"))
            .select("userid", "name", "_last.*"))


def _changed_totals(added: DataFrame, replaced: DataFrame, totals: DataFrame) -> DataFrame:
    """New totals of the pairs that added events belong to, or replaced ones belonged to."""
    def part(events: DataFrame, sign: int) -> DataFrame:
        value = engagement_value(F.col("purchase_play"), F.col("hours"))
        return (events.where(value.isNotNull() & F.col("name").isNotNull() & F.col("userid").isNotNull())
                .select("userid", "name", F.lit(sign).cast("long").alias("sign"), value.try_cast("decimal(38,18)").alias("hours")))

    zero = F.lit(0).cast("decimal(38,18)")
    differences = (part(added, 1).unionAll(part(replaced, -1)).groupBy("userid", "name")
                   .agg(F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("hours")).otherwise(-F.col("hours"))), zero)
                        .alias("more"),
                        F.sum(F.when(F.col("hours").isNotNull(), F.col("sign")).otherwise(0)).alias("more_numbers"),
                        F.sum("sign").alias("more_records")))
    return (differences.join(totals, ["userid", "name"], "left").select(
        "userid", "name", (F.coalesce("total", zero) + F.col("more")).cast("decimal(38,18)").alias("total"),
        (F.coalesce("numbers", F.lit(0)) + F.col("more_numbers")).alias("numbers"),
        (F.coalesce("records", F.lit(0)) + F.col("more_records")).alias("records")))
