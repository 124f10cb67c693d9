"""Session settings and lineage cuts.

Stages whose output is reused by several later steps (the combined table,
the split labels, fitted effect tables) are written once as parquet under the
cluster's shared checkpoint folder and read back.  That cuts the lineage, so a
lost executor never forces the whole pipeline to be recomputed, and the
re-read gives the optimizer real file statistics to size joins from.
"""

from __future__ import annotations

import itertools
import threading
import uuid
import weakref

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a production job wants regardless of cluster size.  Adaptive
# execution sizes joins from runtime statistics: a side that turns out small
# is broadcast, a big one stays sort-merge, and a hot key's partition is
# split into several tasks instead of one.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "engagekit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


_counter = itertools.count()
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return a DataFrame over it.

    ``options`` are those of the parquet writer.

    Without a configured checkpoint folder the frame is persisted to memory
    and disk instead, which still avoids recomputation but keeps lineage.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    with _lock:
        n = next(_counter)
    app = spark.sparkContext.applicationId
    path = f"{root}/engagekit/{app}/{label}-{n}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**options).parquet(path)
    out = spark.read.parquet(path)
    _folders[out] = path
    return out


def discard(stage: DataFrame) -> None:
    """Give back the disk of a table that ``materialize`` wrote and nothing reads any more.

    Only the folder that this call of ``materialize`` made is deleted.
    """
    path = _folders.pop(stage, None)
    if path is None:
        stage.unpersist()
        return
    spark = stage.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
