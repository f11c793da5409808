"""Session helpers: a local session for tools and tests, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Pages are tens to hundreds of KB: keep Arrow batches to the page reader small
# so a batch (and the tables read from it) fits comfortably in a task.
ARROW_BATCH_ROWS = 256


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]")
            .appName("pitchtables")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for tables between steps: ``spark.checkpoint.dir``, which the cluster shares.

    Where the session names none, it is a new folder under the warehouse location. On a cluster that
    must not be a local folder, which every executor would have for itself.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not root and warehouse.startswith("file:") and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(f"{root.rstrip('/')}/rdd" if root else f"{warehouse}/steps")
    return root or context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps all see the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
