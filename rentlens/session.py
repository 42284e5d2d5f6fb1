"""Session helpers: the settings every job assumes, and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "rentlens", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "4g") -> SparkSession:
    """A session with UTC time, AQE (coalescing and skew-join splitting) and the UI off.

    In local mode the driver JVM is the only executor, so its heap is the memory
    every task shares.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when
    it is unset (a local session) is a fresh local folder created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="rentlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named output folder for one run of a job, under the shared folder."""
    root = spark.conf.get("rentlens.output.dir", None) or os.path.join(
        checkpoint_dir(spark).replace("file:", ""), "rentlens-out")
    return os.path.join(root, name, uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, name: str) -> str:
    """Folder ``name`` beside the sessions' own checkpoint folders: later sessions find it again."""
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")).replace("file:", ""), name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so later stages do not recompute it.

    Reliable checkpoints live in the shared checkpoint folder and survive the loss
    of executors, unlike cached or locally checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module) -> None:
    """Pickle a module's functions by value into Python UDFs.

    Executors then need no installed copy of this package to run the UDFs that
    use them (the functions and their helpers travel with the task).
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
