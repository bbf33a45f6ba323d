"""Session helpers: a tuned local session and the cluster's shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "filingscope") -> SparkSession:
    """A session with adaptive execution on, the web UI off and UTC as session zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a new temporary folder. On a cluster
    a missing setting is an error, since executors could not see each other's files.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="filingscope-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """The path of a folder, unique to this run, under the shared folder; Spark's writers create it."""
    return f"{shared_dir(spark)}/filingscope/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint()`` into the shared folder; Spark removes the files once nothing refers to them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
