"""Session settings and the shared working folder of a job.

Jobs that cut lineage, keep streaming checkpoints or stage output write to
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; only a local session without it gets
a fresh scratch folder, the way a test would set one up.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC wall clock (arrival times and windows
#: are defined in UTC), adaptive execution for runtime skew and partition
#: sizing, and Arrow for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cardiostream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; windows and dates are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  When neither is set and the session
    runs in local mode, a new scratch folder is created and registered; a
    cluster session without the setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) so jobs can cut lineage and keep checkpoints")
    scratch = tempfile.mkdtemp(prefix="cardiostream-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    sc.setCheckpointDir(scratch)
    return scratch


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame of ``schema``, built in the JVM (no Python workers)."""
    from pyspark.sql import functions as F

    return spark.range(0, numPartitions=1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cardiostream/{job}-{uuid.uuid4().hex[:12]}"
