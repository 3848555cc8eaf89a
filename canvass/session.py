"""Spark session settings and the shared working folder.

Jobs that write intermediate tables (snapshots, stream checkpoints, stored reports) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system path (HDFS, S3, ...) on a real cluster.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# partitions from measured shuffle sizes and splits skewed join partitions. Static
# broadcast from size estimates is off; the only broadcasts are dimensions whose row
# count was checked (canvass.operators.joins) and shuffle outputs whose measured size
# is under the adaptive threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "canvass",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context). When
    neither is set, a folder under the SQL warehouse directory is used and registered
    as the checkpoint directory, so ``DataFrame.checkpoint()`` works too.

    On a cluster a local folder under the warehouse is refused: each executor would write
    to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", spark.sparkContext.master) and re.match(r"file:|/|[^:]*$", warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is local")
        root = warehouse.rstrip("/") + "/_canvass_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/canvass/{job}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet in a fresh folder under the checkpoint root and
    return it read back: the plan runs once, later reads start from the files, and a
    lost executor does not replay the lineage. (An eager ``checkpoint()`` of data that
    is not cached runs the plan twice: once to count, once to write.)"""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_copy(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, for a table that is read only within the ``with`` block:
    its folder, made here, is removed at the end."""
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
