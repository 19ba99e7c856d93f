"""Where jobs write: a folder under the cluster's shared checkpoint directory.

Jobs that write tables, quarantines, outcomes or streaming checkpoints put
them under ``spark.checkpoint.dir``, the shared folder every executor can
reach. A batch job writes to new folders only, so nothing that an earlier run wrote is
ever replaced and two runs at once never meet; streams keep one folder per feed. The setting is read from the session. Only a session that runs in one
process, where every task sees the same disk, gets a temporary folder when the
setting is missing; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceNotConfigured(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="seatwise-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder of ``spark.checkpoint.dir``."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def feed_folder(spark: SparkSession, job: str, feed: str) -> str:
    """The folder of a streaming job for one feed, where a restart finds what was done."""
    digest = hashlib.sha1(feed.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/seatwise/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the output of one run of a job."""
    return f"{shared_dir(spark)}/seatwise/{job}/{uuid.uuid4().hex}"


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern, in whatever storage it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, and those above it, where there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def write_step(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to a new folder of the shared storage and read it back.

    This cuts the lineage: what follows starts from the written rows, also
    after an executor is lost. Every call writes to a folder of its own, so two
    runs at once never touch each other's steps.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
