"""Session helpers: where jobs may put files they create.

Jobs that cut lineage or keep state write into the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is read from the
session; this module never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job state"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tallyloom/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    The rows are cached while they are written, so they are computed once and
    not a second time for the write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder, and read back from there."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by a shuffle, never gathered on the driver for a broadcast.

    For rows that grow with the input where Spark's estimate is too low: it
    takes exploded rows for as many as there were before, and cached rows for
    as large as they are compressed.
    """
    return df.hint("merge")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on the file system that holds it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The paths directly below the folder ``path``; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [str(f.getPath()) for f in fs.listStatus(p)] if fs.exists(p) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def new_run(out: str) -> str:
    """The folder of a new run below the target ``out``; names sort by time."""
    return f"{out.rstrip('/')}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def newest_run(spark: SparkSession, out: str, last: str = "table") -> str | None:
    """The folder of the last run below ``out`` that wrote ``last``, the last thing that a run writes."""
    done = [r for r in list_folder(spark, out) if path_exists(spark, f"{r}/{last}/_SUCCESS")]
    return max(done, default=None)
