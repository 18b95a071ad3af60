"""Folders for job output and stream checkpoints.

Jobs that write (topic appends, quarantines, table snapshots, stream
checkpoints) put their files under the shared folder named by the session's
``spark.checkpoint.dir`` setting, one new sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return [f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName().startswith(prefix)]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one storage; the target must not exist."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    storage = old.getFileSystem(spark._jsc.hadoopConfiguration())
    storage.mkdirs(new.getParent())
    if storage.exists(new) or not storage.rename(old, new):
        raise OSError(f"can't move {source} to {target}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
