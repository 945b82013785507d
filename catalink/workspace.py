"""Where jobs keep their intermediate and output tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor can read what another wrote and a lost executor never takes data with it. File system
calls go through Hadoop's FileSystem API, so the same code works on local disk, HDFS or an
object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``) and also makes
    it the context's checkpoint folder, so ``DataFrame.checkpoint()`` uses the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "No shared folder for intermediate tables: set spark.checkpoint.dir to a path "
                "that every executor can reach"
            )
        # A local session runs on one machine, so a fresh local folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="catalink-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/catalink/{name}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and absolute, as Spark names the files it reads."""
    fs, p = _path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly inside ``path``."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never call it on a path from the caller)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
