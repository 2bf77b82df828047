"""Where jobs write their tables, and session settings they rely on.

Output tables, staging areas and stream checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``; jobs never fall back to a
machine-local temporary folder. Each application writes under its own id and
each run of a job into its own folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "barforge writes its tables and stream checkpoints there"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A new folder for one run of a job over one input folder.

    Every call gets its own folder, so a DataFrame returned by an earlier run
    keeps reading what that run wrote. Callers that maintain a table across
    runs (a bar store, a progress table) pass its location explicitly.
    """
    app = spark.sparkContext.applicationId
    parts = [shared_root(spark), "barforge", app, job]
    if data_dir is not None:
        parts.append(hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12])
    parts.append(uuid.uuid4().hex[:12])
    return "/".join(parts)


def stored(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` as a table and read it back, so that later steps read only what they need of it."""
    (df.hint("rebalance", *partitions) if partitions else df).write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staging_dir(spark: SparkSession, base: str) -> str:
    """A new, unique staging folder beside ``base``."""
    return f"{base.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it, for tasks that read or write single files."""
    path = re.sub("^file:/+", "/", path.rstrip("/"))
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def written_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables below ``path`` that were written to the end."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(hpath)]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder ``batch_id=N`` of the greatest N (under ``before``) that a stream has written to the end."""
    batches = [int(name.removeprefix("batch_id=")) for name in written_tables(spark, path) if name.startswith("batch_id=")]
    batches = [batch for batch in batches if before is None or batch < before]
    return f"{path}/batch_id={max(batches)}" if batches else None


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created (never an input path)."""
    if "/_staging/" not in path:
        raise ValueError(f"refusing to delete a folder that is not a staging area: {path}")
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)
