"""File-system steps Spark's writers lack: atomic publish of a finished folder.

Uses the Hadoop FileSystem of the session, so the same code works on HDFS,
local disks and object stores (where rename is a copy and not atomic).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder ``path`` holds; none if it is missing."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the parent of ``target`` if needed."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path`` (its last character as a one-letter class).

    The streaming file source watches folders or globs; this lets it watch
    a table stored as one file.
    """
    return f"{path[:-1]}[{path[-1]}]"


def staging_path(target: str) -> str:
    """A hidden sibling of ``target`` for writing before publishing.

    Its name starts with a dot, so readers of the parent folder skip it.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, staged: str, target: str) -> str | None:
    """Move a finished ``staged`` folder to ``target``.

    An existing ``target`` is first moved aside to a hidden sibling, whose
    path is returned so the caller can retire it; nothing is deleted here.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, target)
    retired = None
    if fs.exists(dst):
        parent, _, name = target.rstrip("/").rpartition("/")
        retired = f"{parent}/.{name}.retired-{uuid.uuid4().hex[:12]}"
        if not fs.rename(dst, _fs(spark, retired)[1]):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {target}")
    return retired


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging leftovers)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
