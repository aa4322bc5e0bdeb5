"""Small file-system queries through Hadoop's FileSystem, so any cluster URI works."""

from __future__ import annotations

import re
import sys
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def literal(path: str) -> str:
    """``path`` for Spark's readers, which take some characters for patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs_path(spark, folder)
    return bool(fs.exists(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, at = _fs_path(spark, path)
    return bool(fs.exists(at)) and bool(fs.getFileStatus(at).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system in which Spark looks for it."""
    fs, at = _fs_path(spark, path)
    return fs.makeQualified(at).toString()


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself in this run."""
    fs, at = _fs_path(spark, folder)
    fs.delete(at, True)


def batch_ids(spark: SparkSession, folder: str, prefix: str = "batch_id=") -> list[int]:
    """Numbers of the sub-folders ``<prefix>N`` of ``folder``, ascending; empty when it is absent.

    Only the folder listing is read, so finding the newest batch costs the same however
    many batches were written.
    """
    fs, path = _fs_path(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(out)


def file_system(uri: str):
    """The Arrow file system of a qualified path, and the path inside it."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def register_source(spark: SparkSession, source: type, *modules: ModuleType) -> None:
    """Make a Python data source known to the session.

    Its code, and that of the given modules, travels by value: the processes that plan a read
    or a write do not get the package that tasks get.
    """
    for module in (sys.modules[__name__], *modules):
        cloudpickle.register_pickle_by_value(module)
    try:
        spark.dataSource.register(source)
    finally:
        for module in (sys.modules[__name__], *modules):
            cloudpickle.unregister_pickle_by_value(module)
