"""Small file-system queries through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_batches(spark: SparkSession, path: str, prefix: str = "batch", after: int = -1) -> list[int]:
    """Numbers n above ``after`` of the complete ``<prefix>=n`` sub-folders (those holding a _SUCCESS marker)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = pattern.match(name)
        if m and int(m.group(1)) > after and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)
