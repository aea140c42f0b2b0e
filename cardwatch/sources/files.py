"""Small files on whatever file system a path names: HDFS, an object store or a local disk."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The file system of ``path``, and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _open(spark, path)
    return fs.exists(p)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``, sorted; none if there is no such folder."""
    fs, p = _open(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _open(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a new file with all its text at once; False if ``path`` exists already.

    Of several writers one succeeds. This rests on a rename that replaces
    nothing, or on a link on local disks.
    """
    fs, p = _open(spark, path)
    temporary = f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
    _, t = _open(spark, temporary)
    stream = fs.create(t, False)
    stream.write(text.encode())
    stream.close()
    try:
        if p.toUri().getScheme() not in (None, "file") or fs.getUri().getScheme() != "file":
            return not fs.exists(p) and fs.rename(t, p)
        os.link(t.toUri().getPath(), p.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(t, False)


def touch(spark: SparkSession, path: str) -> None:
    """Sets the modification time of a file to now."""
    fs, p = _open(spark, path)
    fs.setTimes(p, spark.sparkContext._jvm.System.currentTimeMillis(), -1)


def modified(spark: SparkSession, path: str) -> int:
    fs, p = _open(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def remove_folder(spark: SparkSession, path: str) -> None:
    fs, p = _open(spark, path)
    fs.delete(p, True)
