"""Small file-system queries through Hadoop's FileSystem, so any Hadoop path works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself (staging, never user data)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Give a folder that this library created its final place; False, and nothing happens, if that is taken."""
    fs, hpath = _fs_and_path(spark, target)
    return not fs.exists(hpath) and bool(fs.rename(_fs_and_path(spark, source)[1], hpath))


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last written, in milliseconds; 0 if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.getFileStatus(hpath).getModificationTime() if fs.exists(hpath) else 0


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder; 0 if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def create_file(spark: SparkSession, path: str) -> None:
    """Write an empty file, used as a mark."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
