"""Small file-system helpers through the session's Hadoop file system.

They work for any storage Spark can reach (local, HDFS, object stores) and
are used only for metadata: listing files, reading header lines, and writing
small commit markers and view definitions. ``delete`` is for files and
folders that the caller made in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The files that paths, folders or globs name, without hidden ones; a path that names nothing is an error."""
    files = []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        found = fs.globStatus(p)
        if not found:
            raise FileNotFoundError(path)
        for status in found:
            inside = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
            files += [str(s.getPath()) for s in inside if s.isFile() and str(s.getPath().getName())[0] not in "._"]
    return sorted(set(files))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path matches a pattern."""
    fs, p = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(p) or [])


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, empty for an empty file."""
    fs, p = _fs_and_path(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file; with ``overwrite=False`` an existing file is an error."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        length = fs.getFileStatus(p).getLen()
        jvm = spark.sparkContext._jvm
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
        data = bytes(buf.toByteArray())
        return data[:length].decode("utf-8")
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder that the caller made in this run; whether it was there."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))
