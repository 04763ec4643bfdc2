"""File-system operations through Hadoop's FileSystem API.

Going through the JVM keeps renames, deletes and listings working on every
store Spark can write to (local disk, HDFS, object stores), not just the
driver's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hpath = _path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder tree.  Callers pass only paths their own run created."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def rename_new(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; fails if ``dst`` exists."""
    _rename(spark, src, dst, "NONE")


def rename_replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, atomically replacing an existing ``dst`` file."""
    _rename(spark, src, dst, "OVERWRITE")


def _rename(spark: SparkSession, src: str, dst: str, how: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hsrc, hdst = _path(spark, src), _path(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hsrc.toUri(), conf)
    rename_cls = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_cls, 1)
    options[0] = getattr(rename_cls, how)
    context.rename(hsrc, hdst, options)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder tree holding at least one data file.

    Hidden entries (``_SUCCESS``, ``.crc``, staging folders) do not count.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        rel = status.getPath().toString()[len(hpath.toString()):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file, such as a commit marker.  It is written under
    another name first, so readers see the old text or the new one, never a part."""
    fresh = f"{path}.{uuid.uuid4().hex[:12]}"
    fs, hpath = _fs(spark, fresh)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename_replace(spark, fresh, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
