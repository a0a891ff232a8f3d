"""Small text files on the cluster's file system: step marks and commits, read without a Spark job."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(at)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none if it doesn't exist."""
    fs, at = _locate(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, at = _locate(spark, path)
    stream = fs.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that nobody wrote before, whole or not at all; False if it exists already.

    The text goes to a file of its own first, which is then renamed without overwriting.
    """
    fs, at = _locate(spark, path)
    own = at.suffix(f".{uuid.uuid4().hex}.part")
    out = fs.create(own, False)
    out.write(text.encode())
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    try:
        files = hadoop.FileContext.getFileContext(at.toUri(), spark._jsc.hadoopConfiguration())
    except Py4JJavaError:  # a store without this interface; its plain rename doesn't overwrite
        moved = not fs.exists(at) and fs.rename(own, at)
    else:
        try:
            files.rename(own, at, spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
            moved = True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            moved = False
    if not moved:
        fs.delete(own, False)
    return moved
