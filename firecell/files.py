"""Small files on the file system that holds the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as Hadoop names it, its file system and the session's settings."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = located.getFileSystem(conf)
    return fs.makeQualified(located), fs, conf


def exists(spark: SparkSession, path: str) -> bool:
    located, fs, _ = _located(spark, path)
    return fs.exists(located)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made."""
    located, fs, _ = _located(spark, path)
    fs.delete(located, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole text of a small file, or None when there is no such file."""
    located, fs, _ = _located(spark, path)
    if not fs.exists(located):
        return None
    stream = fs.open(located)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see its old text or its new one."""
    located, fs, conf = _located(spark, path)
    fresh, _, _ = _located(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(fresh, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(located.toUri(), conf).rename(fresh, located, options)
