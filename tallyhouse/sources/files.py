"""Small files and folders next to the tables, on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """A Hadoop path with its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return fs.exists(hpath)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    hpath, fs = _path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file that appears whole or not at all; False if ``path`` exists already."""
    hpath, fs = _path(spark, path)
    draft = hpath.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    # Renaming without the option to overwrite fails if another writer was first.
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(hpath), options)
        return True
    except Exception:
        fs.delete(draft, False)
        if fs.exists(hpath):
            return False
        raise


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself in this run."""
    hpath, fs = _path(spark, path)
    fs.delete(hpath, True)
