"""XML files in a folder, read as documents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.parsing import glob_to_regex, matches_glob
from .xml import MalformedDocumentError


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files without content, which Spark's readers pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path) if f.isFile() and not f.getLen()]


def read_xml_files(spark: SparkSession, folder: str, files: str | list[str]) -> DataFrame:
    """The chosen files of ``folder``, one per row: file_name, modified_at and content.

    ``files`` is a pattern for whole names ('*' and '?', case-sensitive) or a list of
    names, each of which must exist.  Other files are not opened.  An empty file is
    no XML document and fails the read.
    """
    empty = [name for name in _empty_files(spark, folder)
             if (re.match(glob_to_regex(files), name) if isinstance(files, str) else name in files)]
    if empty:
        raise MalformedDocumentError(f"{len(empty)} empty XML files, such as: {min(empty)}")
    found = (spark.read.text(folder, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content")))
    if isinstance(files, str):
        return found.where(matches_glob("file_name", files))
    chosen = found.where(F.col("file_name").isin(sorted(set(files))))
    missing = set(files) - {r.file_name for r in chosen.select("file_name").collect()}
    if missing:
        raise FileNotFoundError(f"not in {folder}: {', '.join(sorted(missing))}")
    return chosen
