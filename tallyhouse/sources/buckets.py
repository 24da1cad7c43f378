"""Catalog tables stored in buckets of a key.

Rows with equal keys lie in the same bucket, sorted.  Tables with the same number of buckets
are joined on their keys, and grouped by them, without moving a row between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .files import path_exists


def save_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` in the new folder ``path`` as the table ``name``, in ``buckets`` files by ``key``.

    By default there are as many buckets as the session has shuffle partitions, so that
    tables which are not stored this way need to be moved only on their own side of a join.
    One task writes a whole bucket: choose a key that no large share of the rows has in
    common.  An earlier table of that name stays until the rows are written, and its files
    are left alone.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise ValueError(f"{path} exists already")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"DROP TABLE IF EXISTS {name}_next")  # left by a run that was stopped here
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(f"{name}_next"))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_next RENAME TO {name}")
    return spark.table(name)
