"""Table sinks: replace and validated append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from .files import path_exists
from .versions import VersionedTables

ROWS = "rows"  # the one table of a store that ``replace_table`` keeps


class BatchRejected(ValueError):
    """A batch that failed validation; nothing was appended."""


def replace_table(df: DataFrame, path: str, schema: T.StructType,
                  partition_by: list[str] = ()) -> DataFrame:
    """Write ``df`` with the declared schema as the whole table at ``path``; returns the
    table read back.

    The rows become the table's next version: until they are complete, and if writing
    fails, readers find the earlier rows (see ``sources.versions``).
    """
    store = VersionedTables(df.sparkSession, path)
    rows = df.select(*schema.fieldNames()).to(schema)
    if partition_by:  # few tasks write into each partition, many into a large one
        rows = rows.hint("rebalance", *partition_by)
    try:
        folder = store.write(rows, ROWS, partition_by)
        store.commit(store.latest(), {ROWS: [[folder, 0]]}, {})
    except Exception:
        store.discard()
        raise
    return store.read(ROWS, schema)


def read_replaced(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest rows that ``replace_table`` stored at ``path``."""
    return VersionedTables(spark, path).read(ROWS, schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with its declared schema and column order (partition
    columns are otherwise read last)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_catalog_table(df: DataFrame, name: str, schema: T.StructType, path: str) -> DataFrame:
    """Store ``df`` in the new folder ``path`` and make it the table ``name``, whatever
    columns an earlier table of that name had.  The earlier table stays until the rows are
    written; one with the same columns is switched over without ever being absent."""
    spark = df.sparkSession
    rows = df.select(*schema.fieldNames()).to(schema)
    rows.write.parquet(path)
    stored = spark.catalog.tableExists(name) and spark.table(name).dtypes == rows.dtypes
    if stored:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def validate_batch(batch: DataFrame, schema: T.StructType, key: str,
                   required: list[str] | None = None) -> None:
    """Raise ``BatchRejected`` when a required value is null or a key repeats
    within the batch; raise ``ValueError`` when columns are missing or unknown."""
    cols, want = set(batch.columns), set(schema.fieldNames())
    if cols != want:
        raise ValueError(f"batch columns differ: missing {sorted(want - cols)}, "
                         f"unknown {sorted(cols - want)}")
    required = required or schema.fieldNames()
    stats = batch.agg(
        F.count_if(F.greatest(*[F.col(c).isNull() for c in required])).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(key)).alias("repeats")).first()
    if stats["nulls"] or stats["repeats"]:
        raise BatchRejected(f"{stats['nulls']} row(s) with a null required value, "
                            f"{stats['repeats']} repeated {key}")


def append_table(batch: DataFrame, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Append a validated batch to the table at ``path``, matching columns by
    name; a key already in the table also rejects the batch."""
    validate_batch(batch, schema, key)
    spark = batch.sparkSession
    ordered = batch.select(*schema.fieldNames()).to(schema)
    if path_exists(spark, path):
        existing = spark.read.schema(schema).parquet(path).select(key)
        # Keys normally grow batch by batch: comparing the ranges (one pruned
        # column each) settles that without joining the batch to the table.
        low = ordered.agg(F.min(key)).first()[0]
        high = existing.agg(F.max(key)).first()[0]
        if low is not None and high is not None and low <= high:
            clash = ordered.select(key).join(existing, key, "left_semi").limit(1).count()
            if clash:
                raise BatchRejected(f"{key} values already in the table")
    ordered.write.mode("append").parquet(path)
    return read_table(spark, path, schema)
