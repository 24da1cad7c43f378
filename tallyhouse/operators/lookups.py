"""Lookups in a table by a key that a large share of the rows may carry.

A shuffle sends all rows of one key to one task.  Here the few frequent keys are found
first and their rows meet a broadcast of the matching table rows, whose number is
bounded; only the others are matched by a shuffle, and rows that are done already are
dealt out evenly over its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SMALL_TABLE = 100_000  # rows; a table up to this size is broadcast whole
FREQUENT_KEYS = 1000   # bounds what is broadcast of a larger one
_TRACKED = 20         # keys that the sketch follows for each one wanted


def frequent_keys(rows: DataFrame, key: str, most: int = FREQUENT_KEYS) -> DataFrame:
    """The ``most`` most frequent values of ``key`` at most, from one pass with a
    frequent-items sketch of fixed size.  Null is never among them."""
    top = rows.agg(F.expr(f"approx_top_k(`{key}`, {most}, {most * _TRACKED})").alias("top"))
    return top.select(F.explode("top.item").alias(key)).where(F.col(key).isNotNull())


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str, frequent: DataFrame | None = None,
            small_table: int = SMALL_TABLE) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where its ``key`` has no such value.

    ``key`` must be unique in ``table``.  ``frequent`` holds the keys to match without a
    shuffle, at most ``FREQUENT_KEYS``; by default they are found from the rows.
    ``spread`` names a column with many values, by which rows that need no
    match are dealt out.
    """
    if table.limit(small_table + 1).count() <= small_table:
        return rows.join(F.broadcast(table), key, "left").select(
            *rows.columns, *[c for c in table.columns if c != key])
    frequent = frequent_keys(rows, key) if frequent is None else frequent
    values = [c for c in table.columns if c != key]
    keyed = table.select(F.col(key).alias("_key"), F.struct(*values).alias("_found"))
    top = keyed.join(F.broadcast(frequent.select(F.col(key).alias("_key"))), "_key", "left_semi")
    first = (rows.join(F.broadcast(top), F.col(key) == F.col("_key"), "left").drop("_key")
             .withColumnRenamed("_found", "_top"))
    done = F.col("_top").isNotNull() | F.col(key).isNull()
    # The second part keeps rows without an open key apart from each other.
    open_key = F.struct(F.when(~done, F.col(key)).alias("key"),
                        F.when(done, F.pmod(F.xxhash64(spread), F.lit(1 << 20)) + 1)
                        .otherwise(F.lit(0)).cast("long").alias("part"))
    rest = keyed.where(F.col("_key").isNotNull()).select(
        F.struct(F.col("_key").alias("key"), F.lit(0).cast("long").alias("part")).alias("_open"), "_found")
    joined = first.withColumn("_open", open_key).join(rest, "_open", "left")
    return joined.select(*rows.columns, *[F.coalesce(f"_top.{c}", f"_found.{c}").alias(c) for c in values])
