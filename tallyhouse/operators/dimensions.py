"""Dimension building blocks: first-seen members, gap-free keys and first value
per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .sequence import assign_sequence

def first_seen(records: DataFrame, name: str, order: str, extra: list[Column] = ()
               ) -> DataFrame:
    """Distinct non-null values of ``name`` with the smallest ``order`` value at
    which each first appears (``first_order``) and how many rows carry it.

    A partial (map-side) aggregate runs before the shuffle, so a hot name never
    sends all its rows to one task.
    """
    return (records.where(F.col(name).isNotNull())
            .groupBy(name)
            .agg(F.min(order).alias("first_order"), F.count(F.lit(1)).alias("rows"), *extra))


def first_value(value: str, order: str) -> Column:
    """Aggregate: the non-null ``value`` of the row with the smallest ``order``."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def assign_keys(members: DataFrame, key: str, start: int = 0, order: str = "first_order"
                ) -> DataFrame:
    """Number members start+1, start+2, ... without gaps by first appearance."""
    return assign_sequence(members, [order], key, start=start)


def max_key(table: DataFrame, key: str) -> int:
    """Highest key in use, or 0 for an empty table."""
    return int(table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])
