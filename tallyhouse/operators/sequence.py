"""Gap-free numbering of rows in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key (a distributed sort
that also splits a hot key range over many tasks), each row is tagged with
``monotonically_increasing_id()`` right after the sort, and the tagged rows are
materialized so the tags never change.  The per-partition row counts (one row
per partition, a bound set by the partition count, not by the data) give each
partition its starting offset; those offsets are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..config import materialize

_ROW_BITS = 33  # monotonically_increasing_id(): partition index above bit 33


def assign_sequence(df: DataFrame, order: list, name: str, start=0,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows start+1, start+2, ... in ``order``.

    ``order`` must be a total order (unique keys) for the numbering to be
    deterministic.  ``start`` is the key before the first one.  The sorted,
    tagged rows are materialized; the result adds the broadcast offsets to them.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count adaptive execution may merge small neighbouring
    # ranges, which keeps them in order.
    ranged = (df.repartitionByRange(num_partitions, *order_cols) if num_partitions
              else df.repartitionByRange(*order_cols))
    return number_tagged(materialize(tagged(ranged.sortWithinPartitions(*order_cols))), name, start)


def tagged(ordered: DataFrame) -> DataFrame:
    """Rows with a tag for ``number_tagged``.  They must be stored before they are numbered."""
    return ordered.withColumn("_seq_tag", F.monotonically_increasing_id())


def _tag_parts() -> tuple[Column, Column]:
    """The partition in which each row was tagged, and its place there."""
    return F.shiftright(F.col("_seq_tag"), _ROW_BITS), F.col("_seq_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def number_tagged(tagged: DataFrame, name: str, start=0) -> DataFrame:
    """Add ``name`` numbering stored rows by their tags.  Rows may be missing from either end of a
    partition, but not from among those that are numbered (see ``without_gaps``)."""
    part, row_in_part = _tag_parts()
    counts = tagged.groupBy(part.alias("_seq_part")).agg(F.count(F.lit(1)).alias("_seq_n"),
                                                         F.min(row_in_part).alias("_seq_first"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_part", (F.coalesce(F.sum("_seq_n").over(before), F.lit(0))
                                          - F.col("_seq_first")).alias("_seq_base"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_seq_part"))
            .withColumn(name, (F.lit(start) + F.col("_seq_base") + row_in_part + 1).cast("long"))
            .drop("_seq_tag", "_seq_part", "_seq_base"))


def without_gaps(tagged: DataFrame) -> bool:
    """Whether the rows of each partition were tagged one after the other."""
    part, row_in_part = _tag_parts()
    runs = tagged.groupBy(part).agg((F.max(row_in_part) - F.min(row_in_part) + 1 == F.count(F.lit(1))).alias("whole"))
    return runs.where("NOT whole").isEmpty()
