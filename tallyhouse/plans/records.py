"""Source records of the load and the acceptance rules.

A source record is one distinct ``(src_file, src_pos)`` of the shredded feed
(identical redelivered rows count once) or one ``<txn>`` of a matching XML
batch document.  Source order is file name (binary), then position.  A record
is accepted when prod, cust and rep_id are present and date, qty and amount
parse; otherwise its first failing check is its reject reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.packing import packed, split, unpacked
from ..functions.parsing import parse_int, parse_us_date
from ..schemas import RECORD_FIELDS
from ..sources.inputs import RawInputs
from ..sources.xml import TXN_PATTERN, scan_transaction_documents

PLACE_COLUMNS = ["src_file", "src_pos", "source", "modified_at"]
RECORD_COLUMNS = PLACE_COLUMNS + RECORD_FIELDS
SORTED_ROWS = 500_000  # records that one task sorts in memory

# Checks in the order they are reported.
REJECT_REASONS = ["missing_prod", "missing_cust", "missing_rep_id", "bad_date", "bad_qty",
                  "bad_amount"]


def delivered_records(txn_feed: DataFrame) -> DataFrame:
    """The rows of the feed as records, redelivered copies included."""
    return (txn_feed.withColumnRenamed("file_modified", "modified_at")
            .withColumn("source", F.lit("feed"))
            .select(*RECORD_COLUMNS))


def with_packed_texts(records: DataFrame) -> DataFrame:
    """Records with their texts in one column, for a shuffle."""
    return records.select(*PLACE_COLUMNS, packed(RECORD_FIELDS).alias("texts"))


def with_texts(records: DataFrame) -> DataFrame:
    """The records that ``with_packed_texts`` was given."""
    texts = unpacked(F.col("texts"), RECORD_FIELDS)
    return (records.withColumn("texts", split("texts"))
            .select(*PLACE_COLUMNS, *[text.alias(name) for name, text in texts.items()]))


def feed_records(txn_feed: DataFrame) -> DataFrame:
    """Distinct feed records.  Rows equal in (src_file, src_pos) are identical
    copies, so a plain ``distinct`` (a hash aggregate that drops copies before
    the shuffle) keeps exactly one row per record."""
    return with_texts(with_packed_texts(delivered_records(txn_feed)).distinct())


def xml_records(txn_xml: DataFrame, pattern: str = TXN_PATTERN, others: int | None = None
                ) -> DataFrame:
    return (scan_transaction_documents(txn_xml, pattern, others)
            .withColumn("source", F.lit("xml"))
            .select(*RECORD_COLUMNS))


def source_records(raw: RawInputs, pattern: str = TXN_PATTERN, others: int | None = None
                   ) -> DataFrame:
    """All source records of the feed and the matching XML batches (``others`` as in
    ``scan_transaction_documents``)."""
    return feed_records(raw.txn_feed).unionByName(xml_records(raw.txn_xml, pattern, others))


def with_parsed(records: DataFrame) -> DataFrame:
    """Adds parsed_date, qty_value, amount_value, reason (null when accepted)
    and accepted."""
    parsed = records.withColumns({
        "parsed_date": parse_us_date("date"),
        "qty_value": parse_int("qty"),
        "amount_value": parse_int("amount"),
    })
    reason = (F.when(F.col("prod").isNull(), "missing_prod")
              .when(F.col("cust").isNull(), "missing_cust")
              .when(F.col("rep_id").isNull(), "missing_rep_id")
              .when(F.col("parsed_date").isNull(), "bad_date")
              .when(F.col("qty_value").isNull(), "bad_qty")
              .when(F.col("amount_value").isNull(), "bad_amount"))
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def source_order() -> list:
    return ["src_file", "src_pos", "source"]


def ordered_records(txn_feed: DataFrame, from_xml: DataFrame) -> DataFrame:
    """The records of the feed, each once, and those of the XML batches, with their parsed values.

    Partitions are ranges in source order.  Each has its accepted records first, in source order.
    Copies meet in the same range, so one shuffle serves to drop them and to sort.
    """
    delivered = delivered_records(txn_feed).unionByName(from_xml)
    ranges = delivered.count() // SORTED_ROWS
    # Of few records, adaptive execution makes a range for each core.
    many = [ranges] if ranges > delivered.sparkSession.sparkContext.defaultParallelism else []
    moved = with_packed_texts(delivered).repartitionByRange(*many, *source_order())
    parsed = (with_parsed(with_texts(moved))
              .withColumn("rejected", ~F.col("accepted")))
    others = [c for c in RECORD_COLUMNS if c not in source_order()]
    copies = Window.partitionBy("rejected", *source_order(), *others).orderBy("accepted")
    return (parsed.withColumn("copy", F.row_number().over(copies))
            .where("copy = 1 OR source = 'xml'").drop("copy", "rejected"))
