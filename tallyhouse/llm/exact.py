"""Exact deduplication by radix partitioning from the first byte on.

Documents are split by successive runs of bytes, first those at the front.  A
group that is down to one document is done, and so is a group whose texts have
ended: its members were equal in every byte.  No digest decides equality.

Each round counts the documents per group and next run of bytes (combined
before the shuffle, so a group of copies of any size arrives as a few rows) and
keeps the rest of the text only of documents that still have company.  Runs
grow from round to round, so a text of b bytes takes about log(b) rounds, and
after the first rounds little but true copies is left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import materialize, table_path

FIRST_BYTES = 64
GROWTH = 8
MOST_BYTES = 1 << 20


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of two or more documents with equal normalised texts.

    Returns ``key``, ``keep`` (the largest key of the group) and ``size``, one
    row per document that has a copy.  Null texts count as empty; repeated rows
    count as copies of each other.  Other columns are ignored.
    """
    rest = docs.select(F.col(key).alias("id"), F.lit(0).cast("long").alias("group"),
                       F.encode(normalised(F.col(text)), "UTF-8").alias("rest"))
    done, width = [], FIRST_BYTES
    while True:
        digit = F.substring("rest", 1, width)
        # The largest id names the next group: it is unique among the open ones.
        sizes = (rest.groupBy("group", digit.alias("digit"))
                 .agg(F.max("id").alias("next"), F.count(F.lit(1)).alias("size"))
                 .where("size > 1"))
        split = materialize(
            rest.withColumn("digit", digit).join(sizes, ["group", "digit"])
            .select("id", F.col("next").alias("group"), "size",
                    (F.octet_length("digit") < width).alias("ended"),
                    F.expr(f"substring(rest, {width + 1})").alias("rest")))
        done.append(split.where("ended").select(F.col("id").alias(key), F.col("group").alias("keep"),
                                                "size"))
        rest = split.where("not ended").select("id", "group", "rest")
        if rest.isEmpty():
            break
        width = min(width * GROWTH, MOST_BYTES)
    groups = done[0]
    for more in done[1:]:
        groups = groups.unionAll(more)
    return groups


def with_copies(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Expects ``doc_id`` and ``text``; other columns are ignored.  Of equal texts
    the largest ``doc_id`` stays.  Returns doc_id, keep_id, group_size, kept and
    text_sha256, the digest of the normalised text, which only serves as output.
    """
    copies = copy_groups(docs).select("doc_id", "keep", "size").distinct()
    return (docs.select("doc_id", F.sha2(F.encode(normalised(F.col("text")), "UTF-8"), 256)
                        .alias("text_sha256"))
            .join(copies, "doc_id", "left")
            .select("doc_id", F.coalesce("keep", "doc_id").alias("keep_id"),
                    F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
                    (F.coalesce("keep", "doc_id") == F.col("doc_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that another document of equal text replaces.

    Needs a ``doc_id`` of its own for every document; all columns are kept.
    """
    gone = copy_groups(docs).where("doc_id <> keep").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies in the table ``documents``; see ``with_copies``."""
    return with_copies(spark.read.parquet(table_path(folder, "documents")))
