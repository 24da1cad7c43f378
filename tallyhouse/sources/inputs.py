"""Readers for the raw inputs: roster documents, batch documents and the
shredded feed.  Each is a Parquet table read with its declared schema, so
column pruning and filters reach the scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..config import table_path


@dataclass(frozen=True)
class RawInputs:
    rep_xml: DataFrame
    txn_xml: DataFrame
    txn_feed: DataFrame


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DOCUMENT).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(path)


def read_inputs(spark: SparkSession, folder: str) -> RawInputs:
    """The three raw tables of an input folder (``rep_xml``, ``txn_xml``, ``txn_feed``)."""
    return RawInputs(read_documents(spark, table_path(folder, "rep_xml")),
                     read_documents(spark, table_path(folder, "txn_xml")),
                     read_feed(spark, table_path(folder, "txn_feed")))
