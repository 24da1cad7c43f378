"""Structured Streaming jobs over the landing zone.

Each job keeps its progress in a checkpoint folder, so a restart resumes
with the next unprocessed landed file and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..config import materialize, temporary_stage
from ..plans.incremental import IncrementalState
from ..plans.records import with_parsed
from ..sources.tables import replace_table
from ..sources.versions import VersionedTables
from ..sources.xml import require_well_formed
from .landing import arrival_order, landed_records, read_landing

# Opens a landing folder as a stream: read_landing or read_xml_landing.
Reader = Callable[[SparkSession, str, int | None], DataFrame]


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true"}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside the block keep their state on the executors' disks, not in memory."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# ---------------------------------------------------------------- ingest

def ingest_stream(spark: SparkSession, landing: str, tables: str, checkpoint: str,
                  files_per_trigger: int | None = None, read: Reader = read_landing) -> DataFrame:
    """Extend products, customers and salestxn (and rejects) under ``tables``
    with every landed batch file, numbering in arrival order; a file already
    ingested is ignored when it lands again.  Returns salestxn."""
    state = IncrementalState(spark, tables)

    def process(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        docs = batch.where(F.col("kind") == "xml").select(
            F.col("src_file").alias("file_name"), "content")
        require_well_formed(docs.where(F.col("file_name").rlike(r"^sales_txn_.*\.xml$")),
                            "transaction batch")
        records = with_parsed(landed_records(batch).distinct())
        state.apply(records, order=arrival_order())
        batch.unpersist()

    _run(read(spark, landing, files_per_trigger).writeStream.foreachBatch(process),
         checkpoint)
    return state.transactions()


# ---------------------------------------------------------------- totals by file

_FILES = T.StructType([T.StructField("src_file", T.StringType())])


def _total_new_files(landed: DataFrame, out: str, checkpoint: str,
                     total: Callable[[DataFrame, date | None], DataFrame],
                     schema: T.StructType) -> DataFrame:
    """Apply ``total`` to the accepted records of each micro-batch and return all it gave.

    ``total`` also gets the latest sale date of earlier micro-batches.  Each micro-batch makes
    one version of its results and of the list of files taken, so what a stopped run left
    unfinished is not read, and its files are taken anew.  A listed file adds nothing when it
    lands again, also under a new checkpoint.
    """
    spark = landed.sparkSession
    store = VersionedTables(spark, out)

    def process(batch: DataFrame, epoch: int) -> None:
        base = store.latest()
        with temporary_stage(spark):
            records = materialize(
                with_parsed(landed_records(batch)).where("accepted")
                .select("src_file", "src_pos", "source", "modified_at", "parsed_date", "amount_value")
                .distinct().join(store.read("files", _FILES, base), "src_file", "left_anti"))
            newest = records.agg(F.max("parsed_date")).first()[0]
            if newest is None:  # an accepted record has a date
                return
            last = base.notes.get("last_sale") and date.fromisoformat(base.notes["last_sale"])
            tables = {"parts": store.extended(base, "parts", total(records, last)),
                      "files": store.extended(base, "files", records.select("src_file").distinct())}
            store.commit(base, tables, {"last_sale": str(max(newest, last or newest))})

    _run(landed.writeStream.foreachBatch(process), checkpoint)
    return store.read("parts", schema)


# ---------------------------------------------------------------- monthly totals

MONTHLY = T.StructType([T.StructField("year", T.IntegerType()),
                        T.StructField("month", T.IntegerType()),
                        T.StructField("txns", T.LongType()),
                        T.StructField("totalSold", T.LongType())])


def monthly_totals_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_trigger: int | None = None, read: Reader = read_landing) -> DataFrame:
    """Per (year, month) of the sale date: accepted records and their amount, with
    the files landed since the last run added.  Files and rows that land again add
    nothing, and late sales land in their own month.  The totals are stored as
    ``out/totals``."""

    def total(records: DataFrame, last_sale: date | None) -> DataFrame:
        return (records.groupBy(F.year("parsed_date").alias("year"), F.month("parsed_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("txns"),
                     F.sum(F.col("amount_value").cast("long")).alias("totalSold")))

    parts = _total_new_files(read(spark, landing, files_per_trigger), out, checkpoint, total, MONTHLY)
    totals = parts.groupBy("year", "month").agg(F.sum("txns").alias("txns"),
                                                F.sum("totalSold").alias("totalSold"))
    return replace_table(totals, f"{out}/totals", MONTHLY).orderBy("year", "month")


# ---------------------------------------------------------------- de-duplication

def dedup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Feed records emitted once per (src_file, src_pos), however late a copy
    lands; the state keeps every identity seen, on disk as it only grows."""
    feed = read_landing(spark, landing, files_per_trigger).where(F.col("kind") == "feed")
    firsts = (feed.dropDuplicates(["src_file", "src_pos"])
              .select("src_file", "src_pos", F.col("modified_at").alias("file_modified"),
                      "date", "cust", "prod", "qty", "amount", "country", "rep_id"))
    with _state_on_disk(spark):
        _run(firsts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- daily totals with cutoff

DAILY = T.StructType([T.StructField("date", T.DateType()),
                      T.StructField("kept_txns", T.LongType()),
                      T.StructField("kept_total", T.LongType()),
                      T.StructField("dropped_txns", T.LongType())])


def daily_totals_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        delay_days: int = 35, files_per_trigger: int | None = None,
                        read: Reader = read_landing) -> DataFrame:
    """Daily totals of accepted records with a lateness cutoff: a file's
    records dated before (latest sale date of all earlier files - delay) are
    dropped and counted.  Files are taken in arrival order, also inside one
    micro-batch; a file that lands again is ignored."""

    def total(records: DataFrame, last_sale: date | None) -> DataFrame:
        per_file = records.groupBy("src_file").agg(F.min("modified_at").alias("arrived"),
                                                   F.max("parsed_date").alias("file_max"))
        earlier = Window.orderBy("arrived", "src_file").rowsBetween(
            Window.unboundedPreceding, -1)  # over the files of one micro-batch
        seen_max = F.greatest(F.max("file_max").over(earlier), F.lit(last_sale).cast("date"))
        cutoffs = per_file.select("src_file", F.date_sub(seen_max, delay_days).alias("cutoff"))
        marked = records.join(F.broadcast(cutoffs), "src_file").withColumn(
            "dropped", F.coalesce(F.col("parsed_date") < F.col("cutoff"), F.lit(False)))
        kept_amount = F.when(~F.col("dropped"), F.col("amount_value").cast("long")).otherwise(0)
        return (marked.groupBy(F.col("parsed_date").alias("date"))
                .agg(F.count_if(~F.col("dropped")).alias("kept_txns"),
                     F.sum(kept_amount).alias("kept_total"),
                     F.count_if("dropped").alias("dropped_txns")))

    parts = _total_new_files(read(spark, landing, files_per_trigger), out, checkpoint, total, DAILY)
    totals = parts.groupBy("date").agg(*[F.sum(c).alias(c) for c in DAILY.fieldNames()[1:]])
    return replace_table(totals, f"{out}/totals", DAILY).orderBy("date")
