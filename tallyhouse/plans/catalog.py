"""Built tables of an input folder, kept for the life of a session.

The reports read stored fact tables, as a warehouse does; building the
normalized tables and the facts once per input folder and session lets every
report reuse them; a table that no report asks for is not built.  Everything cached is materialized (checkpointed when the
session has a checkpoint folder), so nothing is recomputed per report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import table_path, work_dir
from ..sources.inputs import RawInputs, read_inputs
from .load import NormalizedTables, build_normalized
from .publish import write_fact
from .warehouse import product_facts, rep_facts, sales_calendar


@dataclass
class Warehouse:
    raw: RawInputs
    tables: NormalizedTables
    calendar: DataFrame
    folder: str  # for the facts, which are stored when first used

    # Stored partitioned by year, so the reports' year filters prune files.
    @cached_property
    def product_facts(self) -> DataFrame:
        return write_fact("product_facts", product_facts(self.calendar, self.tables.products, self.tables.customers),
                          self.folder)

    @cached_property
    def rep_facts(self) -> DataFrame:
        return write_fact("rep_facts", rep_facts(self.calendar, self.tables.products, self.tables.reps), self.folder)


_NORMALIZED: dict = {}
_WAREHOUSE: dict = {}


def _key(spark: SparkSession, folder: str):
    return (spark.sparkContext.applicationId, folder.rstrip("/"))


def _version(spark: SparkSession, folder: str) -> frozenset:
    """Names and times of the input files; other files mean other tables."""
    files = set()
    for name in ("rep_xml", "txn_xml", "txn_feed"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files |= {(name, f.getPath().getName(), f.getModificationTime()) for f in fs.listStatus(path)}
    return frozenset(files)


def normalized(spark: SparkSession, folder: str) -> tuple[RawInputs, NormalizedTables]:
    """Raw inputs and normalized tables of ``folder`` (built on first use and
    whenever its files have changed)."""
    key, version = _key(spark, folder), _version(spark, folder)
    if key not in _NORMALIZED or _NORMALIZED[key][0] != version:
        raw = read_inputs(spark, folder)
        _NORMALIZED[key] = version, (raw, build_normalized(raw))
    return _NORMALIZED[key][1]


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Normalized tables, sales calendar and fact tables of ``folder``."""
    key = _key(spark, folder)
    raw, t = normalized(spark, folder)
    if key not in _WAREHOUSE or _WAREHOUSE[key].tables is not t:
        _WAREHOUSE[key] = Warehouse(raw, t, sales_calendar(t.salestxn), work_dir(spark, "facts"))
    return _WAREHOUSE[key]


def forget(spark: SparkSession, folder: str | None = None) -> None:
    """Drop cached tables (of one folder, or all) so the next use rebuilds them."""
    for cache in (_NORMALIZED, _WAREHOUSE):
        for k in list(cache):
            if folder is None or k == _key(spark, folder):
                del cache[k]
