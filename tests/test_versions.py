"""Tables kept as versions: what readers see while, after and in spite of writes."""

import os

import pytest
from pyspark.sql import functions as F, types as T
from tallyhouse.sources import versions
from tallyhouse.sources.tables import read_replaced, replace_table
from tallyhouse.sources.versions import VersionConflict, VersionedTables

ONE = T.StructType([T.StructField("id", T.LongType())])


def ids(df):
    return sorted(r.id for r in df.collect())


def add(store, *values):
    base = store.latest()
    rows = store.spark.createDataFrame([(v,) for v in values], ONE).coalesce(1)
    return store.commit(base, {"t": store.extended(base, "t", rows)}, {"top": max(values)})


def parquet_files(folder):
    return {os.path.join(top, f) for top, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_many_small_additions_leave_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "FANOUT", 3)
    store = VersionedTables(spark, scratch)
    for i in range(3 ** 3 + 2):
        version = add(store, i)
    assert len(version.tables["t"]) == 3 and version.notes == {"top": i}  # one of all but two, and those
    assert ids(store.read("t", ONE)) == list(range(i + 1))
    assert len(store.read("t", ONE).inputFiles()) < 6
    assert ids(store.read("t", ONE, store.get(10))) == list(range(10))


def test_restored_version_is_continued(spark, scratch):
    store = VersionedTables(spark, scratch)
    for i in range(3):
        add(store, i)
    assert store.restore(1).number == 4
    add(store, 9)
    assert ids(store.read("t", ONE)) == [0, 9]
    before = parquet_files(scratch)
    assert store.remove_old(keep=1) == []
    assert store.numbers() == [5] and ids(store.read("t", ONE)) == [0, 9]
    assert parquet_files(scratch) < before
    # Another run deletes nothing that it didn't make, but tells what is left.
    add(store, 10)
    later = VersionedTables(spark, scratch)
    assert later.remove_old(keep=1) == ["_versions/000000005.json"] and later.numbers() == [5, 6]


def test_of_two_writers_one_fails(spark, scratch):
    first, second = VersionedTables(spark, scratch), VersionedTables(spark, scratch)
    base = second.latest()
    add(first, 1)
    with pytest.raises(VersionConflict):
        second.commit(base, {"t": []}, {})
    assert ids(first.read("t", ONE)) == [1]


def test_a_failed_write_leaves_the_earlier_table(spark, scratch):
    replace_table(spark.range(5), scratch, ONE)
    files = parquet_files(scratch)
    broken = spark.range(0, 1000, 1, 4).select(
        F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, scratch, ONE)
    assert ids(read_replaced(spark, scratch, ONE)) == [0, 1, 2, 3, 4]
    assert parquet_files(scratch) == files
