"""Running a job again: new files are added once, and replaced tables keep nothing old."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs, schemas
from tallyhouse.config import table_path
from tallyhouse.plans.load import build_reps
from tallyhouse.plans.warehouse import product_facts
from tallyhouse.sources import xml as X
from tallyhouse.sources.tables import replace_catalog_table, replace_table


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _folder_with(spark, source, target, keep):
    """A copy of an input folder with the batch files that ``keep`` selects."""
    spark.read.parquet(table_path(source, "rep_xml")).write.parquet(table_path(target, "rep_xml"))
    for name, column in (("txn_xml", "file_name"), ("txn_feed", "src_file")):
        (spark.read.parquet(table_path(source, name)).where(keep(F.col(column)))
         .write.parquet(table_path(target, name)))
    return target


def test_files_that_arrive_later_are_loaded_once(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    half = _folder_with(spark, source, f"{scratch}/half", lambda name: F.crc32(name) % 2 == 0)
    sale = ["repID", "date", "qty", "amount"]
    whole = jobs.load_salestxn(spark, source)
    first = jobs.load_incremental(spark, half, groups=2, out=f"{scratch}/tables")
    keys = {r.txnID for r in first.select("txnID").collect()}
    assert 0 < len(keys) < whole.count()
    both = jobs.load_incremental(spark, source, groups=2, out=f"{scratch}/tables")
    assert _rows(both, sale) == _rows(whole, sale)
    assert {r.txnID for r in both.select("txnID").collect()} == set(range(1, whole.count() + 1)) >= keys


def test_replacing_leaves_nothing_of_earlier_runs(spark, scratch):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    facts = spark.range(4).select(*(F.col("id").cast(f.dataType).alias(f.name) for f in schemas.REP_FACTS.fields))
    try:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        replace_table(facts, f"{scratch}/facts", schemas.REP_FACTS, ["year"])
        left = replace_table(facts.where("year = 2"), f"{scratch}/facts", schemas.REP_FACTS, ["year"])
        assert [r.year for r in left.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    other = spark.range(9).select("id", F.lit("x").alias("amount"))
    replace_catalog_table(other, "replaced_sales", other.schema, f"{scratch}/one")
    sales = spark.createDataFrame([(1, 2, 3, "4", dt.date(2020, 1, 1), 5, 6)], schemas.SALESTXN)
    table = replace_catalog_table(sales, "replaced_sales", schemas.SALESTXN, f"{scratch}/two")
    assert table.dtypes == sales.dtypes and table.collect() == sales.collect()
    spark.sql("DROP TABLE replaced_sales")


def test_named_table_holds_the_loaded_sales(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cols = schemas.SALESTXN.fieldNames()
    got = jobs.table_replace(spark, folder, table="named_sales")
    assert _rows(got, cols) == _rows(jobs.load_salestxn(spark, folder), cols) == _rows(spark.table("named_sales"), cols)
    spark.sql("DROP TABLE named_sales")


def test_texts_with_comments_and_other_children(spark):
    docs = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1), "<t><c>A<!--x-->B</c><c>C<![CDATA[D]]>&amp;</c><c/></t>")], schemas.DOCUMENT)
    assert [r.value for r in X.descendant_values(docs, "c").orderBy("ord").collect()] == ["AB", "CD&", ""]
    with pytest.raises(X.MalformedDocumentError):
        X.require_well_formed(docs.withColumn("content", F.lit("")), "batch")


def test_other_children_of_a_root_are_records_too(spark):
    when = dt.datetime(2020, 1, 1)
    batch = "<txns><head><date>a</date></head><txn><date>b</date><cust/></txn><!-- x --><txn/><end/></txns>"
    docs = spark.createDataFrame([("sales_txn_1.xml", when, batch),
                                  ("sales_txn_2.xml", when, "<txns><txn><date>c</date></txn></txns>")], schemas.DOCUMENT)
    got = X.scan_transaction_documents(docs).select("src_file", "src_pos", "date", "cust").collect()
    assert sorted(map(tuple, got)) == [("sales_txn_1.xml", 1, "a", None), ("sales_txn_1.xml", 2, "b", ""),
                                       ("sales_txn_1.xml", 3, None, None), ("sales_txn_1.xml", 4, None, None),
                                       ("sales_txn_2.xml", 1, "c", None)]
    assert {r.file_name: r.records for r in X.record_counts(docs).collect()} == {"sales_txn_1.xml": 4, "sales_txn_2.xml": 1}
    rep = '<rep rID="r07"><firstName>F</firstName><lastName>L</lastName><territory>T</territory></rep>'
    roster = spark.createDataFrame([("rep_roster.xml", when, f'<reps><manager rID="9"/>{rep}</reps>')], schemas.DOCUMENT)
    assert sorted(map(tuple, X.scan_roster(roster).collect())) == [
        ("rep_roster.xml", 1, "9", None, None, None), ("rep_roster.xml", 2, "r07", "F", "L", "T")]
    assert [tuple(r) for r in build_reps(roster).collect()] == [(7, "F", "L", "T")]
