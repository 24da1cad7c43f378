"""Physical plan checks: pruning, pushdown, partial top-k, no Python in the
load's hot path."""

import contextlib
import io
import os
from datetime import datetime

import pytest

from tallyhouse import jobs, schemas
from tallyhouse.config import materialize
from tallyhouse.operators.sequence import number_tagged, tagged, without_gaps
from tallyhouse.plans.load import resolve_keys
from tallyhouse.plans.records import delivered_records, ordered_records, source_records, with_parsed
from tallyhouse.sources.inputs import read_inputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_year_filter_prunes_fact_partitions(spark, folder):
    p = plan(jobs.quarterly_sales(spark, folder, 2020))
    assert "PartitionFilters: [isnotnull(year" in p and "= 2020)]" in p
    assert "ReadSchema: struct<quarter:string,totalSold:bigint>" in p


def test_top_k_per_year_limits_before_the_shuffle(spark, folder):
    text = plan(jobs.top_reps_per_year(spark, folder))
    assert text.count("WindowGroupLimit (") >= 2


def test_load_hot_path_has_no_python(spark, folder):
    raw = read_inputs(spark, folder)
    parsed = with_parsed(source_records(raw, others=0))
    p = plan(parsed)
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "from_xml" in p
    from tallyhouse.plans.catalog import normalized
    t = normalized(spark, folder)[1]
    keyed = plan(resolve_keys(t.accepted, t.products, t.customers))
    assert "Python" not in keyed


def test_one_shuffle_drops_copies_and_sorts_the_records(spark):
    # Made-up sales: a.xml 2 is delivered three times, a.xml 1 has no valid date.
    rows = [("b.xml", 1, "1/2/2020"), *3 * [("a.xml", 2, "1/2/2020")], ("a.xml", 1, "soon"), ("a.xml", 3, "1/3/2020")]
    feed = spark.createDataFrame([(f, n, datetime(2020, 2, 1), d, "C", "P", "1", "2", None, "7") for f, n, d in rows],
                                 schemas.FEED)
    xml = delivered_records(feed.limit(0))
    found = ordered_records(feed, xml)
    assert plan(found.where("source = 'feed'")).count("rangepartitioning") == 1
    assert "hashpartitioning" not in plan(found)
    stored = materialize(tagged(found))
    numbered = number_tagged(stored.where("accepted"), "txnID").orderBy("txnID")
    assert [(r.txnID, r.src_file, r.src_pos) for r in numbered.collect()] == [
        (1, "a.xml", 2), (2, "a.xml", 3), (3, "b.xml", 1)]
    assert [r.src_pos for r in stored.where("not accepted").collect()] == [1]


def test_reports_build_only_the_tables_they_read(spark, folder):
    from tallyhouse.plans import catalog
    catalog.forget(spark, folder)
    jobs.parse_sales_dates(spark, folder).collect()
    assert not {"transactions", "salestxn"} & set(vars(catalog.normalized(spark, folder)[1]))
    jobs.sales_by_territory_quarter(spark, folder).collect()
    built = vars(catalog.warehouse(spark, folder))
    assert "rep_facts" in built and "product_facts" not in built


def test_sales_are_looked_up_and_stored_without_their_places(spark, folder):
    from tallyhouse.plans.catalog import normalized
    stored = spark.read.parquet(*normalized(spark, folder)[1].salestxn.inputFiles())
    assert stored.columns == schemas.SALESTXN.fieldNames()


def test_many_records_are_sorted_in_many_ranges(spark, monkeypatch):
    from tallyhouse.plans import records
    monkeypatch.setattr(records, "SORTED_ROWS", 10)
    rows = [("a.xml", n, datetime(2020, 2, 1), "1/2/2020", "C", "P", "1", "2", None, "7") for n in range(400)]
    feed = spark.createDataFrame(rows, schemas.FEED)  # made-up sales
    found = plan(ordered_records(feed, delivered_records(feed.limit(0))))
    assert "REPARTITION_BY_NUM" in found and "concat_ws" in found


def test_feed_scan_prunes_columns(spark, folder):
    raw = read_inputs(spark, folder)
    p = plan(raw.txn_feed.groupBy("src_file").count())
    assert "ReadSchema: struct<src_file:string>" in p


def test_merging_names_moves_no_transactions(spark, folder):
    from tallyhouse.plans.catalog import normalized
    from tallyhouse.plans.variants import merge_name_variants
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        merged = plan(merge_name_variants(normalized(spark, folder)[1])[2])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in merged and "hashpartitioning" not in merged


def test_texts_of_the_feed_are_shuffled_as_one_column(spark, folder):
    from tallyhouse.plans.records import feed_records
    found = plan(feed_records(read_inputs(spark, folder).txn_feed))
    exchange = next(line for line in found.splitlines() if "hashpartitioning" in line)
    assert "texts" in exchange and "cust" not in exchange


def test_new_members_are_found_without_moving_every_record(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = plan(jobs.anti_join_new_members(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [part.split("\n\n")[0] for part in found.split(") Exchange\n")[1:]]
    assert exchanges and not any("src_file" in e for e in exchanges)


def test_stored_records_are_numbered_from_any_file_on(spark):
    stored = materialize(tagged(spark.range(0, 100, 1, 4)))
    later = number_tagged(stored.where("id >= 30 AND id < 80"), "n", start=7)
    assert [(r.id, r.n) for r in later.orderBy("id").collect()] == [(i, i - 22) for i in range(30, 80)]
    assert without_gaps(stored.where("id >= 30 AND id < 80"))
    assert not without_gaps(stored.where("id <> 40"))
