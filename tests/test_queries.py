"""Query laws and approximation bounds on the smallest real tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_laws(spark, folder):
    total = jobs.load_salestxn(spark, folder).agg(F.sum("amount")).first()[0]
    assert jobs.build_product_facts(spark, folder).agg(F.sum("totalSold")).first()[0] == total
    assert jobs.build_rep_facts(spark, folder).agg(F.sum("totalSold")).first()[0] == total
    assert all(r.balanced for r in jobs.reconcile_fact_totals(spark, folder).collect())
    monthly = jobs.running_monthly_totals(spark, folder).collect()
    assert monthly[-1].cumulative == total
    rollup = jobs.sales_rollup_calendar(spark, folder).collect()
    for level in ("month", "quarter", "year", "all"):
        assert sum(r.total_sold for r in rollup if r.level == level) == total
    cube = jobs.sales_cube_territory_product(spark, folder).collect()
    assert [r.total_sold for r in cube if r.grouping_id == 7] == [total]


def test_rank_one_is_best_seller(spark, folder):
    shares = jobs.product_share_of_year(spark, folder).where("rank = 1").collect()
    for r in shares:
        best = jobs.best_selling_product(spark, folder, r.year).first()
        assert (best.prodName, best.total_sold) == (r.prodName, r.total_sold)


def test_top_reps_per_year_counts(spark, folder):
    top = jobs.top_reps_per_year(spark, folder, 3).collect()
    per_year = defaultdict(list)
    for r in top:
        per_year[r.year].append(r.rank)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in per_year.values())


def test_members_and_rejects(spark, folder):
    t_products = jobs.load_products(spark, folder).count()
    t_customers = jobs.load_customers(spark, folder).count()
    per_file = jobs.new_members_per_batch(spark, folder).orderBy("seq").collect()
    assert sum(r.new_products for r in per_file) == t_products
    assert sum(r.new_customers for r in per_file) == t_customers
    for a, b in zip(per_file, per_file[1:]):
        assert b.first_txnID == a.last_txnID + 1
    first_seen = jobs.distinct_first_seen(spark, folder, "prod").orderBy("seq").collect()
    assert [r.seq for r in first_seen] == list(range(1, len(first_seen) + 1))


def test_approx_distinct_bounds(spark, folder):
    est = {(r.prodName, r.year): r.customers_est
           for r in jobs.approx_distinct_customers(spark, folder).collect()}
    w = jobs.build_sales_calendar(spark, folder).join(
        jobs.load_products(spark, folder).withColumnRenamed("prod", "prodName"), "prodID")
    exact = {(r.prodName, r.year): r.n for r in
             w.groupBy("prodName", "year").agg(F.count_distinct("custID").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 10:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.15 * n


def test_approx_quantile_ranks(spark, folder):
    w = jobs.build_sales_calendar(spark, folder).join(
        jobs.load_products(spark, folder).withColumnRenamed("prod", "prodName"), "prodID")
    amounts = defaultdict(list)
    for r in w.select("prodName", "year", "amount").collect():
        amounts[(r.prodName, r.year)].append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        vals = sorted(amounts[(r.prodName, r.year)])
        n = len(vals)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (r, q)


def test_heavy_customers(spark, folder):
    got = {(r.year, r.custID) for r in jobs.approx_heavy_customers(spark, folder).collect()}
    cal = jobs.build_sales_calendar(spark, folder)
    per = defaultdict(int)
    tot = defaultdict(int)
    for r in cal.select("year", "custID", "amount").collect():
        per[(r.year, r.custID)] += r.amount
        tot[r.year] += r.amount
    for k, v in per.items():
        share = v / tot[k[0]]
        if share >= 0.01:
            assert k in got
        if share < 0.009:
            assert k not in got


def test_single_operations(spark, folder):
    from pyspark.sql import functions as F
    records = jobs.union_batches(spark, folder)
    accepted = jobs.load_salestxn(spark, folder).count()
    ids = sorted(r.txnID for r in jobs.assign_transaction_ids(spark, folder).collect())
    assert ids == list(range(1, accepted + 1))
    assert records.count() >= accepted
    assert jobs.fill_null_measure(spark, folder).count() == jobs.load_products(spark, folder).count()
    keys = {r.table_name: r.max_key for r in jobs.max_key_or_zero(spark, folder).collect()}
    assert keys["salestxn"] == accepted
    pos = [r.position for r in jobs.sort_multi_key(spark, folder).collect()]
    assert pos == list(range(1, len(pos) + 1))
    top = jobs.top_k(spark, folder, 3).collect()
    assert [r.total_sold for r in top] == sorted((r.total_sold for r in top), reverse=True)
    new = jobs.anti_join_new_members(spark, folder, 3)
    assert new.where(F.col("member").isin("prod", "cust")).count() == new.count()
