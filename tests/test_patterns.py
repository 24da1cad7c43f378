"""Buying patterns and merged names against plain-Python statements over the small
tables and the odd copy."""

import os
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from tallyhouse import jobs
from tallyhouse.functions.text import fold_name

from brute_force import parse_int


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def sales(spark, folder):
    return jobs.load_salestxn(spark, folder).collect()


@pytest.fixture(scope="module")
def customers(spark, folder):
    return {r.custID: r for r in jobs.load_customers(spark, folder).collect()}


@pytest.fixture(scope="module")
def products(spark, folder):
    return {r.prodID: r.prod for r in jobs.load_products(spark, folder).collect()}


def test_customer_retention(spark, folder, sales):
    def quarter(day):
        return day.year * 4 + (day.month - 1) // 3

    first, bought, sold = {}, defaultdict(set), Counter()
    for t in sales:
        first[t.custID] = min(first.get(t.custID, 10**6), quarter(t.date))
    for t in sales:
        cell = first[t.custID], quarter(t.date) - first[t.custID]
        bought[cell].add(t.custID)
        sold[cell] += t.amount
    last = max(quarter(t.date) for t in sales)
    want = {(q, n): (len(bought[q, 0]), len(bought[q, n]), sold[q, n], len(bought[q, n]) / len(bought[q, 0]))
            for q in set(first.values()) for n in range(last - q + 1)}
    got = {(quarter(r.cohort_start), r.quarters_since): tuple(r[2:])
           for r in jobs.customer_retention(spark, folder).collect()}
    assert got == want


def test_products_bought_together(spark, folder, sales, products):
    baskets = defaultdict(set)
    for t in sales:
        if t.amount >= 0:
            baskets[t.custID, t.date.year, t.date.month].add(t.prodID)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    got = jobs.products_bought_together(spark, folder).collect()
    assert {(r.prodID_a, r.prodID_b): r.baskets for r in got} == dict(two)
    for r in got:
        assert (r.prod_a, r.prod_b) == (products[r.prodID_a], products[r.prodID_b])
        assert (r.baskets_a, r.baskets_b) == (one[r.prodID_a], one[r.prodID_b])
        assert r.lift == pytest.approx(r.baskets * len(baskets) / (r.baskets_a * r.baskets_b))


def test_unusual_prices(spark, folder, sales, products):
    prices = defaultdict(list)
    counting = [t for t in sales if t.qty > 0 and t.amount > 0]
    for t in counting:
        prices[t.prodID, t.date.year].append(t.amount / t.qty)
    usual = {k: median(v) for k, v in prices.items()}
    want = {}
    for t in counting:
        price, normal = t.amount / t.qty, usual[t.prodID, t.date.year]
        if price >= 2 * normal or price <= normal / 2:
            want[t.txnID] = (t.prodID, products[t.prodID], t.date, t.qty, t.amount, price, normal)
    got = {r.txnID: tuple(r[1:]) for r in jobs.unusual_prices(spark, folder).collect()}
    assert want and got == want


def test_rep_cross_territory_share(spark, folder, sales, customers):
    reps = {r.repID: r for r in jobs.load_reps(spark, folder).collect()}
    counted = [(reps[rep], t, fold_name(customers[t.custID].country)) for t in sales
               if (rep := parse_int(t.repID)) in reps and customers[t.custID].country is not None]
    area, part = Counter(), Counter()
    for rep, t, region in counted:
        area[fold_name(rep.territory)] += t.amount
        part[fold_name(rep.territory), region] += t.amount
    total, outside = Counter(), Counter()
    for rep, t, region in counted:
        place = fold_name(rep.territory)
        total[rep.repID, t.date.year] += t.amount
        outside[rep.repID, t.date.year] += t.amount * (part[place, region] < 0.05 * area[place])
    got = jobs.rep_cross_territory_share(spark, folder).collect()
    assert {(r.repID, r.year): (r.total, r.outside) for r in got} == {k: (total[k], outside[k]) for k in total}
    for r in got:
        assert r.outside_share == (r.outside / r.total if r.total else None)
        assert (r.firstName, r.territory) == (reps[r.repID].firstName, reps[r.repID].territory)


def test_merged_name_variants(spark, folder, sales, customers, products, scratch):
    def merged(names):
        first = {}
        for key in sorted(names):
            first.setdefault(fold_name(names[key]), key)
        return {key: first[fold_name(name)] for key, name in names.items()}

    prod, cust = merged(products), merged({k: r.cust for k, r in customers.items()})
    got = jobs.merge_name_variants(spark, folder, scratch).collect()
    assert sorted(map(tuple, got)) == sorted(
        ((t.txnID, prod[t.prodID], cust[t.custID], parse_int(t.repID), t.date, t.qty, t.amount)
         for t in sales), key=lambda r: r[0])
    kept = {r.custID: r for r in spark.read.parquet(f"{scratch}/customers").collect()}
    assert {k: r.cust for k, r in kept.items()} == {k: customers[k].cust for k in set(cust.values())}
    country = {}
    by_name = {r.cust: k for k, r in customers.items()}
    from tallyhouse.plans.catalog import normalized
    records = normalized(spark, folder)[1].accepted.where("country IS NOT NULL")
    for r in records.select("txnID", "cust", "country").orderBy("txnID").collect():
        country.setdefault(cust[by_name[r.cust]], r.country)
    assert {k: r.country for k, r in kept.items()} == {k: country.get(k) for k in kept}
    assert {r.prodID for r in spark.read.parquet(f"{scratch}/products").collect()} == set(prod.values())
