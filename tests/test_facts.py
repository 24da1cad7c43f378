"""Both fact tables against plain-Python group-bys of the brute-force load."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from tallyhouse.plans.load import build_normalized
from tallyhouse.plans.warehouse import product_facts, rep_facts, sales_calendar
from tallyhouse.sources.inputs import read_inputs

import brute_force


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    feed = pd.read_parquet(os.path.join(folder, "txn_feed.parquet"))
    docs = pd.read_parquet(os.path.join(folder, "txn_xml.parquet"))
    feed = feed.astype(object).where(feed.notna(), None)
    expected = brute_force.load(feed.to_dict("records"), list(zip(docs.file_name, docs.content)))
    t = build_normalized(read_inputs(spark, folder))
    cal = sales_calendar(t.salestxn)
    return t, cal, expected


def _multiset(rows):
    out = defaultdict(int)
    for r in rows:
        out[r] += 1
    return dict(out)


def test_product_facts(case):
    t, cal, (_, products, customers, salestxn) = case
    name = {p["prodID"]: p["prod"] for p in products}
    country = {c["custID"]: c["country"] for c in customers}
    sums = defaultdict(int)
    for s in salestxn:
        d = s["date"]
        sums[(s["prodID"], d.year, f"Q{(d.month + 2) // 3}", d.month, s["custID"])] += s["amount"]
    want = _multiset((p, name[p], y, q, m, country[c], v) for (p, y, q, m, c), v in sums.items())
    got = _multiset(tuple(r) for r in product_facts(cal, t.products, t.customers).collect())
    assert got == want


def test_rep_facts(case):
    t, cal, (_, products, _, salestxn) = case
    name = {p["prodID"]: p["prod"] for p in products}
    reps = {r.repID: (r.firstName, r.lastName, r.territory) for r in t.reps.collect()}
    sums = defaultdict(int)
    for s in salestxn:
        d = s["date"]
        sums[(s["repID"], d.year, f"Q{(d.month + 2) // 3}", d.month, s["prodID"])] += s["amount"]
    want = []
    for (text, y, q, m, p), v in sums.items():
        rid = brute_force.parse_int(text)
        names = reps.get(rid, (None, None, None))
        want.append((rid, *names, y, q, m, name[p], v))
    got = _multiset(tuple(r) for r in rep_facts(cal, t.products, t.reps).collect())
    assert got == _multiset(want)
