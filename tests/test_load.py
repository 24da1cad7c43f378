"""The load against the plain-Python statement of its rules, on the small
real tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pandas as pd
import pytest

from tallyhouse.plans.load import build_normalized
from tallyhouse.sources.inputs import read_inputs

import brute_force


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    feed = pd.read_parquet(os.path.join(folder, "txn_feed.parquet"))
    docs = pd.read_parquet(os.path.join(folder, "txn_xml.parquet"))
    feed = feed.astype(object).where(feed.notna(), None)
    expected = brute_force.load(feed.to_dict("records"),
                                list(zip(docs.file_name, docs.content)))
    return build_normalized(read_inputs(spark, folder)), expected


def test_products(loaded):
    t, (_, products, _, _) = loaded
    got = sorted((r.prodID, r.prod) for r in t.products.collect())
    assert got == sorted((p["prodID"], p["prod"]) for p in products)


def test_customers(loaded):
    t, (_, _, customers, _) = loaded
    got = sorted((r.custID, r.cust, r.country) for r in t.customers.collect())
    assert got == sorted((c["custID"], c["cust"], c["country"]) for c in customers)


def test_salestxn(loaded):
    t, (_, _, _, salestxn) = loaded
    cols = ["txnID", "prodID", "custID", "repID", "date", "qty", "amount"]
    got = sorted(tuple(r) for r in t.salestxn.select(*cols).collect())
    assert got == sorted(tuple(s[c] for c in cols) for s in salestxn)


def test_rejects_partition_the_records(loaded):
    t, (records, _, _, salestxn) = loaded
    rejected = t.rejects.count()
    assert rejected + t.salestxn.count() == len(records)
    assert rejected == sum(1 for r in records if not r["accepted"])


def test_key_lookup_without_broadcasts(spark, loaded):
    from tallyhouse.plans.load import resolve_keys
    t, _ = loaded
    cols = ["txnID", "prodID", "custID", "repID", "date", "qty", "amount"]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = resolve_keys(t.accepted, t.products, t.customers).select(*cols)
        rows = sorted(tuple(r) for r in shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == sorted(tuple(r) for r in t.salestxn.select(*cols).collect())
