"""XML document queries and integrity reports against plain-Python
statements, on the small real tables and on the odd copy."""

import fnmatch
import os
import xml.etree.ElementTree as ET
import xml.parsers.expat

import pandas as pd
import pytest
from tallyhouse.sources import xml as X
from tallyhouse.sources.inputs import read_inputs

import brute_force


def _well_formed(text):
    p = xml.parsers.expat.ParserCreate()
    try:
        p.Parse(text, True)
        return True
    except xml.parsers.expat.ExpatError:
        return False


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    reps = pd.read_parquet(os.path.join(folder, "rep_xml.parquet"))
    docs = pd.read_parquet(os.path.join(folder, "txn_xml.parquet"))
    feed = pd.read_parquet(os.path.join(folder, "txn_feed.parquet"))
    feed = feed.astype(object).where(feed.notna(), None)
    return read_inputs(spark, folder), reps, docs, feed


def _roster_rows(reps):
    out = []
    for name, content in zip(reps.file_name, reps.content):
        for pos, el in enumerate(list(ET.fromstring(content)), start=1):
            vals = {}
            for tag in ("firstName", "lastName", "territory"):
                child = el.find(tag)
                vals[tag] = None if child is None else (child.text or "")
            out.append((name, pos, el.get("rID"), vals["firstName"], vals["lastName"],
                        vals["territory"]))
    return out


def test_scan_attributes(case):
    raw, reps, _, _ = case
    got = sorted(tuple(r) for r in X.scan_roster(raw.rep_xml).collect())
    assert got == sorted(_roster_rows(reps))


def test_descendants_and_siblings(case):
    raw, _, docs, _ = case
    matching = [(n, c) for n, c in zip(docs.file_name, docs.content)
                if fnmatch.fnmatchcase(n, "sales_txn_*.xml")]
    sel = X.select_documents(raw.txn_xml, X.TXN_PATTERN)
    got = sorted(tuple(r) for r in X.descendant_values(sel, "prod").collect())
    want = sorted((n, i, el.text or "")
                  for n, c in matching
                  for i, el in enumerate(ET.fromstring(c).iter("prod"), start=1))
    assert got == want
    pairs = sorted(tuple(r) for r in X.sibling_lookup(sel).collect())
    want_pairs = []
    for n, c in matching:
        i = 0
        for rec in ET.fromstring(c):
            kids = list(rec)
            for k, el in enumerate(kids):
                if el.tag == "cust":
                    i += 1
                    nxt = next((x for x in kids[k + 1:] if x.tag == "country"), None)
                    want_pairs.append((n, i, el.text or "",
                                       None if nxt is None else (nxt.text or "")))
    assert pairs == sorted(want_pairs)
