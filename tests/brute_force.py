"""A plain-Python statement of the load rules, used as the expected answer
for small inputs.  Slow on purpose: every record is handled one by one."""

from __future__ import annotations

import fnmatch
import re
import xml.etree.ElementTree as ET
from datetime import date
from decimal import Decimal, InvalidOperation

FIELDS = ["date", "cust", "prod", "qty", "amount", "country", "rep_id"]
_NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_DATE = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])")


def parse_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not _NUM.match(t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not (Decimal(-2147483649) < d < Decimal(2147483648)):
        return None
    return int(d)  # int() of a Decimal truncates toward zero


def parse_date(text):
    if text is None:
        return None
    m = _DATE.match(text)
    if not m:
        return None
    mo, d, y = (int(g) for g in m.groups())
    try:
        return date(y, mo, d)
    except ValueError:
        return None


def xml_records(docs):
    """(src_file, src_pos, fields...) of matching documents, document order.
    ``docs`` holds (name, content) or (name, content, modified_at)."""
    out = []
    for name, content, *modified in docs:
        if not fnmatch.fnmatchcase(name, "sales_txn_*.xml"):
            continue
        root = ET.fromstring(content)
        for pos, rec in enumerate([c for c in root], start=1):
            row = {"src_file": name, "src_pos": pos,
                   "modified_at": modified[0] if modified else None}
            for tag, col in zip(["date", "cust", "prod", "qty", "amount", "country", "repID"],
                                FIELDS):
                el = rec.find(tag)
                row[col] = None if el is None else (el.text or "")
            out.append(row)
    return out


def load(feed_rows, docs, arrival_order=False):
    """Returns (records, products, customers, salestxn) as lists of dicts.

    Records are taken in source order (file name, position), or with
    ``arrival_order`` in (file modification time, file name, position)."""
    seen = {}
    for r in feed_rows:
        row = {k: r[k] for k in ["src_file", "src_pos"] + FIELDS}
        row["modified_at"] = r.get("file_modified")
        seen[(r["src_file"], r["src_pos"])] = row
    records = list(seen.values()) + xml_records(docs)
    if arrival_order:
        records.sort(key=lambda r: (r["modified_at"], r["src_file"], r["src_pos"]))
    else:
        records.sort(key=lambda r: (r["src_file"], r["src_pos"]))
    products, customers, countries, salestxn = {}, {}, {}, []
    for r in records:
        r["parsed_date"] = parse_date(r["date"])
        r["qty_value"] = parse_int(r["qty"])
        r["amount_value"] = parse_int(r["amount"])
        r["accepted"] = (r["prod"] is not None and r["cust"] is not None
                         and r["rep_id"] is not None and r["parsed_date"] is not None
                         and r["qty_value"] is not None and r["amount_value"] is not None)
        if not r["accepted"]:
            continue
        products.setdefault(r["prod"], len(products) + 1)
        customers.setdefault(r["cust"], len(customers) + 1)
        if countries.get(r["cust"]) is None and r["country"] is not None:
            countries[r["cust"]] = r["country"]
        countries.setdefault(r["cust"], None)
        r["txnID"] = len(salestxn) + 1
        salestxn.append({"txnID": len(salestxn) + 1, "prodID": products[r["prod"]],
                         "custID": customers[r["cust"]], "repID": r["rep_id"],
                         "date": r["parsed_date"], "qty": r["qty_value"],
                         "amount": r["amount_value"]})
    prod_rows = [{"prodID": v, "prod": k} for k, v in products.items()]
    cust_rows = [{"custID": v, "cust": k, "country": countries[k]} for k, v in customers.items()]
    return records, prod_rows, cust_rows, salestxn
