"""Plain-Python statements of the feed audits, over the output of
``brute_force.load``."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

import brute_force

REASONS = [("missing_prod", lambda r: r["prod"] is None),
           ("missing_cust", lambda r: r["cust"] is None),
           ("missing_rep_id", lambda r: r["rep_id"] is None),
           ("bad_date", lambda r: r["parsed_date"] is None),
           ("bad_qty", lambda r: r["qty_value"] is None),
           ("bad_amount", lambda r: r["amount_value"] is None)]


def invalid_records(records):
    out = {}
    for r in records:
        if not r["accepted"]:
            out[(r["src_file"], r["src_pos"])] = next(n for n, f in REASONS if f(r))
    return out


def distinct_first_seen(records, field):
    first, counts = {}, Counter()
    for r in records:  # already in source order
        v = r[field]
        if v is None:
            continue
        counts[v] += 1
        if v not in first:
            first[v] = (len(first) + 1, r["src_file"], r["src_pos"])
    return {k: (*v, counts[k]) for k, v in first.items()}


def customer_country_conflicts(records, customers):
    texts = defaultdict(Counter)
    for r in records:
        if r["accepted"] and r["country"] is not None:
            texts[r["cust"]][r["country"]] += 1
    kept = {c["cust"]: (c["custID"], c["country"]) for c in customers}
    out = {}
    for cust, cnt in texts.items():
        if len(cnt) >= 2:
            cid, country = kept[cust]
            other = sum(n for t, n in cnt.items() if t != country)
            out[cid] = (cust, country, sorted(cnt), other)
    return out


def duplicate_transactions(records, salestxn):
    src = {r["txnID"]: r["src_file"] for r in records if r["accepted"]}
    groups = defaultdict(list)
    for t in salestxn:
        groups[(t["prodID"], t["custID"], t["repID"], t["date"], t["qty"], t["amount"])].append(
            t["txnID"])
    return {k: (len(v), min(v), max(v), len({src[i] for i in v}) == 1)
            for k, v in groups.items() if len(v) >= 2}


def late_records(records):
    out = {}
    for r in records:
        if not r["accepted"]:
            continue
        m = re.search(r"sales_txn_([0-9]{8})", r["src_file"])
        if not m:
            continue
        try:
            start = date(int(m.group(1)[:4]), int(m.group(1)[4:6]), int(m.group(1)[6:]))
        except ValueError:
            continue
        if r["parsed_date"] < start:
            out[(r["src_file"], r["src_pos"])] = (r["txnID"], (start - r["parsed_date"]).days)
    return out


def rep_id_variants(salestxn):
    texts = defaultdict(Counter)
    for t in salestxn:
        n = brute_force.parse_int(t["repID"])
        if n is not None:
            texts[n][t["repID"]] += 1
    return {n: (sorted(c), sum(c.values())) for n, c in texts.items() if len(c) >= 2}


def batch_file_summary(records, feed_rows):
    raw = Counter(r["src_file"] for r in feed_rows)
    per = {}
    for r in records:
        key = r["src_file"]
        p = per.setdefault(key, {"records": 0, "accepted": 0, "dates": [], "amount": 0,
                                 "xml": "src_pos" in r and key not in raw})
        p["records"] += 1
        if r["accepted"]:
            p["accepted"] += 1
            p["dates"].append(r["parsed_date"])
            p["amount"] += r["amount_value"]
    out = {}
    for f, p in per.items():
        out[f] = (p["records"], p["accepted"], p["records"] - p["accepted"],
                  raw.get(f, p["records"]) - p["records"],
                  min(p["dates"]) if p["dates"] else None,
                  max(p["dates"]) if p["dates"] else None,
                  p["amount"] if p["dates"] else None)
    return out


def new_members_per_batch(records):
    seen_p, seen_c, per = set(), set(), {}
    for r in records:
        if not r["accepted"]:
            continue
        p = per.setdefault(r["src_file"], [0, 0, 0, r["txnID"], r["txnID"]])
        p[0] += 1
        p[4] = r["txnID"]
        if r["prod"] not in seen_p:
            seen_p.add(r["prod"])
            p[1] += 1
        if r["cust"] not in seen_c:
            seen_c.add(r["cust"])
            p[2] += 1
    return {f: tuple(v) for f, v in per.items()}


def parse_counts(records, field, rule):
    counts = Counter(r[field] for r in records if r[field] is not None)
    return {k: (rule(k), n) for k, n in counts.items()}
