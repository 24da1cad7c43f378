"""Analyses over the fact tables against pandas statements of the same
questions, on the smallest real tables."""

import math
import os

import pandas as pd
import pytest

from tallyhouse import jobs


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pf = jobs.build_product_facts(spark, folder).toPandas()
    rf = jobs.build_rep_facts(spark, folder).toPandas()
    return folder, pf, rf


def _rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA
                         or v is None else (round(v, 9) if isinstance(v, float) else v)
                         for v in r))
    return sorted(out, key=repr)


def _spark_rows(df, cols):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.select(*cols).collect()), key=repr)


def test_region_product_share(spark, facts):
    folder, pf, _ = facts
    g = pf.groupby(["region", "prodName", "year"], dropna=False)["totalSold"].sum().reset_index()
    tot = g.groupby(["region", "year"], dropna=False)["totalSold"].transform("sum")
    g["share"] = g["totalSold"] / tot
    g = g.rename(columns={"totalSold": "total_sold"})
    cols = ["region", "prodName", "year", "total_sold", "share"]
    assert _spark_rows(jobs.sales_by_region_product_year(spark, folder), cols) == _rows(g, cols)


def test_top_products_per_region(spark, facts):
    folder, pf, _ = facts
    g = pf.groupby(["region", "year", "prodName"], dropna=False)["totalSold"].sum().reset_index()
    g = g.sort_values(["totalSold", "prodName"], ascending=[False, True])
    g["rank"] = g.groupby(["region", "year"], dropna=False).cumcount() + 1
    g = g[g["rank"] <= 3].rename(columns={"totalSold": "total_sold"})
    cols = ["region", "year", "prodName", "total_sold", "rank"]
    assert _spark_rows(jobs.top_products_per_region(spark, folder), cols) == _rows(g, cols)


def test_territory_rep_ranking(spark, facts):
    folder, _, rf = facts
    r = rf[rf["repID"].notna()]
    g = (r.groupby(["territory", "year", "repID", "firstName", "lastName"], dropna=False)
         ["totalSold"].sum().reset_index().rename(columns={"totalSold": "total"}))
    g = g.sort_values(["total", "repID"], ascending=[False, True])
    g["rank"] = g.groupby(["territory", "year"], dropna=False).cumcount() + 1
    g["reps_in_territory"] = g.groupby(["territory", "year"], dropna=False)["repID"] \
        .transform("size")
    g["repID"] = g["repID"].astype(int)
    cols = ["territory", "year", "repID", "total", "rank", "reps_in_territory"]
    assert _spark_rows(jobs.territory_rep_ranking(spark, folder), cols) == _rows(g, cols)


def test_rep_year_over_year(spark, facts):
    folder, _, rf = facts
    r = rf[rf["repID"].notna()]
    g = r.groupby(["repID", "year"])["totalSold"].sum().reset_index()
    prev = g.assign(year=g["year"] + 1).rename(columns={"totalSold": "prev_total"})
    m = g.merge(prev, on=["repID", "year"], how="left").rename(columns={"totalSold": "total"})
    m["growth"] = [(t - p) / p if p == p and p != 0 else None
                   for t, p in zip(m["total"], m["prev_total"])]
    m["repID"] = m["repID"].astype(int)
    m["prev_total"] = [None if p != p else int(p) for p in m["prev_total"]]
    cols = ["repID", "year", "total", "prev_total", "growth"]
    assert _spark_rows(jobs.rep_year_over_year(spark, folder), cols) == _rows(m, cols)


def test_product_quarter_growth(spark, facts):
    folder, pf, _ = facts
    g = pf.groupby(["prodName", "year", "quarter"])["totalSold"].sum().reset_index()
    g["q"] = g["year"] * 4 + g["quarter"].str[1].astype(int) - 1
    prev = g[["prodName", "q", "totalSold"]].assign(q=g["q"] + 1) \
        .rename(columns={"totalSold": "prev_total"})
    m = g.merge(prev, on=["prodName", "q"], how="left").rename(columns={"totalSold": "total"})
    m["growth"] = [(t - p) / p if p == p and p != 0 else None
                   for t, p in zip(m["total"], m["prev_total"])]
    m["prev_total"] = [None if p != p else int(p) for p in m["prev_total"]]
    cols = ["prodName", "year", "quarter", "total", "prev_total", "growth"]
    assert _spark_rows(jobs.product_quarter_growth(spark, folder), cols) == _rows(m, cols)


def test_month_pivot(spark, facts):
    folder, pf, _ = facts
    y = pf[pf["year"] == 2020]
    p = y.pivot_table(index="prodName", columns="month", values="totalSold", aggfunc="sum",
                      fill_value=0)
    got = {r.prodName: [r[f"m{m:02d}"] for m in range(1, 13)] + [r.total]
           for r in jobs.product_month_pivot(spark, folder, 2020).collect()}
    want = {}
    for name, row in p.iterrows():
        vals = [int(row.get(m, 0)) for m in range(1, 13)]
        want[name] = vals + [sum(vals)]
    assert got == want


def test_rollup_and_cube(spark, facts):
    folder, pf, rf = facts
    got = {(r.level, r.year, r.quarter, r.month): r.total_sold
           for r in jobs.sales_rollup_calendar(spark, folder).collect()}
    want = {}
    for (y, q, m), v in pf.groupby(["year", "quarter", "month"])["totalSold"].sum().items():
        want[("month", y, q, m)] = v
    for (y, q), v in pf.groupby(["year", "quarter"])["totalSold"].sum().items():
        want[("quarter", y, q, None)] = v
    for y, v in pf.groupby("year")["totalSold"].sum().items():
        want[("year", y, None, None)] = v
    want[("all", None, None, None)] = pf["totalSold"].sum()
    assert got == want
    cube = {(r.grouping_id, r.territory, r.prodName, r.year): r.total_sold
            for r in jobs.sales_cube_territory_product(spark, folder).collect()}
    dims = ["territory", "prodName", "year"]
    expect = {}
    for gid in range(8):
        keep = [d for i, d in enumerate(dims) if not gid & (4 >> i)]
        if keep:
            sums = rf.groupby(keep, dropna=False)["totalSold"].sum()
            for k, v in sums.items():
                k = k if isinstance(k, tuple) else (k,)
                vals = dict(zip(keep, k))
                key = tuple(None if (d not in vals or vals[d] != vals[d]) else vals[d]
                            for d in dims)
                expect[(gid, *key)] = v
        else:
            expect[(7, None, None, None)] = rf["totalSold"].sum()
    assert cube == expect


def test_running_totals(spark, facts):
    folder, _, rf = facts
    m = rf.groupby(["year", "month"])["totalSold"].sum().reset_index()
    m["ytd"] = m.groupby("year")["totalSold"].cumsum()
    m["cumulative"] = m["totalSold"].cumsum()
    got = [tuple(r) for r in jobs.running_monthly_totals(spark, folder).collect()]
    assert got == [tuple(int(v) for v in r) for r in
                   m[["year", "month", "totalSold", "ytd", "cumulative"]].itertuples(index=False)]


def test_territory_quarter_and_rep_year(spark, facts):
    folder, _, rf = facts
    g = rf.groupby(["territory", "year", "quarter"], dropna=False).agg(
        total_sold=("totalSold", "sum"), reps=("repID", "nunique")).reset_index()
    cols = ["territory", "year", "quarter", "total_sold", "reps"]
    assert _spark_rows(jobs.sales_by_territory_quarter(spark, folder), cols) == _rows(g, cols)
    y = rf[rf["year"] == 2020].copy()
    y["repID"] = y["repID"].astype("Int64")
    s = y.groupby(["repID", "firstName", "lastName"], dropna=False)["totalSold"].sum()
    want = sorted(((None if k[0] is pd.NA else int(k[0]),
                    None if k[1] != k[1] else k[1], None if k[2] != k[2] else k[2], int(v))
                   for k, v in s.items()), key=repr)
    got = sorted((tuple(r) for r in jobs.sales_per_rep(spark, folder, 2020).collect()), key=repr)
    assert got == want


def test_customer_summaries(spark, facts):
    folder = facts[0]
    tx = jobs.load_salestxn(spark, folder).toPandas()
    cu = jobs.load_customers(spark, folder).toPandas()
    g = tx.groupby("custID").agg(first_date=("date", "min"), last_date=("date", "max"),
                                 txns=("txnID", "size"), total_amount=("amount", "sum"),
                                 distinct_products=("prodID", "nunique"),
                                 distinct_reps=("repID", "nunique")).reset_index()
    m = cu.merge(g, on="custID")
    cols = ["custID", "cust", "country", "first_date", "last_date", "txns", "total_amount",
            "distinct_products", "distinct_reps"]
    assert _spark_rows(jobs.customer_lifetime_summary(spark, folder), cols) == _rows(m, cols)
    cal = jobs.build_sales_calendar(spark, folder).toPandas()
    import brute_force
    cal["rep"] = [brute_force.parse_int(t) for t in cal["repID"]]
    c = cal[cal["rep"].notna()]
    r = c.groupby(["rep", "year"]).agg(customers=("custID", "nunique"), txns=("txnID", "size"),
                                       amount=("amount", "sum")).reset_index()
    r["rep"] = r["rep"].astype(int)
    got = _spark_rows(jobs.rep_customer_reach(spark, folder),
                      ["repID", "year", "customers", "txns", "amount"])
    assert got == _rows(r, ["rep", "year", "customers", "txns", "amount"])


def test_not_null_and_file_pattern(spark, facts):
    import fnmatch
    folder = facts[0]
    import pyarrow.parquet as pq
    feed = pq.read_table(os.path.join(folder, "txn_feed.parquet")).to_pandas()
    docs = pq.read_table(os.path.join(folder, "txn_xml.parquet")).to_pandas()
    got = {(r.file_name, r.source): r.seq
           for r in jobs.xml_scan_file_pattern(spark, folder).collect()}
    names = sorted({(n, "xml") for n in docs.file_name if fnmatch.fnmatchcase(n, "sales_txn_*.xml")}
                   | {(n, "feed") for n in feed.src_file
                      if fnmatch.fnmatchcase(n, "sales_txn_*.xml")})
    assert got == {k: i for i, k in enumerate(names, start=1)}
    rows = {(r.table_name, r.column_name): r.violations
            for r in jobs.check_not_null(spark, folder).collect()}
    assert set(rows) == {("salestxn", c) for c in
                         ("prod", "cust", "rep_id", "date", "qty", "amount")} | {
        ("customers", "country")} | {("reps", c) for c in
                                     ("rID", "firstName", "lastName", "territory")}
    rejects = jobs.invalid_records(spark, folder).count()
    assert rows[("salestxn", "prod")] <= rejects


def test_territory_region_sales(spark, facts):
    import brute_force
    folder = facts[0]
    cal = jobs.build_sales_calendar(spark, folder).toPandas()
    cu = jobs.load_customers(spark, folder).toPandas()[["custID", "country"]]
    reps = jobs.load_reps(spark, folder).toPandas()[["repID", "territory"]]
    cal["rep"] = [brute_force.parse_int(t) for t in cal["repID"]]
    m = cal.merge(cu, on="custID", how="left").merge(
        reps.rename(columns={"repID": "rep"}), on="rep", how="left")
    m["rep"] = m["rep"].astype("float")
    g = m.groupby(["territory", "country", "year"], dropna=False).agg(
        total_sold=("amount", "sum"), txns=("txnID", "size"), reps=("rep", "nunique"))
    want = sorted(((None if k[0] != k[0] else k[0], None if k[1] != k[1] else k[1], k[2],
                    int(v.total_sold), int(v.txns), int(v.reps)) for k, v in g.iterrows()),
                  key=repr)
    got = sorted((tuple(r) for r in jobs.territory_region_sales(spark, folder).select(
        "territory", "region", "year", "total_sold", "txns", "reps").collect()), key=repr)
    assert got == want
