"""A hand-worked eight-sale warehouse: every table and report is checked
against values worked out by hand.  All names and figures are made up."""

from datetime import date

import pytest

from tallyhouse.plans import reports
from tallyhouse.plans.load import build_normalized
from tallyhouse.plans.warehouse import product_facts, rep_facts, sales_calendar

from made_inputs import make_inputs

ROSTER = """<?xml version="1.0"?>
<reps>
  <rep rID="r100"><firstName>Ana</firstName><lastName>Reyes</lastName><territory>South</territory></rep>
  <rep rID="r200"><firstName>Ben</firstName><lastName>Okafor</lastName><territory>East</territory></rep>
  <rep rID="r300"><firstName>Cy</firstName><lastName>Weber</lastName><territory>EMEA</territory></rep>
  <rep rID="r400"><firstName>Di</firstName><lastName>Tran</lastName><territory>West</territory></rep>
</reps>"""


def txn(d, cust, prod, qty, amount, country, rep):
    return (f"<txn><date>{d}</date><cust>{cust}</cust><prod>{prod}</prod><qty>{qty}</qty>"
            f"<amount>{amount}</amount><country>{country}</country><repID>{rep}</repID></txn>")


DOCS = [
    ("sales_txn_1.xml", "<txns>" + txn("1/5/2020", "Zed Labs", "Betamol", 2, 100, "USA", 100)
     + txn("01/20/2020", "Acme", "Alphazol", 1, 50, "USA", 200)
     + txn("1/25/2020", "Zed Labs", "Alphazol", 3, "70.9", "Brazil", 200) + "</txns>"),
    ("sales_txn_10.xml", "<txns>" + txn("4/1/2020", "O&apos;Neil &amp; Co", "Gammarin", 1, 200,
                                        "Germany", 300)
     + txn("1/31/2020", "Acme", "Alphazol", 1, 30, "Brazil", 200) + "</txns>"),
    ("sales_txn_2.xml", "<txns>" + txn("12/31/2020", "Acme", "Betamol", 5, 150, "USA", 100)
     + txn("2/1/2021", "Zed Labs", "Gammarin", 1, 500, "USA", 300)
     + txn("2/2/2021", "Acme", "Alphazol", 1, 40, "USA", 999) + "</txns>"),
]


@pytest.fixture(scope="module")
def wh(spark):
    t = build_normalized(make_inputs(spark, [("rep_roster.xml", ROSTER)], DOCS))
    cal = sales_calendar(t.salestxn)
    return t, cal, product_facts(cal, t.products, t.customers), rep_facts(cal, t.products, t.reps)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(wh):
    t = wh[0]
    assert rows(t.products, "prodID", "prod") == [(1, "Betamol"), (2, "Alphazol"), (3, "Gammarin")]
    assert rows(t.customers, "custID", "cust", "country") == [
        (1, "Zed Labs", "USA"), (2, "Acme", "USA"), (3, "O'Neil & Co", "Germany")]
    assert rows(t.reps, "repID") == [(100,), (200,), (300,), (400,)]


def test_salestxn(wh):
    got = rows(wh[0].salestxn, "txnID", "prodID", "custID", "repID", "date", "qty", "amount")
    assert got == [
        (1, 1, 1, "100", date(2020, 1, 5), 2, 100), (2, 2, 2, "200", date(2020, 1, 20), 1, 50),
        (3, 2, 1, "200", date(2020, 1, 25), 3, 70), (4, 3, 3, "300", date(2020, 4, 1), 1, 200),
        (5, 2, 2, "200", date(2020, 1, 31), 1, 30), (6, 1, 2, "100", date(2020, 12, 31), 5, 150),
        (7, 3, 1, "300", date(2021, 2, 1), 1, 500), (8, 2, 2, "999", date(2021, 2, 2), 1, 40)]


def test_facts(wh):
    pf, rf = wh[2], wh[3]
    assert rows(pf, "prodID", "prodName", "year", "quarter", "month", "region", "totalSold") == [
        (1, "Betamol", 2020, "Q1", 1, "USA", 100), (1, "Betamol", 2020, "Q4", 12, "USA", 150),
        (2, "Alphazol", 2020, "Q1", 1, "USA", 70), (2, "Alphazol", 2020, "Q1", 1, "USA", 80),
        (2, "Alphazol", 2021, "Q1", 2, "USA", 40), (3, "Gammarin", 2020, "Q2", 4, "Germany", 200),
        (3, "Gammarin", 2021, "Q1", 2, "USA", 500)]
    got = sorted(rows(rf, "repID", "year", "month", "prodName", "totalSold"))
    assert got == [(100, 2020, 1, "Betamol", 100), (100, 2020, 12, "Betamol", 150),
                   (200, 2020, 1, "Alphazol", 150), (300, 2020, 4, "Gammarin", 200),
                   (300, 2021, 2, "Gammarin", 500), (999, 2021, 2, "Alphazol", 40)]
    orphan = [r for r in rf.collect() if r.repID == 999][0]
    assert orphan.firstName is None and orphan.territory is None


def test_queries(wh):
    pf, rf = wh[2], wh[3]
    assert rows(reports.quarterly_sales(pf, 2020), "quarter", "total_sold") == [
        ("Q1", 250), ("Q2", 200), ("Q4", 150)]
    assert rows(reports.quarterly_sales_for_product(pf, 2020, "Alphazol"),
                "quarter", "total_sold") == [("Q1", 150)]
    assert rows(reports.quarterly_sales_for_product(pf, 2020, "alphazol"), "quarter") == []
    assert rows(reports.quarterly_sales_for_product_ci(pf, 2020, "ALPHAZOL"),
                "quarter", "total_sold") == [("Q1", 150)]
    assert rows(reports.best_selling_product(pf, 2020), "prodName", "total_sold") == [
        ("Betamol", 250)]
    assert rows(reports.sales_per_rep(rf, 2020), "repID", "total_sold") == [
        (100, 250), (200, 150), (300, 200)]
    assert [(r.year, r.repID, r.totalSold) for r in
            reports.top_reps_global_limit(rf, 2).collect()] == [(2020, 100, 250), (2020, 300, 200)]
    assert [(r.year, r.repID, r.totalSold, r.rank) for r in
            reports.top_reps_per_year(rf, 2).collect()] == [
        (2020, 100, 250, 1), (2020, 300, 200, 2), (2021, 300, 500, 1), (2021, 999, 40, 2)]
    assert [tuple(r) for r in reports.monthly_sales(rf).collect()] == [
        (2020, 1, 250), (2020, 4, 200), (2020, 12, 150), (2021, 2, 540)]
    series = reports.monthly_sales_series(rf).collect()
    assert [r.label for r in series] == ["Jan 2020", "Apr 2020", "Dec 2020", "Feb 2021"]
    assert series[0].date == date(2020, 1, 1)
    assert [tuple(r) for r in reports.monthly_sales_summary(rf).collect()] == [
        (2020, 1, 250, 12, 150, 200.0), (2021, 2, 540, 2, 540, 540.0)]


def test_fact_totals_balance(wh):
    t, cal, pf, rf = wh
    rec = reports.reconcile_fact_totals(cal, pf, rf).collect()
    assert all(r.balanced for r in rec)
    assert sum(r.sales_total for r in rec) == 1140
