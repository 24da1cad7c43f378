"""Rep history, star schema, restated months and change drivers against plain-Python
statements over the small tables and the odd copy."""

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tallyhouse import jobs
from tallyhouse.plans.rosters import dated_rosters

from brute_force import parse_int


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def versions(spark, folder):
    """Versions of each rep, found roster by roster."""
    found, latest = defaultdict(list), {}
    rosters = dated_rosters(spark.read.parquet(f"{folder}/rep_history.parquet")).collect()
    for r in sorted(rosters, key=lambda r: r.roster_date):
        if latest.get(r.repID) != r[2:]:
            found[r.repID].append([*r[2:], r.roster_date, None])
        latest[r.repID] = r[2:]
        found[r.repID][-1][-1] = r.roster_date
    rows = []
    for rep, own in found.items():
        for one, after in zip(own, [*own[1:], None]):
            rows.append((rep, *one[:4], after and after[3] - timedelta(1), one[4]))
    rows.sort(key=lambda r: (r[4], r[0]))
    return [(i, *r) for i, r in enumerate(rows, 1)]


def test_rep_history_and_star_schema(spark, folder, versions, scratch):
    assert sorted(map(tuple, jobs.rep_dimension_history(spark, folder, scratch).collect())) == versions
    fact = {r.txnID: r for r in jobs.build_star_schema(spark, folder, scratch).collect()}
    sales = jobs.load_salestxn(spark, folder).collect()
    assert len(fact) == len(sales)
    by_rep = defaultdict(list)
    for v in versions:
        by_rep[v[1]].append(v)
    for s in sales:
        valid = [v[0] for v in by_rep.get(parse_int(s.repID), []) if v[5] <= s.date <= (v[6] or date.max)]
        assert tuple(fact[s.txnID]) == (s.txnID, int(f"{s.date:%Y%m%d}"), s.prodID, s.custID,
                                        valid[0] if valid else 0, s.qty, s.amount)


def test_restated_months(spark, folder):
    got = {(r.sale_month, r.arrived_month): tuple(r)[2:] for r in jobs.monthly_sales_restatements(spark, folder).collect()}
    final = {date(r.year, r.month, 1): r for r in jobs.monthly_sales(spark, folder).collect()}
    for month in final:
        own = sorted((arrived, v) for (m, arrived), v in got.items() if m == month)
        known = 0
        for _, (txns, sold, known_total, final_total, open_share) in own:
            known += sold
            assert txns > 0 and known_total == known and final_total == final[month][2]
            assert open_share == pytest.approx((final_total - known) / final_total)
        assert known == final[month][2]
    assert {m for m, _ in got} == set(final)


def test_change_drivers(spark, folder):
    sales = jobs.merge_name_variants(spark, folder).collect()
    years = defaultdict(lambda: [0, 0])
    for s in sales:
        total = years[s.prodID, s.date.year]
        total[0] += s.amount
        total[1] += -s.qty if s.amount < 0 else s.qty
    first, last = min(y for _, y in years), max(y for _, y in years)
    want = {}
    for prod in {p for p, _ in years}:
        for year in range(first + 1, last + 1):
            if (prod, year) in years or (prod, year - 1) in years:
                (sold, qty), (before, qty_before) = years.get((prod, year), (0, 0)), years.get((prod, year - 1), (0, 0))
                effect = (qty - qty_before) * before / qty_before if qty and qty_before else sold - before
                want[prod, year] = (sold, before, qty, qty_before, effect, sold - before - effect)
    got = {(r.prodID, r.year): tuple(r)[3:] for r in jobs.sales_change_drivers(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
