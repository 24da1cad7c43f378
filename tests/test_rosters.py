"""Territory moves and sales by territory at the sale date, against plain-Python
statements over the small tables and the odd copy."""

import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from pyspark.sql import Row

from tallyhouse import jobs
from tallyhouse.plans.load import LoadError
from tallyhouse.plans.rosters import dated_rosters, territory_moves

from brute_force import parse_int


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def listings(spark, folder):
    """Per rep: (roster date, territory), oldest first."""
    latest = {}
    for r in spark.read.parquet(f"{folder}/rep_history.parquet").orderBy("file_name").collect():
        latest[r.roster_date] = r.content
    out = defaultdict(dict)
    for day, content in sorted(latest.items()):
        for rep in ET.fromstring(content.encode()):
            out[int(rep.get("rID").removeprefix("r"))][day] = rep.findtext("territory").strip(" ")
    return {rep: sorted(days.items()) for rep, days in out.items()}


def test_moves(spark, folder, listings):
    want = {(rep, day, before, old, new) for rep, days in listings.items()
            for (before, old), (day, new) in zip(days, days[1:]) if old != new}
    moves = jobs.rep_territory_moves(spark, folder).collect()
    assert want and len(moves) == len(want)
    assert {(r.repID, r.moved_on, r.last_listed, r.from_territory, r.to_territory)
            for r in moves} == want


def test_sales_by_territory_then_and_now(spark, folder, listings):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for t in jobs.load_salestxn(spark, folder).collect():
        days = listings.get(parse_int(t.repID), [])
        then = [place for day, place in days if day <= t.date]
        for place, at in ((then[-1] if then else None, 0), (days[-1][1] if days else None, 2)):
            want[place, t.date.year][at] += 1
            want[place, t.date.year][at + 1] += t.amount
    got = jobs.territory_sales_at_sale_date(spark, folder).collect()
    assert {(r.territory, r.year): list(r[2:]) for r in got} == dict(want)
    assert len(got) == len(want)


def roster(name, day, *reps):
    body = "".join(f'<rep rID="{i}"><firstName>A</firstName><lastName>B</lastName>'
                   f"<territory>{place}</territory></rep>" for i, place in reps)
    return Row(file_name=f"rep_roster_{name}.xml", day=day, content=f"<reps>{body}</reps>")


def test_corrected_rosters_absences_and_clashes(spark):
    """Made-up rosters: a corrected export counts, an absence is no move."""
    def read(*docs):
        return dated_rosters(spark.createDataFrame(docs).selectExpr(
            "file_name", "to_date(day) AS roster_date", "content"))

    moves = territory_moves(read(
        roster("1", "2020-01-01", ("r1", "East"), ("r2", "West")),
        roster("2", "2020-02-01", ("r1", "South"), ("r1", "South")),
        roster("2_v2", "2020-02-01", ("r01", "East ")),
        roster("3", "2020-03-01", ("r1", "East"), ("r2", "North")))).collect()
    assert [(m.repID, str(m.last_listed), m.from_territory, m.to_territory) for m in moves] == [
        (2, "2020-01-01", "West", "North")]
    with pytest.raises(LoadError):
        read(roster("1", "2020-01-01", ("r1", "East"), ("r01", "West")))
