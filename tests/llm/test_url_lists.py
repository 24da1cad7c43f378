import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse.llm import url_lists

DAY = dt.timedelta(days=1)
START = dt.datetime(2020, 1, 1)
CAPTURES = "page_id long, url string, fetched_at timestamp, pattern string"
ENTRIES = "pattern string, entered_at timestamp, listed boolean, since int"


def covering(url):
    """Host, the domains above it and the leading parts of the path."""
    if not url or "://" not in url:
        return []
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    name, _, path = rest.partition("/")
    name = name.split("@")[-1].split(":")[0].lower().rstrip(".")
    labels, parts = name.split("."), [p for p in path.split("/") if p]
    return ([".".join(labels[i:]) for i in range(len(labels))]
            + ["/".join([name, *parts[:i + 1]]) for i in range(len(parts))]) if name else []


def brute_force(captures, entries):
    for key, url, at in captures:
        best = None
        for pattern in covering(url) if at else []:
            past = [(t, on) for p, t, on in entries if p == pattern and t and on is not None and t <= at]
            if past and max(past)[1]:
                best = max(best or (0,), (len(pattern), pattern, max(past)[0]))
        yield key, best is not None, best and best[1], best and best[2]


def test_lists_as_they_stood(spark):
    draw = random.Random(4)
    urls = ["http://a.example.com/x/y?q=1", "https://u:p@B.Example.com:80/x", "http://example.com", "ftp://c.d./",
            "http://hot.org/1", "http://hot.org/2", None, "", "no address", "http:///x", "HTTP://a.example.com//x//y/"]
    names = ["example.com", "a.example.com", "a.example.com/x", "b.example.com/x", "hot.org", "com", "c.d", None]
    captures = [(i, draw.choice(urls), draw.choice([None] + [START + DAY * draw.randrange(900)] * 20))
                for i in range(800)]
    entries = [(draw.choice(names), START + DAY * draw.randrange(-50, 950), draw.choice([True, False, None]))
               for _ in range(120)]
    entries += entries[:10] + [("hot.org", None, True)]
    got = url_lists.listed_captures(spark.createDataFrame([(*c, "x") for c in captures], CAPTURES),
                                    spark.createDataFrame([(*e, 1) for e in entries], ENTRIES)).collect()
    assert ({(r.page_id, r.blocked, r.pattern, r.listed_since) for r in got}
            == set(brute_force(captures, entries)))
    assert 100 < sum(r.blocked for r in got) < 700


def test_case_counts_in_paths_only(spark):
    urls = ["http://EXAMPLE.com/Private/x", "http://example.com/private/x"]
    captures = spark.createDataFrame([(i, url, START, "") for i, url in enumerate(urls)], CAPTURES)
    entry = spark.createDataFrame([("Example.com/Private", START, True, 1)], ENTRIES)
    got = {r.page_id: r.pattern for r in url_lists.listed_captures(captures, entry).collect()}
    assert got == {0: "example.com/Private", 1: None}


def test_empty_tables(spark):
    one = spark.createDataFrame([(1, "http://a.b/", START, "")], CAPTURES)
    entry = spark.createDataFrame([("a.b", START, True, 1)], ENTRIES)
    assert url_lists.listed_captures(one.limit(0), entry).count() == 0
    assert [r.blocked for r in url_lists.listed_captures(one, entry.limit(0)).collect()] == [False]
    assert [r.blocked for r in url_lists.listed_captures(one, entry).collect()] == [True]
    assert one.select(url_lists.host(F.col("url")).alias("h")).first().h == "a.b"
