import gzip
import hashlib

import pytest

from tallyhouse.llm import warc

TRAP = "x" * 50 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" + "y" * 60
# Made-up pages: nulls, short and long copies, and a payload that looks like a record.
PAGES = [(5, "http://a/ b\n", "é" * 60), (3, None, "é" * 60), (9, "http://a/", "é" * 60), (1, "u", None),
         (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", TRAP), (8, "u", TRAP),
         (10, "u", "a" * 99), (11, "u", "a" * 99), (12, "u", "b" * 100), (13, "u", "b" * 100),
         (14, "u", "long " * 200_000)]


def expected(pages):
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault((html or "").encode(), i)
    for i, _, html in pages:
        body = (html or "").encode()
        again = len(body) >= 100 and first[body] != i
        yield (i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response",
               first[body] if again else None)


def test_pages_come_back(spark, scratch, data_dir):
    real = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
            .select("page_id", "url", "html").collect()]
    pages = PAGES + [(100 + i, u, h) for i, u, h in real]
    spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string"
                          ).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = {tuple(r) for r in warc.archived_pages(spark, scratch, f"{scratch}/warc").collect()}
    assert got == set(expected(pages))
    contents = {r.record_id: r.content for r in warc.read_records(spark, f"{scratch}/warc").collect()}
    assert bytes(contents["<urn:page:7:response>"]) == TRAP.encode()
    nested = {r.record_id: r for r in warc.captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert nested["<urn:page:5:response>"].request.startswith("GET http://a/%20b%20 HTTP/1.1")


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch, f"{scratch}/warc").count() == 0


def test_archives_of_others():
    one = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for archive in (one * 2, gzip.compress(one) * 2, gzip.compress(one * 2)):
        assert [r[-1] for r in warc.records_in(archive)] == [b"abc"] * 2
    with pytest.raises(ValueError):
        list(warc.records_in(one[:-6]))
    with pytest.raises(ValueError):
        list(warc.records_in(b"something else"))
