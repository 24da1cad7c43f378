import hashlib
import string
from collections import defaultdict

from tallyhouse.llm import exact

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG = "word " * 40_000
# Made-up texts that end at, before and after the edges of the runs of bytes.
TEXTS = [None, "", "", "a", "A", "É", "é", "x" * 64, "x" * 64, "x" * 65, "x" * 63, "X" * 576, "x" * 576,
         "x" * 577, LONG, LONG, LONG + "!", LONG.upper(), "é" * 40, "é" * 40, "é" * 41, " a", "a "]


def test_groups_equal_brute_force(spark, data_dir):
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()
    texts = TEXTS + [r.text for r in real] + ["hot"] * 300
    rows = list(enumerate(texts))
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, group string, size int").repartition(7)
    got = {r.doc_id: r for r in exact.with_copies(docs).collect()}
    assert len(got) == len(rows)
    for text, members in groups.items():
        for i in members:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(members), len(members), i == max(members))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    stay = exact.drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(map(max, groups.values()))


def test_empty_table_and_repeated_rows(spark):
    assert exact.with_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert [(r.keep_id, r.group_size) for r in exact.with_copies(twice).collect()] == [(1, 2), (1, 2)]
