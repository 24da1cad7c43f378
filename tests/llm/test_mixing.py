import re
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import mixing


def brute_targets(sizes, weights=(5, 2, 1)):
    """Share out by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if weight[s] * level > 3 * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= {s: 3 * sizes[s] for s in over}


def check(rows, got, near):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sources = defaultdict(int)
    for i, _, s in rows:
        sources[s] += size[i]
    target, taken = brute_targets(sources), defaultdict(int)
    for i, _, s in rows:
        r = got[i]
        assert r.size == size[i] and r.source_size == sources[s] and 0 <= r.taken <= 3 * size[i]
        assert r.target == pytest.approx(target[s])
        taken[s] += r.taken
    for s in sources:
        assert abs(taken[s] - target[s]) <= near * target[s] + 32, s


def test_mix_of_the_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet")
            .select("doc_id", "text", "source").collect()]
    got = {r.doc_id: r for r in mixing.document_mix(spark, folder).collect()}
    check(rows, got, 0.02)
    again = {r.doc_id: r for r in mixing.document_mix(spark, folder).collect()}
    assert got == again


def test_odd_rows(spark):
    # Made-up rows: nulls, a tiny and an empty source, one source with most rows.
    rows = ([(i, "w " * (i % 90), "big") for i in range(700)] + [(1000, None, "void"), (1001, "", None)]
            + [(1002, "a b c", None), (1003, "x" * 9999, "tiny"), (1004, "y " * 50_000, "long")])
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "doc_id long, text string, source string, size int, taken int")
    check(rows, {r.doc_id: r for r in mixing.mix(docs).collect()}, 0.02)
    assert mixing.mix(docs.limit(0)).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("doc_id = 1003").count() <= 3


def test_many_small_sources_get_their_targets(spark):
    # Made-up rows: each source has a few words in every shard; one is large.
    rows = [(i, "a b c d", f"s{i % 1500:04}") for i in range(9000)]
    rows += [(9000 + i, "w " * 50, "t") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    for r in mixing.mix(docs).join(docs, "doc_id").collect():
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 1501 and sum(taken.values()) == 9000 * 4 + 1000 * 50
    assert max(abs(taken[s] - target[s]) for s in target) <= 1


def test_apportionment():
    assert mixing.apportion(np.array([53.0, 24, 23]), 7, np.array([9, 9, 9])).tolist() == [3, 2, 2]
    assert mixing.apportion(np.array([53.0, 24, 23]), 7, np.array([2, 9, 9])).tolist() == [2, 3, 2]


def test_apportionment_equals_handing_out_seat_by_seat():
    rng = np.random.default_rng(3)
    for _ in range(200):
        votes, most = rng.integers(1, 30, 8).astype(float), rng.integers(0, 9, 8)
        seats, got = int(rng.integers(0, 40)), np.zeros(8, int)
        for _ in range(min(seats, most.sum())):
            got[np.argmax(np.where(got < most, votes / (2 * got + 1), -1))] += 1
        assert mixing.apportion(votes, seats, most).tolist() == got.tolist()
