import re
from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm import rules

# Made-up texts.
TEXTS = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30,
         "a b\n\n  \na b\nc|d\na b", "#*$%&|<> \x0b\x0c é É z", "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 2 + "end " * 3,
         "tail " + "q r s t u v w x y z " * 3000, "no blank at the end", " lead and trail "]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    inside = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_brute_force(spark, data_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in rules.text_statistics(docs).collect()}
    assert got == {i: statistics(t) for i, t in enumerate(texts)}


def test_rules_find_bad_documents_and_leave_good_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Learn from half of the labels and test on the other half.
    half = F.crc32(F.col("doc_id").cast("string")) % 2
    got = rules.judge(docs, labels.where(half == 0))
    assert got.count() == docs.count()
    rates = got.join(labels.where(half == 1), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(map(tuple, rates.collect()))
    assert kept[1] > 0.97 and kept[0] < 0.35
    assert got.where("kept and base_failed").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "w " * 19), (2, " ".join(f"w{i}" for i in range(20)))],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in rules.judge(docs, labels).collect()} == {1: False, 2: True}
    assert rules.judge(docs.limit(0), labels).count() == 0
