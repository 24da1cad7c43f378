"""Texts that travel as one column, on made-up rows."""

from itertools import product

from pyspark.sql import functions as F

from tallyhouse.functions.packing import packed, split, unpacked


def test_texts_come_back_as_they_were(spark):
    # Made up of what the packed form itself uses.
    texts = [None, "", "n", "\x01", "\x02", "\x02n", "\x02a\x01b", " Ünal\n"]
    rows = sorted(product(texts, repeat=3), key=str)
    df = spark.createDataFrame(rows, "a string, b string, c string")
    one = df.select(packed(df.columns).alias("all")).withColumn("all", split("all"))
    back = one.select(*[c.alias(n) for n, c in unpacked(F.col("all"), df.columns).items()])
    assert sorted(map(tuple, back.collect()), key=str) == rows
