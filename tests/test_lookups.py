"""Lookups by keys that many rows carry, on made-up rows."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import frequent_keys, look_up


@pytest.fixture
def rows(spark):
    """A third of the rows has one name, a fifth has none, and the rest have many."""
    name = (F.when(F.col("id") % 3 == 0, "wholesale").when(F.col("id") % 5 == 0, None)
            .otherwise(F.concat(F.lit("c"), F.col("id") % 5000)))
    return spark.range(60_000).select("id", name.alias("name"))


def test_frequent_keys_are_found(rows):
    assert "wholesale" in [r.name for r in frequent_keys(rows, "name", most=3).collect()]


def test_every_row_finds_its_value_and_no_task_gets_most(spark, rows):
    table = rows.select("name").distinct().where("name is null or name not like '%7'").select(
        "name", F.xxhash64("name").alias("number"), F.length("name").alias("size"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = look_up(rows, table, "name", spread="id", small_table=10)
        assert found.columns == ["id", "name", "number", "size"]
        sizes = [len(p) for p in found.rdd.glom().collect()]
        plain = look_up(rows, table, "name", spread="id")
        assert sorted(found.collect()) == sorted(plain.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 60_000 and max(sizes) < 2 * median(sizes)
    missing = found.where("number is null and name is not null")
    assert missing.count() == rows.where("name like '%7'").count()
