"""Fact tables in an in-process SQL database: what readers see, and what repeats do."""

import pytest

from tallyhouse import jobs, schemas
from tallyhouse.config import work_dir
from tallyhouse.plans.publish import  read_facts_table

# Made-up facts with what SQL text and column types find hard.
FACTS = [(1, "O'Neil & Co's pill", 2020, "Q1", 1, None, 3_000_000_000), (1, "Änd\"é", 2020, "Q1", 2, "", -5),
         (2, None, 2020, "Q1", 2, "Peru", 7), (2, None, 2020, "Q1", 2, "Peru", 7)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def facts(spark, made=FACTS):
    return spark.createDataFrame(made, schemas.PRODUCT_FACTS)


def test_changes_follow_each_load_and_a_stop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    url, options = jobs.in_memory_database()
    out = work_dir(spark, "published-test")
    jobs.publish_fact_changes(spark, folder, 3, url, options, out, stop_after=1)
    got = jobs.publish_fact_changes(spark, folder, 2, url, options, out)
    assert rows(got) == rows(jobs.build_product_facts(spark, folder))
    assert rows(read_facts_table(spark, url, "rep_facts", options)) == rows(jobs.build_rep_facts(spark, folder))
