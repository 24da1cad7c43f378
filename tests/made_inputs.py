"""Builders of small made-up inputs for tests."""

from datetime import datetime

from tallyhouse import schemas
from tallyhouse.sources.inputs import RawInputs

T0 = datetime(2021, 1, 1)


def make_inputs(spark, rosters, docs, feed=()):
    """RawInputs from (file_name, content) roster and batch documents and feed rows."""
    rep = spark.createDataFrame([(n, T0, c) for n, c in rosters], schemas.DOCUMENT)
    txn = spark.createDataFrame([(n, T0, c) for n, c in docs], schemas.DOCUMENT)
    fd = spark.createDataFrame(list(feed), schemas.FEED)
    return RawInputs(rep, txn, fd)
