"""Merging products and customers that are only spelled differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..config import materialize
from ..functions.parsing import parse_int
from ..functions.text import case_fold
from ..operators.lookups import look_up
from .load import NormalizedTables


def _with_merged_key(members: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``folded`` and ``merged``, the smallest key among names of the same folded form."""
    same = Window.partitionBy("folded")
    return (members.withColumn("folded", case_fold(name))
            .withColumn("merged", F.min(key).over(same)))


def merge_name_variants(t: NormalizedTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products, customers and transactions with one key per name, however it is spelled.

    The smallest key of a group and its spelling stay.  A merged customer has the
    country of the group's earliest record that names one.
    """
    products = materialize(_with_merged_key(t.products, "prodID", "prod"))
    named = (t.accepted.where("country IS NOT NULL").groupBy("cust")
             .agg(F.min("txnID").alias("named_at")))
    known = t.customers.join(named, "cust", "left")
    country = F.min_by("country", "named_at").over(Window.partitionBy("folded"))
    customers = materialize(_with_merged_key(known, "custID", "cust").withColumn("country", country))
    sales = t.salestxn.withColumn("repID", parse_int("repID"))
    for members, key in ((products, "prodID"), (customers, "custID")):
        # Only members that lose their key need a lookup.
        changed = members.where(F.col(key) != F.col("merged")).select(key, "merged")
        sales = (look_up(sales, changed, key, spread="txnID")
                 .withColumn(key, F.coalesce("merged", key)).drop("merged"))
    return (products.where("prodID = merged").select("prodID", "prod"),
            customers.where("custID = merged").select("custID", "cust", "country"),
            sales.select("txnID", "prodID", "custID", "repID", "date", "qty", "amount"))
