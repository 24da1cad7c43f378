"""Buying patterns: who comes back, what is bought together, which prices are odd,
and which reps sell outside their territory's usual regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..config import materialize
from ..functions.parsing import parse_int
from ..functions.text import case_fold
from ..operators.sequence import assign_sequence


def customer_retention(salestxn: DataFrame) -> DataFrame:
    """Customers won in each quarter that buy in each later quarter, and for how much."""
    quarter = F.trunc("date", "quarter").alias("quarter")
    active = salestxn.groupBy("custID", quarter).agg(F.sum("amount").alias("sold"))
    first = F.min("quarter").over(Window.partitionBy("custID"))
    cells = (active.withColumn("cohort_start", first).groupBy("cohort_start", "quarter")
             .agg(F.count(F.lit(1)).alias("active"), F.sum("sold").alias("sold")))
    # From here on there are at most as many rows and entries as quarters.
    cohorts = (cells.groupBy("cohort_start")
               .agg(F.map_from_entries(F.collect_list(F.struct("quarter", F.struct("active", "sold"))))
                    .alias("cells"), F.max("quarter").alias("last"))
               .withColumn("last", F.max("last").over(Window.partitionBy())))
    quarters = F.sequence("cohort_start", "last", F.expr("INTERVAL 3 MONTHS"))
    cell = F.try_element_at("cells", F.col("quarter"))
    none = F.lit(0).cast("long")
    return (cohorts.select("cohort_start", "cells", F.posexplode(quarters).alias("quarters_since", "quarter"))
            .select("cohort_start", "quarters_since",
                    F.try_element_at("cells", F.col("cohort_start"))["active"].alias("cohort_size"),
                    F.coalesce(cell["active"], none).alias("active"),
                    F.coalesce(cell["sold"], none).alias("sold"))
            .withColumn("retention", F.col("active") / F.col("cohort_size")))


def products_bought_together(salestxn: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share monthly baskets of a customer, with their lift.

    Baskets with the same products are counted before pairs are formed, so the pairs
    of a common basket are written once and not once per customer and month.
    """
    bought = (salestxn.where("amount >= 0")
              .select("custID", F.trunc("date", "month").alias("month"), "prodID").distinct())
    baskets = materialize(
        bought.groupBy("custID", "month").agg(F.array_sort(F.collect_list("prodID")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    everything = baskets.agg(F.sum("n")).first()[0]
    single = (baskets.select(F.explode("items").alias("prodID"), "n").groupBy("prodID")
              .agg(F.sum("n").alias("baskets")).join(products, "prodID"))
    pairs = (baskets.select("items", "n", F.posexplode("items").alias("at", "prodID_a"))
             .select("prodID_a", "n", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("prodID_b"))
             .groupBy("prodID_a", "prodID_b").agg(F.sum("n").alias("baskets")))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("prodID").alias(f"prodID_{side}"),
                                         F.col("prod").alias(f"prod_{side}"),
                                         F.col("baskets").alias(f"baskets_{side}")), f"prodID_{side}")
    lift = (F.col("baskets").cast("double") * F.lit(everything)
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
    return pairs.select("prodID_a", "prodID_b", "prod_a", "prod_b", "baskets", "baskets_a",
                        "baskets_b", lift.alias("lift"))


def unusual_prices(salestxn: DataFrame, products: DataFrame, factor: float = 2.0) -> DataFrame:
    """Sales whose unit price is ``factor`` times the product's median of the year or
    more, or at most that part of it.

    The medians are exact: all sales are numbered in order of product, year and price
    over many tasks, and the middle numbers of each product and year are looked up.
    """
    priced = (salestxn.where("qty > 0 AND amount > 0")
              .select("txnID", "prodID", "date", "qty", "amount", F.year("date").alias("year"),
                      (F.col("amount") / F.col("qty")).alias("unit_price")))
    numbered = assign_sequence(priced, ["prodID", "year", "unit_price", "txnID"], "seq")
    middle = (numbered.groupBy("prodID", "year").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
              .select(F.explode(F.array_distinct(F.array(F.expr("(low + high) div 2"),
                                                         F.expr("(low + high + 1) div 2")))).alias("seq")))
    usual = (numbered.join(middle, "seq").groupBy("prodID", "year")
             .agg(F.avg("unit_price").alias("usual_price")))
    odd = ((F.col("unit_price") >= F.lit(factor) * F.col("usual_price"))
           | (F.col("unit_price") <= F.col("usual_price") / F.lit(factor)))
    return (numbered.join(usual, ["prodID", "year"]).where(odd).join(products, "prodID")
            .select("txnID", "prodID", "prod", "date", "qty", "amount", "unit_price", "usual_price"))


def rep_cross_territory_share(salestxn: DataFrame, customers: DataFrame, reps: DataFrame,
                              min_share: float = 0.05) -> DataFrame:
    """Per rep and year, the sales to customers outside the territory's usual regions.

    A region is usual when it brings at least ``min_share`` of the territory's sales.
    Spellings that differ in case or surrounding spaces are one region or territory.
    """
    sold = (salestxn.join(customers.where("country IS NOT NULL").select("custID", "country"), "custID")
            .groupBy(parse_int("repID").alias("repID"), F.year("date").alias("year"), "country")
            .agg(F.sum("amount").alias("sold")))
    sales = materialize(sold.join(reps, "repID").withColumn("region", case_fold("country"))
                        .withColumn("area", case_fold("territory")))
    regions = sales.groupBy("area", "region").agg(F.sum("sold").alias("part"))
    whole = F.sum("part").over(Window.partitionBy("area"))
    usual = regions.select("area", "region", (F.col("part") >= F.lit(min_share) * whole).alias("usual"))
    outside = F.sum(F.when(F.col("usual"), 0).otherwise(F.col("sold")))
    return (sales.join(usual, ["area", "region"])
            .groupBy("repID", "year", "firstName", "lastName", "territory")
            .agg(F.sum("sold").alias("total"), outside.alias("outside"))
            .withColumn("outside_share", F.try_divide(F.col("outside"), F.col("total"))))
