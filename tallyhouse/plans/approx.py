"""Approximate aggregates for dashboards over large data.

Sketches merge map-side (HyperLogLog for distinct counts, Greenwald-Khanna
summaries for quantiles), so a hot product or year never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# HLL sketch size: 2^12 registers, about 1.6% standard error; small counts
# are kept as exact coupon lists.
HLL_LG_K = 12
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _with_names(calendar: DataFrame, products: DataFrame) -> DataFrame:
    return calendar.join(products.select("prodID", F.col("prod").alias("prodName")), "prodID")


def approx_distinct_customers(calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact transactions per product and year."""
    return (_with_names(calendar, products).groupBy("prodName", "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("custID", HLL_LG_K))
                 .cast("long").alias("customers_est"),
                 F.count(F.lit(1)).alias("txns")))


def approx_amount_quantiles(calendar: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per product and year."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (_with_names(calendar, products).groupBy("prodName", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("prodName", "year", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def heavy_customers(calendar: DataFrame, customers: DataFrame, phi: float = 0.01
                    ) -> DataFrame:
    """Per year, customers holding at least ``phi`` of the year's sales.

    Sums per (year, customer) are combined map-side before the shuffle, so
    memory per task stays bounded by the customers in its partition; the
    shares are exact, which meets any approximation bound."""
    per = (calendar.groupBy("year", "custID")
           .agg(F.sum(F.col("amount").cast("long")).alias("amt")))
    year_total = calendar.groupBy("year").agg(F.sum(F.col("amount").cast("long")).alias("tot"))
    shares = (per.join(F.broadcast(year_total), "year")  # one row per year
              .withColumn("est_share", F.when(F.col("tot") != 0,
                                              F.col("amt") / F.col("tot")))
              .where(F.col("est_share") >= phi))
    return (shares.join(customers.select("custID", "cust"), "custID")
            .select("year", "custID", "cust", "est_share"))
