"""Monthly sales forecast per product.

The report reads a trend from the monthly series; this extends it forward.
Per product, a least-squares line over the monthly totals (``regr_slope`` and
``regr_intercept``, built-in aggregates) is scaled by the product's average
ratio of actual to fitted sales in that calendar month (seasonality).  Months
without sales count as 0 between a product's first and last sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def monthly_sales_forecast(pf: DataFrame, horizon: int = 6) -> DataFrame:
    """prodName, year, month, forecast for the ``horizon`` months after the
    last month with sales (over all products)."""
    monthly = (pf.groupBy("prodName", "year", "month")
               .agg(F.sum(F.col("totalSold").cast("long")).alias("total"))
               .withColumn("t", F.col("year") * 12 + F.col("month") - 1))
    last_t = monthly.agg(F.max("t")).first()[0]
    if last_t is None:
        return pf.sparkSession.createDataFrame(
            [], "prodName string, year int, month int, forecast double")
    span = monthly.groupBy("prodName").agg(F.min("t").alias("t0"))
    grid = span.select("prodName", F.explode(F.sequence("t0", F.lit(last_t))).alias("t"))
    filled = (grid.join(monthly.select("prodName", "t", "total"), ["prodName", "t"], "left")
              .withColumn("total", F.coalesce("total", F.lit(0)).cast("double")))
    fit = filled.groupBy("prodName").agg(F.regr_slope("total", "t").alias("slope"),
                                         F.regr_intercept("total", "t").alias("icpt"),
                                         F.avg("total").alias("mean"))
    fitted = F.coalesce(F.col("icpt") + F.col("slope") * F.col("t"), F.col("mean"))
    season = (filled.join(fit, "prodName")
              .withColumn("fit", fitted)
              .groupBy("prodName", (F.col("t") % 12).alias("moy"))
              .agg(F.sum("total").alias("act"), F.sum("fit").alias("fit"))
              .select("prodName", "moy",
                      F.when(F.col("fit") > 0, F.col("act") / F.col("fit"))
                      .otherwise(F.lit(1.0)).alias("factor")))
    future = fit.select("prodName", "slope", "icpt", "mean",
                        F.explode(F.sequence(F.lit(last_t + 1), F.lit(last_t + horizon)))
                        .alias("t")).withColumn("moy", F.col("t") % 12)
    out = (future.join(season, ["prodName", "moy"], "left")
           .withColumn("forecast", F.greatest(F.lit(0.0),
                                              fitted * F.coalesce("factor", F.lit(1.0)))))
    return out.select("prodName", (F.floor(F.col("t") / 12)).cast("int").alias("year"),
                      ((F.col("t") % 12) + 1).cast("int").alias("month"), "forecast")
