"""Customers in groups of similar buying behaviour: how recently, how often, for how much."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window, functions as F

from ..config import materialize

STARTS = 3  # the best of as many divisions is kept


def buying_measures(salestxn: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer the days from its last sale to the last of all, the number of sales and their sum."""
    sold = salestxn.groupBy("custID").agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("txns"),
                                          F.sum(F.col("amount").cast("long")).alias("amount"))
    latest = salestxn.agg(F.max("date")).first()[0]
    return (customers.select("custID", "cust").join(sold, "custID")
            .select("custID", "cust", F.date_diff(F.lit(latest).cast("date"), "last").alias("days_since_last"),
                    "txns", "amount"))


def customer_segments(measures: DataFrame, k: int = 5) -> DataFrame:
    """The customers with their segment, 1 to ``k`` from the highest mean amount down.

    K-means over the days since the last sale and the logarithms of count and amount, each
    brought to mean 0 and deviation 1.  Customers that buy alike share a segment.  With fewer
    than ``k`` different customers, there are as many segments as those.
    """
    sizes = {"f_days": F.col("days_since_last").cast("double"), "f_txns": F.ln("txns"),
             "f_amount": F.log1p(F.greatest("amount", F.lit(0)))}
    raw = materialize(measures.withColumns(sizes))
    k = min(k, raw.select(*sizes).distinct().limit(k).count())
    if k < 2:
        return measures.withColumn("segment", F.lit(1))
    stats = raw.agg(*[f(c).alias(f"{n}_{c}") for c in sizes for n, f in (("mean", F.avg), ("dev", F.stddev_pop))]
                    ).first()
    scaled = raw.withColumns({c: (F.col(c) - stats[f"mean_{c}"]) / (stats[f"dev_{c}"] or 1.0) for c in sizes})
    points = VectorAssembler(inputCols=list(sizes), outputCol="point").transform(scaled).cache()
    models = [KMeans(k=k, featuresCol="point", predictionCol="part", maxIter=300, tol=1e-6, seed=seed).fit(points)
              for seed in range(STARTS)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    found = materialize(best.transform(points).select(*measures.columns, "part"))
    points.unpersist()
    order = Window.orderBy(F.desc("mean"), "part")  # one row per segment
    numbers = (found.groupBy("part").agg(F.avg("amount").alias("mean"))
               .select("part", F.row_number().over(order).alias("segment")))
    return found.join(F.broadcast(numbers), "part").select(*measures.columns, "segment")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Customers and the mean of each measure, per segment."""
    return (segments.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 *[F.avg(c).alias(f"mean_{c}") for c in ("days_since_last", "txns", "amount")]))
