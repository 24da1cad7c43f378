"""Which customers will buy in the next quarter, learned from how they bought before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from ..config import materialize

FEATURES = ["since_last", "active_share", "recent", "year_ago", "pace"]


def quarter_number(date: str) -> Column:
    """Quarters counted through the years, so that neighbours differ by 1."""
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def buying_histories(salestxn: DataFrame, last: int) -> DataFrame:
    """One row per customer and quarter after its first, up to the one after ``last``: what was
    known of the customer before that quarter, and whether it ``bought`` in it.

    A customer's history has an entry per quarter, however many sales it had.
    """
    bought = (salestxn.groupBy("custID", quarter_number("date").alias("q")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("custID").agg(F.collect_list(F.struct("q", "n")).alias("all"), F.min("q").alias("first")))
    quarter = F.col("quarter")
    age = quarter - F.col("first")
    sales = F.aggregate("past", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return (bought.withColumn("quarter", F.explode(F.sequence(F.col("first") + 1, F.lit(last + 1))))
            .withColumn("past", F.filter("all", lambda x: x["q"] < quarter))
            .select("custID", "quarter",
                    F.log(quarter - F.array_max("past.q")).alias("since_last"),
                    (F.size("past") / age).alias("active_share"),
                    F.size(F.filter("past", lambda x: x["q"] >= quarter - 4)).cast("double").alias("recent"),
                    F.exists("past", lambda x: x["q"] == quarter - 4).cast("double").alias("year_ago"),
                    F.round(F.log1p(sales / age), 2).alias("pace"),
                    F.exists("all", lambda x: x["q"] == quarter).alias("bought")))


def buy_probabilities(histories: DataFrame, quarter: int) -> DataFrame:
    """custID, buy_probability and bought for one quarter, learned from the quarters before it only.

    Equal histories are one weighted example.  Where no earlier quarter has both buyers and
    others, everyone gets the share of buyers so far, with one more of each counted in.
    """
    examples = materialize(histories.where(F.col("quarter") < quarter)
                           .groupBy(*FEATURES, F.col("bought").cast("double").alias("label"))
                           .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    seen = {r.label: r.n for r in examples.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    asked = histories.where(F.col("quarter") == quarter)
    if len(seen) < 2:
        share = (seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2)
        return asked.select("custID", F.lit(share).alias("buy_probability"), "bought")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="weight", maxIter=100).fit(vector.transform(examples))
    # The model itself can't be sent to tasks once the session has observed a query (``DataFrame.observe``),
    # as it holds on to the session; its few weights can.
    margin = sum((F.lit(float(w)) * F.col(c) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    # Rounded, as sums taken in another order differ in their last digits.
    chance = F.round(1 / (1 + F.exp(-margin)), 6)
    return asked.select("custID", chance.alias("buy_probability"), "bought")


def prediction_error(predicted: DataFrame) -> DataFrame:
    """The mean squared error of the probabilities, and that of the share of buyers for everyone."""
    came = F.col("bought").cast("double")
    return predicted.agg(F.count(F.lit(1)).alias("customers"), F.avg(came).alias("share_bought"),
                         F.avg(F.pow(F.col("buy_probability") - came, 2)).alias("error"),
                         F.var_pop(came).alias("error_of_share"))
