"""Stage two: the sales calendar and the two fact tables.

Both facts aggregate first (partial aggregation before the shuffle) and join
the dimensions afterwards, so the joins see one row per group rather than one
per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import schemas
from ..functions.parsing import fill_zero, parse_int, quarter_label


def sales_calendar(salestxn: DataFrame) -> DataFrame:
    """Each transaction with year, month and quarter; quantity dropped."""
    return salestxn.select(
        "txnID", "prodID", "custID", "repID", "date", "amount",
        F.year("date").alias("year"), F.month("date").alias("month"),
        quarter_label("date").alias("quarter")).to(schemas.SALES_CALENDAR)


def product_facts(calendar: DataFrame, products: DataFrame, customers: DataFrame
                  ) -> DataFrame:
    """Sales per product, month and customer with the product name and the
    customer's country as region; the customer key itself is not kept."""
    sums = (calendar.groupBy("prodID", "year", "quarter", "month", "custID")
            .agg(F.sum(F.col("amount").cast("long")).alias("totalSold")))
    named = sums.join(products.select("prodID", F.col("prod").alias("prodName")), "prodID", "left")
    regioned = named.join(customers.select("custID", F.col("country").alias("region")),
                          "custID", "left")
    return (regioned.withColumn("totalSold", fill_zero("totalSold"))
            .select("prodID", "prodName", "year", "quarter", "month", "region", "totalSold")
            .to(schemas.PRODUCT_FACTS))


def rep_facts(calendar: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales per rep ID text, month and product.  The text is turned into an
    integer only after grouping, so '412' and '0412' stay two rows; orphan
    reps keep their rows with null names."""
    sums = (calendar.groupBy("repID", "year", "quarter", "month", "prodID")
            .agg(F.sum(F.col("amount").cast("long")).alias("totalSold"))
            .withColumn("repID", parse_int("repID")))
    named = sums.join(products.select("prodID", F.col("prod").alias("prodName")), "prodID", "left")
    with_reps = named.join(reps, "repID", "left")
    return (with_reps.withColumn("totalSold", fill_zero("totalSold"))
            .select("repID", "firstName", "lastName", "territory", "year", "quarter", "month",
                    "prodName", "totalSold")
            .to(schemas.REP_FACTS))
