"""The loaded sales as a star schema: one fact table with a key to each dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.parsing import parse_int, quarter_label

UNKNOWN_REP = 0  # repKey of sales without a known rep


def date_key(column: str = "date"):
    """A date as the number YYYYMMDD."""
    return (F.year(column) * 10000 + F.month(column) * 100 + F.day(column)).cast("int")


def date_dimension(salestxn: DataFrame) -> DataFrame:
    """Every day from the first transaction to the last."""
    days = salestxn.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    return (days.select(F.explode(F.sequence("first", "last")).alias("date"))
            .select(date_key().alias("dateKey"), "date", F.year("date").alias("year"),
                    quarter_label("date").alias("quarter"), F.month("date").alias("month")))


def rep_dimension(versions: DataFrame) -> DataFrame:
    """The dated rep versions and one member for sales without a known rep."""
    unknown = versions.sparkSession.range(1).select(F.lit(UNKNOWN_REP).cast("long").alias("repKey"))
    return versions.unionByName(unknown, allowMissingColumns=True)


def sales_fact(salestxn: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per transaction, with the rep's version that was valid on the sale date.

    Versions are looked up once for each rep ID and day, so neither a busy rep's mass of
    sales nor a long history multiplies rows.
    """
    sold = salestxn.select("repID", "date").distinct()
    held = sold.join(versions.select(F.col("repID").alias("rep"), "repKey", "valid_from", "valid_to"),
                     (parse_int("repID") == F.col("rep")) & (F.col("date") >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))))
    return (salestxn.join(held.select("repID", "date", "repKey"), ["repID", "date"], "left")
            .select("txnID", date_key().alias("dateKey"), "prodID", "custID",
                    F.coalesce("repKey", F.lit(UNKNOWN_REP)).alias("repKey"), "qty", "amount"))


def require_resolved(fact: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail unless every key of the fact table occurs exactly once in its dimension."""
    for key, dimension in dimensions.items():
        used = fact.groupBy(key).agg(F.lit(1).alias("used"))
        found = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("times"))
        wrong = used.join(found, key, "left").where("times is null or times <> 1")
        if row := wrong.first():
            raise ValueError(f"{key} {row[key]} occurs {row.times or 0} times in its dimension")
