"""What every rep has sold, whether or not the roster knows the rep."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def rep_activity(rep_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """One row per rep of the roster or of the sales: total_sold, months_sold and the last month
    with sales.  Reps who sold nothing have 0 and no last month; sales under an unknown rep
    ID keep their row, as do those under none, with ``in_roster`` false."""
    month = F.make_date("year", "month", F.lit(1))
    sold = (rep_facts.groupBy("repID")
            .agg(F.sum("totalSold").alias("total_sold"), F.count_distinct(month).alias("months_sold"),
                 F.max(month).alias("last_month")))
    none = F.lit(0).cast("long")
    return (reps.withColumn("in_roster", F.lit(True)).join(sold, "repID", "full")
            .select("repID", "firstName", "lastName", "territory",
                    F.coalesce("in_roster", F.lit(False)).alias("in_roster"),
                    F.coalesce("total_sold", none).alias("total_sold"),
                    F.coalesce("months_sold", none).alias("months_sold"), "last_month"))
