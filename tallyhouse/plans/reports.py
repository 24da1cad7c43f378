"""Stage three: analytical queries over the fact tables.

Each query is a lazy DataFrame -> DataFrame function.  Year filters sit on
top of the fact scans so they prune; top-k per group uses ``row_number``
windows, which Spark plans with a partial ``WindowGroupLimit`` before the
shuffle, so only k rows per group and partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.parsing import month_label, month_start
from ..functions.text import fold_case_and_accents, fold_name_and_accents


def _total(col: str = "totalSold", alias: str = "total_sold"):
    return F.sum(F.col(col).cast("long")).cast("long").alias(alias)


# ---------------------------------------------------------------- warehouse queries

def quarterly_sales(pf: DataFrame, year: int = 2020) -> DataFrame:
    """Total sales of each quarter of ``year`` over all products."""
    return (pf.where(F.col("year") == year).groupBy("quarter").agg(_total())
            .orderBy("quarter"))


def quarterly_sales_for_product(pf: DataFrame, year: int, product: str) -> DataFrame:
    """Quarterly totals of one product, name matched exactly."""
    return (pf.where((F.col("year") == year) & (F.col("prodName") == product))
            .groupBy("quarter").agg(_total()).orderBy("quarter"))


def quarterly_sales_for_product_ci(pf: DataFrame, year: int, product: str) -> DataFrame:
    """Quarterly totals of every product name equal to ``product`` after Unicode
    case folding and accent removal (spaces still count)."""
    of_year = pf.where(F.col("year") == year)
    names = (of_year.select("prodName").distinct()
             .where(fold_case_and_accents("prodName") == F.lit(fold_name_and_accents(product))))
    return (of_year.join(names, "prodName", "left_semi")
            .groupBy("quarter").agg(_total()).orderBy("quarter"))


def best_selling_product(pf: DataFrame, year: int = 2020) -> DataFrame:
    """The year's product with the highest total; ties go to the smallest name."""
    return (pf.where(F.col("year") == year).groupBy("prodName").agg(_total())
            .orderBy(F.desc("total_sold"), F.asc("prodName")).limit(1))


def sales_per_rep(rf: DataFrame, year: int = 2020) -> DataFrame:
    """Each rep's total of ``year``; the names are fixed by repID."""
    return (rf.where(F.col("year") == year)
            .groupBy("repID", "firstName", "lastName").agg(_total())
            .orderBy(F.asc_nulls_last("repID")))


def _rep_year_groups(rf: DataFrame) -> DataFrame:
    return (rf.groupBy("year", "repID", "firstName", "lastName", "territory")
            .agg(_total(alias="totalSold")))


def top_reps_global_limit(rf: DataFrame, k: int = 5) -> DataFrame:
    """Top reps with one limit across all years, earliest year first."""
    return (_rep_year_groups(rf)
            .orderBy(F.asc("year"), F.desc("totalSold"), F.asc_nulls_last("repID"))
            .limit(k)
            .select("year", "repID", "firstName", "lastName", "territory", "totalSold"))


def top_reps_per_year(rf: DataFrame, k: int = 5) -> DataFrame:
    """The k best reps of every year, ranked 1..k (ties by lower repID, null last)."""
    w = Window.partitionBy("year").orderBy(F.desc("totalSold"), F.asc_nulls_last("repID"))
    return (_rep_year_groups(rf)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("year", "repID", "firstName", "lastName", "territory", "totalSold", "rank")
            .orderBy("year", "rank"))


def monthly_sales(rf: DataFrame) -> DataFrame:
    """Total sales of every month with sales, in calendar order."""
    return (rf.groupBy("year", "month").agg(_total(alias="totalSold"))
            .orderBy("year", "month"))


def monthly_sales_series(rf: DataFrame) -> DataFrame:
    """Monthly totals with the month's first day and an 'Mon YYYY' label."""
    m = monthly_sales(rf)
    return (m.withColumn("date", month_start("year", "month"))
            .withColumn("label", month_label("date"))
            .orderBy("date"))


def summarize_months(monthly: DataFrame) -> DataFrame:
    """Per year: peak and lowest month (ties to the earliest) and the mean over
    the months present."""
    peak_key = F.struct(F.col("totalSold"), (-F.col("month")).alias("m"))
    low_key = F.struct(F.col("totalSold"), F.col("month"))
    return (monthly.groupBy("year").agg(
        F.max_by("month", peak_key).alias("peak_month"),
        F.max("totalSold").alias("peak_total"),
        F.min_by("month", low_key).alias("low_month"),
        F.min("totalSold").alias("low_total"),
        F.avg("totalSold").alias("avg_total"))
        .orderBy("year"))


def monthly_sales_summary(rf: DataFrame) -> DataFrame:
    return summarize_months(monthly_sales(rf))


def limit_preview(pf: DataFrame, n: int = 10) -> DataFrame:
    """The first n product facts in a fixed order, numbered 1..n."""
    order = [F.asc("prodID"), F.asc("year"), F.asc("month"), F.asc_nulls_last("region"),
             F.asc("totalSold")]
    first = pf.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # over at most n rows
    return (first.withColumn("row_no", F.row_number().over(w))
            .select("row_no", "prodID", "prodName", "year", "quarter", "month", "region",
                    "totalSold"))


# ---------------------------------------------------------------- more analytics

def sales_by_territory_quarter(rf: DataFrame) -> DataFrame:
    """Quarterly sales per rep territory, with the number of reps who sold there."""
    return (rf.groupBy("territory", "year", "quarter")
            .agg(_total(), F.count_distinct("repID").alias("reps"))
            .orderBy("territory", "year", "quarter"))


def sales_by_region_product_year(pf: DataFrame) -> DataFrame:
    """Yearly sales per customer region and product, with the product's share
    of the region's year."""
    w = Window.partitionBy("region", "year")
    t = pf.groupBy("region", "prodName", "year").agg(_total())
    region_total = F.sum("total_sold").over(w)
    return t.withColumn("share", F.when(region_total != 0,
                                        F.col("total_sold") / region_total))


def rep_year_over_year(rf: DataFrame) -> DataFrame:
    """Each rep's yearly total against the rep's previous calendar year."""
    t = (rf.where(F.col("repID").isNotNull()).groupBy("repID", "year")
         .agg(_total(alias="total")))
    prev = t.select("repID", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    return (t.join(prev, ["repID", "year"], "left")
            .withColumn("growth", F.when(F.col("prev_total") != 0,
                                         (F.col("total") - F.col("prev_total"))
                                         / F.col("prev_total")))
            .select("repID", "year", "total", "prev_total", "growth"))


def product_share_of_year(pf: DataFrame) -> DataFrame:
    """Every product's yearly sales, share of the year and rank in the year."""
    t = pf.groupBy("year", "prodName").agg(_total())
    year_total = F.sum("total_sold").over(Window.partitionBy("year"))
    rank = F.row_number().over(Window.partitionBy("year")
                               .orderBy(F.desc("total_sold"), F.asc("prodName")))
    return (t.withColumn("share", F.when(year_total != 0, F.col("total_sold") / year_total))
            .withColumn("rank", rank)
            .select("year", "prodName", "total_sold", "share", "rank"))


def running_monthly_totals(rf: DataFrame) -> DataFrame:
    """Monthly sales with year-to-date and all-time running totals."""
    m = rf.groupBy("year", "month").agg(_total(alias="totalSold"))
    upto = Window.unboundedPreceding, Window.currentRow
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(*upto)
    allm = Window.orderBy("year", "month").rowsBetween(*upto)  # one row per month
    return (m.withColumn("ytd", F.sum("totalSold").over(ytd).cast("long"))
            .withColumn("cumulative", F.sum("totalSold").over(allm).cast("long"))
            .orderBy("year", "month"))


def top_products_per_region(pf: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of every customer region and year."""
    t = pf.groupBy("region", "year", "prodName").agg(_total())
    w = Window.partitionBy("region", "year").orderBy(F.desc("total_sold"), F.asc("prodName"))
    return t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def territory_rep_ranking(rf: DataFrame) -> DataFrame:
    """Every rep ranked within the rep's territory by yearly sales."""
    t = (rf.where(F.col("repID").isNotNull())
         .groupBy("territory", "year", "repID", "firstName", "lastName")
         .agg(_total(alias="total")))
    g = Window.partitionBy("territory", "year")
    return (t.withColumn("rank", F.row_number().over(
                g.orderBy(F.desc("total"), F.asc("repID"))))
            .withColumn("reps_in_territory", F.count(F.lit(1)).over(g))
            .select("territory", "year", "repID", "firstName", "lastName", "total", "rank",
                    "reps_in_territory"))


def product_month_pivot(pf: DataFrame, year: int = 2020) -> DataFrame:
    """One row per product: its twelve monthly totals of ``year`` and their sum."""
    months = list(range(1, 13))
    p = (pf.where(F.col("year") == year).groupBy("prodName")
         .pivot("month", months).agg(F.sum(F.col("totalSold").cast("long"))))
    cols = [F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}") for m in months]
    out = p.select("prodName", *cols)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in months), F.lit(0))
                          .cast("long"))


def product_quarter_growth(pf: DataFrame) -> DataFrame:
    """Quarter-over-quarter growth of every product (Q4 of the previous year
    precedes Q1)."""
    qn = F.substring("quarter", 2, 1).cast("int")
    t = (pf.groupBy("prodName", "year", "quarter").agg(_total(alias="total"))
         .withColumn("_q", F.col("year") * 4 + qn - 1))
    prev = t.select("prodName", (F.col("_q") + 1).alias("_q"), F.col("total").alias("prev_total"))
    return (t.join(prev, ["prodName", "_q"], "left")
            .withColumn("growth", F.when(F.col("prev_total") != 0,
                                         (F.col("total") - F.col("prev_total"))
                                         / F.col("prev_total")))
            .select("prodName", "year", "quarter", "total", "prev_total", "growth"))


def sales_rollup_calendar(pf: DataFrame) -> DataFrame:
    """Totals at month, quarter, year and grand-total level in one result."""
    r = (pf.rollup("year", "quarter", "month")
         .agg(_total(), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return r.select(level.alias("level"), "year", "quarter", "month", "total_sold")


def sales_cube_territory_product(rf: DataFrame) -> DataFrame:
    """Totals over every combination of territory, product and year, with
    grouping_id bits 4 (territory), 2 (prodName) and 1 (year) set when the
    column is aggregated away."""
    c = (rf.cube("territory", "prodName", "year")
         .agg(_total(), F.grouping_id().cast("int").alias("grouping_id")))
    return c.select("grouping_id", "territory", "prodName", "year", "total_sold")


def reconcile_fact_totals(calendar: DataFrame, pf: DataFrame, rf: DataFrame) -> DataFrame:
    """Per year: transactions and their total against both fact tables' totals."""
    s = calendar.groupBy("year").agg(F.count(F.lit(1)).alias("sales_rows"),
                                     _total("amount", "sales_total"))
    p = pf.groupBy("year").agg(_total(alias="product_facts_total"))
    r = rf.groupBy("year").agg(_total(alias="rep_facts_total"))
    out = s.join(p, "year", "left").join(r, "year", "left")
    balanced = (F.coalesce(F.col("product_facts_total") == F.col("sales_total"), F.lit(False))
                & F.coalesce(F.col("rep_facts_total") == F.col("sales_total"), F.lit(False)))
    return (out.withColumn("balanced", balanced)
            .select("year", "sales_rows", "sales_total", "product_facts_total",
                    "rep_facts_total", "balanced").orderBy("year"))


def territory_region_sales(calendar: DataFrame, customers: DataFrame, reps: DataFrame
                           ) -> DataFrame:
    """Yearly sales per rep territory and customer region: where each
    territory's reps actually sell.  Sums are taken per (rep ID text,
    customer, year) first, so the dimension joins see one row per group;
    orphan reps form the null territory and customers without a country the
    null region."""
    from ..functions.parsing import parse_int
    sums = (calendar.groupBy("repID", "custID", "year")
            .agg(F.sum(F.col("amount").cast("long")).alias("amt"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("rep", parse_int("repID")))
    with_region = sums.join(customers.select("custID", F.col("country").alias("region")),
                            "custID", "left")
    with_territory = with_region.withColumnRenamed("rep", "repNo").join(
        reps.select(F.col("repID").alias("repNo"), "territory"), "repNo", "left")
    return (with_territory.groupBy("territory", "region", "year")
            .agg(F.sum("amt").cast("long").alias("total_sold"),
                 F.sum("n").cast("long").alias("txns"),
                 F.count_distinct("repNo").alias("reps")))
