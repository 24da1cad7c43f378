"""Territories over time: what the dated rep rosters say about each rep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..config import materialize
from ..functions.parsing import parse_int
from ..operators.sequence import assign_sequence
from .load import roster_records, validate_roster


def dated_rosters(history: DataFrame) -> DataFrame:
    """The reps of each roster date, with territories trimmed.

    ``history`` holds one document per row (file_name, roster_date, content).  Of
    several documents for one date the last by file name counts.
    """
    current = history.groupBy("roster_date").agg(F.max("file_name").alias("file_name"))
    docs = history.withColumn("modified_at", F.col("roster_date").cast("timestamp"))
    records = materialize(roster_records(docs))
    validate_roster(records, ["file_name", "repID"])
    return (records.join(current, "file_name")
            .select("roster_date", "repID", "firstName", "lastName",
                    F.trim("territory").alias("territory")).distinct())


def territory_moves(rosters: DataFrame) -> DataFrame:
    """Reps listed with another territory than in the latest earlier roster that has them."""
    earlier = Window.partitionBy("repID").orderBy("roster_date")
    return (rosters.withColumn("last_listed", F.lag("roster_date").over(earlier))
            .withColumn("from_territory", F.lag("territory").over(earlier))
            .where("territory <> from_territory")
            .select("repID", F.col("roster_date").alias("moved_on"), "last_listed", "firstName",
                    "lastName", "from_territory", F.col("territory").alias("to_territory")))


def territory_periods(rosters: DataFrame) -> DataFrame:
    """Each rep's territories with the first day they held and the day they ended
    (null for the latest): one row per stay, however many rosters repeat it."""
    by_date = Window.partitionBy("repID").orderBy("roster_date")
    starts = (rosters.withColumn("before", F.lag("territory").over(by_date))
              .where("before IS NULL OR territory <> before"))
    return starts.select("repID", "territory", F.col("roster_date").alias("since"),
                         F.lead("roster_date").over(by_date).alias("until"))


def rep_versions(rosters: DataFrame) -> DataFrame:
    """The rep dimension with its history: one row per rep and period in which name and
    territory stayed the same.

    A version begins with the first roster that lists the rep, or lists it with another
    name or territory than the latest one before; a roster without the rep ends nothing.
    repKey numbers versions by their first day, then repID, so later rosters change no
    earlier key.  valid_to is null for a rep's last version, and last_listed is the
    latest roster of the version that has the rep.
    """
    by_date = Window.partitionBy("repID").orderBy("roster_date")
    what = F.struct("firstName", "lastName", "territory")
    marked = rosters.withColumn("begins", (~what.eqNullSafe(F.lag(what).over(by_date))).cast("int"))
    versions = (marked.withColumn("version", F.sum("begins").over(by_date))
                .groupBy("repID", "version", "firstName", "lastName", "territory")
                .agg(F.min("roster_date").alias("valid_from"), F.max("roster_date").alias("last_listed")))
    following = F.lead("valid_from").over(Window.partitionBy("repID").orderBy("valid_from"))
    return (assign_sequence(versions.withColumn("valid_to", F.date_sub(following, 1)),
                            ["valid_from", "repID"], "repKey")
            .select("repKey", "repID", "firstName", "lastName", "territory", "valid_from", "valid_to",
                    "last_listed"))


def territory_sales_at_sale_date(salestxn: DataFrame, rosters: DataFrame) -> DataFrame:
    """Yearly sales by the territory each rep held on the sale date, next to the
    credit by the territories of the latest rosters.

    Sales are summed per rep and day first, so the join by date sees neither single
    transactions nor a busy rep's mass of rows.
    """
    daily = (salestxn.groupBy(parse_int("repID").alias("repID"), "date")
             .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("sold")))
    periods = materialize(territory_periods(rosters))
    then = periods.select(F.col("repID").alias("rep"), F.col("territory").alias("at_sale"),
                          "since", "until")
    now = periods.where("until IS NULL").select("repID", F.col("territory").alias("now"))
    held = ((F.col("repID") == F.col("rep")) & (F.col("date") >= F.col("since"))
            & (F.col("until").isNull() | (F.col("date") < F.col("until"))))
    credited = daily.join(then, held, "left").join(now, "repID", "left")
    either = F.explode(F.array(F.struct(F.col("at_sale").alias("territory"), F.lit(True).alias("then")),
                               F.struct(F.col("now").alias("territory"), F.lit(False).alias("then"))))

    def total(value: str, then: bool):
        return F.sum(F.when(F.col("credit.then") == then, F.col(value)).otherwise(0))

    return (credited.select(F.year("date").alias("year"), "txns", "sold", either.alias("credit"))
            .groupBy(F.col("credit.territory").alias("territory"), "year")
            .agg(total("txns", True).alias("txns_at_sale"), total("sold", True).alias("sold_at_sale"),
                 total("txns", False).alias("txns_now"), total("sold", False).alias("sold_now")))
