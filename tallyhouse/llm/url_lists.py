"""Filtering captures by dated address lists, as the lists stood at fetch time.

A list is a log of entries that add or remove a pattern on a date.  The entries of
a pattern become intervals in which it is listed.  A capture is looked up under
every pattern that could cover its address, and only intervals that hold its fetch
time count.  Intervals are cut at the edges of fixed periods, so that patterns with
a long history are met by period, not all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

PERIOD_DAYS = 30
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)"


def host(url: Column) -> Column:
    """The lower-cased host of an address, without user, port and final dot; else empty."""
    return F.rtrim(F.regexp_extract(F.lower(F.ltrim(url)), HOST, 1), F.lit("."))


def patterns(url: Column) -> Column:
    """All patterns that cover an address: its host and the domains above it, and the
    host with each leading part of the path (``host/a``, ``host/a/b``)."""
    name = host(url)
    labels = F.split(name, r"\.")
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/*([^?#]*)", 1)
    parts = F.filter(F.split(path, "/+"), lambda p: p != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.concat_ws("/", name, F.array_join(F.slice(parts, F.lit(1), i), "/"))))
    return F.when(name != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which patterns are listed: pattern, since, until (null: still).

    ``entries`` has pattern, entered_at and listed (true: added, false: removed).  Of
    entries of one pattern at one time an addition wins.  Entries with a null in any
    of the three are ignored.
    """
    name = F.substring_index("pattern", "/", 1)
    path = F.substr(F.col("pattern"), F.length(name) + 1)  # the case of a path counts
    log = (entries.select(F.concat(F.lower(name), path).alias("pattern"), F.col("entered_at").cast("timestamp"), "listed")
           .dropna().groupBy("pattern", "entered_at").agg(F.max("listed").alias("listed")))
    ahead = Window.partitionBy("pattern").orderBy("entered_at")
    return (log.withColumn("until", F.lead("entered_at").over(ahead)).where("listed")
            .select("pattern", F.col("entered_at").alias("since"), "until"))


def listed_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """Every capture with the list entry that covered its address when it was fetched.

    ``captures`` has ``key`` (unique), url and fetched_at; ``entries`` is as for
    ``validity``.  Returns key, url, fetched_at, blocked, and the pattern and start of
    the most specific (longest) entry that applied, else null.  An interval holds its
    start but not its end.  A capture with a null url, no host or a null time is never
    blocked.  Other columns are ignored.
    """
    captures = captures.select(key, "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    period = lambda time: F.floor(F.unix_timestamp(time) / (PERIOD_DAYS * 86400))
    first, last = captures.agg(F.min(period(F.col("fetched_at"))), F.max(period(F.col("fetched_at")))).first()
    intervals = (validity(entries)
                 .withColumn("from", F.greatest(period(F.col("since")), F.lit(first or 0)))
                 .withColumn("to", F.least(F.coalesce(period(F.col("until")), F.lit(last or 0)), F.lit(last or 0)))
                 .where(F.col("from") <= F.col("to"))
                 .select("pattern", "since", "until", F.explode(F.sequence("from", "to")).alias("period")))
    asked = captures.select(key, "fetched_at", period(F.col("fetched_at")).alias("period"),
                            F.explode(patterns(F.col("url"))).alias("pattern"))
    found = (asked.join(intervals, ["pattern", "period"])
             .where((F.col("fetched_at") >= F.col("since"))
                    & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
             .groupBy(key).agg(F.max(F.struct(F.length("pattern"), "pattern", "since")).alias("entry")))
    return (captures.join(found, key, "left")
            .select(key, "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
                    F.col("entry.pattern").alias("pattern"), F.col("entry.since").alias("listed_since")))
