"""Quality rules learned as a decision list over plain text statistics.

Everything is DataFrame expressions: the statistics of a text, the counts that rules
are learned from, and the rules themselves, which come out as one ordered ``CASE``.

Rules are found by sequential covering.  On two thirds of the labelled rows, a rule
grows condition by condition, each a threshold on one statistic, as long as that
makes it more exact.  On the other third, conditions are cut off the end again if the
rule does as well without them.  Rows that a rule covers are set aside before the
next one is grown.  A learning step reads a table of counts, never the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import materialize, table_path

WINDOW = 8
BLANKS = r"[\x20\x09-\x0D]+"
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = ["n_words", "word_length", "symbol_share", "capital_share", "dup_lines_per_word",
              "repeat_share", "distinct_share"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(
                F.get(places, i + 1) - p, F.lit(window)))), F.lit(0).cast("long"), lambda a, b: a + b)

    def twice(runs: Column) -> Column:
        again = F.filter(runs, lambda r, i: F.coalesce(F.get(runs, i - 1)["h"] == r["h"], F.lit(False))
                         | F.coalesce(F.get(runs, i + 1)["h"] == r["h"], F.lit(False)))
        return bound(F.sort_array(F.transform(again, lambda r: r["at"])), covered)

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(bound(runs, twice)))

    def hashed(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(own) - window + 1),
                           lambda i: F.xxhash64(F.slice(own, i, window)))

    return bound(words, lambda own: F.when(F.size(own) < window, F.lit(0).cast("long"))
                 .otherwise(bound(hashed(own), count)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every text: doc_id, ``BASE`` as whole numbers and ``STATISTICS``.

    Words are runs of anything but blanks and the control characters 9 to 13.  Null
    counts as empty, and shares of nothing are 0.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        bound(F.array_remove(F.split(text, BLANKS), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).alias("distinct"),
            repeated_words(words).alias("n_repeat_words"))).alias("words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
        bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    n_words, chars = F.col("words.n_words"), F.col("word_chars")
    return counted.select(
        "doc_id", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.n_repeat_words").alias("n_repeat_words"),
        share(chars, n_words).alias("word_length"), share(F.col("n_symbols"), chars).alias("symbol_share"),
        share(F.col("capitals"), chars).alias("capital_share"),
        share(F.col("n_dup_lines"), n_words).alias("dup_lines_per_word"),
        share(F.col("words.n_repeat_words"), n_words).alias("repeat_share"),
        share(F.col("words.distinct"), n_words).alias("distinct_share"))


class Condition(NamedTuple):
    """A threshold on one statistic: above it, or else at most it."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


def all_of(conditions: list[Condition]) -> Column:
    met = F.lit(True)
    for condition in conditions:
        met = met & condition.column()
    return met


def gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained about bad rows by narrowing a rule."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def grow(rows: DataFrame, thresholds: dict[str, list[float]], most: int) -> list[Condition]:
    """Add the condition that gains most until the rule is exact or nothing gains."""
    rule: list[Condition] = []
    # The place of each value among the thresholds; counts by place give all conditions.
    places = F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), sum((F.col(name) > t).cast("int") for t in cuts).alias("place"))
        for name, cuts in thresholds.items())))
    while len(rule) < most:
        counts = (rows.where(all_of(rule)).select("bad", places.alias("at")).groupBy("at.name", "at.place")
                  .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
        first = [r for r in counts if r["name"] == STATISTICS[0]]
        bad, good = sum(r.bad for r in first), sum(r.good for r in first)
        if not bad or not good:
            break
        options = []
        for name, cuts in thresholds.items():
            own = [r for r in counts if r["name"] == name]
            for i, cut in enumerate(cuts):
                over = [sum(r[side] for r in own if r.place > i) for side in ("bad", "good")]
                options.append((gain(*over, bad, good), Condition(name, True, cut)))
                options.append((gain(bad - over[0], good - over[1], bad, good), Condition(name, False, cut)))
        best, condition = max(options, default=(0.0, None))
        if best <= 1e-9:
            break
        rule.append(condition)
    return rule


def learn_rules(rows: DataFrame, exactness: float = 0.95, least_bad: int = 3, most_rules: int = 8,
                most_conditions: int = 3, cuts: int = 24) -> list[list[Condition]]:
    """Rules that pick out bad rows, in order; each is a conjunction of conditions.

    ``rows`` has doc_id, ``bad`` (1 or 0) and ``STATISTICS``.  A rule is kept if at
    least ``exactness`` of what it covers of the rows set aside for pruning is bad,
    and at least ``least_bad`` such rows are.  Learning ends with the first rule that
    is not, so no bad rows, or none at all, give no rules.
    """
    rows = rows.withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    quantiles = rows.agg(*(F.percentile_approx(
        F.when(F.col("bad") == side, F.col(name)), [(i + 0.5) / cuts for i in range(cuts)], 10_000)
        .alias(f"{name}_{side}") for name in STATISTICS for side in (0, 1))).first()
    thresholds = {name: sorted({*(quantiles[f"{name}_0"] or []), *(quantiles[f"{name}_1"] or [])})
                  for name in STATISTICS}
    rules: list[list[Condition]] = []
    while all(thresholds.values()) and len(rules) < most_rules:
        rule = grow(rows.where("not prune"), thresholds, most_conditions)
        if not rule:
            break
        tests = [all_of(rule[:n + 1]).cast("int") for n in range(len(rule))]
        found = rows.where("prune").agg(*(F.coalesce(F.sum(test * side), F.lit(0)) for test in tests
                                          for side in (F.col("bad"), 1 - F.col("bad")))).first()
        worth = lambda n: (found[2 * n] + 1) / (found[2 * n] + found[2 * n + 1] + 2)
        best = max(range(len(rule)), key=lambda n: (worth(n), -n))
        bad, good = found[2 * best], found[2 * best + 1]
        if bad < least_bad or bad < exactness * (bad + good):
            break
        rules.append(rule[:best + 1])
        rows = rows.where(~all_of(rules[-1]))
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that a row meets; null if it meets none."""
    found = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(all_of(rule), i).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which documents to keep, by two fixed limits and then by learned rules.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0: bad, 1: good; others
    and null are ignored).  A text fails at once with fewer than 20 words, or if over
    30% of its words lie in repeated runs.  Returns doc_id, ``BASE``, base_failed, kept
    and rule, the number of the learned rule that a dropped document meets.
    """
    texts = materialize(text_statistics(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    known = labels.where("quality in (0, 1)").select("doc_id", (1 - F.col("quality")).cast("int").alias("bad"))
    rules = learn_rules(materialize(texts.where(~failed).join(known, "doc_id")
                                    .select("doc_id", "bad", *STATISTICS)))
    return (texts.withColumn("base_failed", failed)
            .withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .select("doc_id", *BASE, "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the table ``documents`` by rules learned from ``labels``; see ``judge``."""
    return judge(spark.read.parquet(table_path(folder, "documents")),
                 spark.read.parquet(table_path(folder, "labels")))
