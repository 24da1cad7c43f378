"""Mixing sources to target weights by apportioning words.

Every source has a target number of words.  Words are seats, and the Sainte-Lague
method gives them to the sources by highest quotients, once over the whole table, so
the quotas are whole and add up.  Documents are dealt into shards of bounded size.  A
source's quota is split over its shards by rounding running totals, so that what one
shard rounds off goes to the next.  In a shard, the documents of a source form one
stream, cut into blocks of equal length.  Which blocks fill the quota is drawn with a
fixed seed, the last one in part; a quota larger than the stream takes it whole as
often as it fits and draws the remainder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..config import materialize, table_path

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 32
SHARD_DOCS = 2000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the total size out over the sources by weight.

    ``sources`` has one row per source: source, source_size.  In code point order,
    null last, sources weigh ``weights``, repeating.  No target exceeds ``repeats``
    times its source's size; what that leaves over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sources.withColumn("position", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("position") - 1) % len(weights) + 1))
               .withColumn("most", F.col("source_size") * repeats))
    # Sources reach their limit in this order.  The level (words per unit of weight)
    # rises while those at their limit drop out, and is highest once no more do.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "position")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (weighed.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / (1, 3, 5, ...); party i gets at most ``most[i]``.

    Rounding votes * level gives each party its quotients above 1 / (2 * level).  The
    highest level that doesn't give too many seats is found by halving; only equal
    quotients are then left, and the first of them get the rest.
    """
    most = np.where(votes > 0, most, 0)
    if seats >= most.sum():
        return most

    def given(level: float) -> np.ndarray:
        return np.minimum(most, np.floor(votes * level + 0.5)).astype(np.int64)

    low, high = 0.0, float((most[most > 0] / votes[most > 0]).max()) + 1
    while low < (level := (low + high) / 2) < high:
        low, high = (level, high) if given(level).sum() <= seats else (low, level)
    got = given(low * (1 - 1e-14))  # equal quotients may differ by rounding errors
    next_quotient = np.where(got < most, votes / (2 * got + 1), -1)
    got[np.argsort(-next_quotient, kind="stable")[:seats - got.sum()]] += 1
    return got


def source_quotas(sources: pd.DataFrame, repeats: int) -> pd.DataFrame:
    """Add to all sources the whole number of words that the mix takes of each."""
    sources = sources.sort_values("position", ignore_index=True)
    votes = sources["target"].to_numpy()
    return sources.assign(quota=apportion(votes, int(round(votes.sum())),
                                          sources["source_size"].to_numpy() * repeats))


def shard_quotas(dealt: DataFrame, seed: int) -> DataFrame:
    """Split each source's quota over its shards: rows of shard, position, quota.

    A shard gets what the rounded running total grows by, in an order of shards drawn
    for each source.
    """
    parts = (dealt.groupBy("position", "shard", "source_size", "source_quota")
             .agg(F.sum("size").alias("words")).where("words > 0"))
    so_far = (Window.partitionBy("position")
              .orderBy(F.xxhash64("position", "shard", F.lit(seed)), "shard")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Decimals, as the product of two word counts can exceed 64 bits.
    share = "cast({} as decimal(19)) * cast(source_quota % source_size as decimal(19)) div source_size"
    # The keys are new columns, so that ``dealt`` can be grouped with the result.
    return (parts.withColumn("upto", F.sum("words").over(so_far))
            .select(F.col("shard").alias("shard"), F.col("position").alias("position"),
                    (F.expr("source_quota div source_size * words") + F.expr(share.format("upto"))
                     - F.expr(share.format("(upto - words)"))).alias("quota")))


def take_blocks(shard: pd.DataFrame, quotas: pd.DataFrame, block_words: int, seed: int) -> pd.DataFrame:
    """Words taken of each document of one shard: doc_id, size, source_size, target, taken."""
    shard = shard.sort_values(["position", "draw", "doc_id", "size"], ignore_index=True)
    quota_of = dict(zip(quotas["position"], quotas["quota"]))
    taken = []
    for position, sizes in shard.groupby("position", sort=True)["size"]:
        edges = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
        words = edges[-1]
        if not words:
            taken.append(np.zeros(len(sizes), np.int64))
            continue
        whole, rest = divmod(quota_of[position], words)
        blocks = np.full(-(-words // block_words), block_words)
        blocks[-1] -= len(blocks) * block_words - words
        rng = np.random.Generator(np.random.PCG64([seed, int(shard["shard"][0]), position]))
        drawn = rng.permutation(len(blocks))
        part = np.zeros(len(blocks), np.int64)
        part[drawn] = np.clip(rest - (np.cumsum(blocks[drawn]) - blocks[drawn]), 0, blocks[drawn])
        # Words drawn up to each place in the stream, by whole blocks and the start of one.
        full = np.concatenate([[0], np.cumsum(part)])
        at = np.minimum(edges // block_words, len(blocks) - 1)
        drawn_upto = full[at] + np.minimum(edges - at * block_words, part[at])
        taken.append(whole * np.diff(edges) + np.diff(drawn_upto))
    shard["taken"] = np.concatenate(taken)
    return shard[["doc_id", "size", "source_size", "target", "taken"]]


def mix(docs: DataFrame, weights: tuple = WEIGHTS, repeats: int = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Expects ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    doc_id, size (words of the text, 0 for null), source_size, target (of the
    document's source) and taken, at most ``repeats`` times the size.  Null is a
    source of its own; repeated rows each count.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), "source",
                                    word_count(F.col("text")).alias("size")))
    weighed = (targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
               .withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    sources = materialize(weighed.groupBy().applyInPandas(
        lambda all_sources: source_quotas(all_sources, repeats),
        "source string, source_size long, target double, position int, quota long"))
    shards = max(1, -(-sizes.count() // SHARD_DOCS))
    draw = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sizes.withColumnRenamed("source", "name")
             .join(sources, F.col("name").eqNullSafe(F.col("source")))
             .select("doc_id", "size", "source_size", "target", "position", draw.alias("draw"),
                     F.pmod(draw, F.lit(shards)).alias("shard"), F.col("quota").alias("source_quota")))
    return dealt.groupBy("shard").cogroup(shard_quotas(dealt, seed).groupBy("shard")).applyInPandas(
        lambda shard, quotas: take_blocks(shard, quotas, block_words, seed),
        "doc_id long, size long, source_size long, target double, taken long")


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents as often as the mix takes them, by whole documents.

    The part of a document that is left after its whole repeats decides, with a
    fixed draw, whether it appears once more.  Needs unique ``doc_id``s; a repeated
    document keeps its id.
    """
    times = F.coalesce(F.try_divide("taken", "size"), F.lit(0.0))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1_000_000)) / 1_000_000
    copies = (mix(docs, seed=seed).select("doc_id", F.floor(times + chance).cast("int").alias("copies"))
              .where("copies > 0")
              .select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .select("doc_id"))
    return docs.join(copies, "doc_id").select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the table ``documents``; see ``mix``."""
    return mix(spark.read.parquet(table_path(folder, "documents")))
