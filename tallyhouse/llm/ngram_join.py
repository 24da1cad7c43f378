"""Similarity join of documents on their word n-grams with a MinHash forest.

Every document gets a signature of minimum hashes for each of several trees.  In
a tree, documents are ordered by signature, so those that share a prefix lie
together, as in a trie.  Whole signatures match only near-equal documents; the
prefix is shortened until a pair at the similarity threshold shares one in some
tree with the target probability.  Documents under one prefix are candidates,
and each candidate pair is then compared on its full n-gram sets.

Documents with equal n-gram sets are one class from the start, so copies cost
nothing further.  Candidates are gathered into islands, and a large island is
compared block against block in separate tasks, which hand on the number of
links of each document and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import materialize, table_path
from .batches import text_runs
from .components import components
from .shingles import mix, shingle_sets

WORDS = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 12
RECALL = 0.995
BLOCK = 256  # documents compared with as many others in one task


def prefix_length(similarity: float, recall: float, trees: int, depth: int) -> int:
    """The longest prefix that gives the wanted recall for pairs at the threshold."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def signatures(docs: DataFrame, words: int, trees: int, length: int) -> DataFrame:
    """Per document with words: two digests of its n-gram set, its size, and its
    signature prefix in every tree."""
    rng = np.random.default_rng(20)
    flips = rng.integers(0, 1 << 32, (trees, length), np.uint32)
    factors = rng.integers(0, 1 << 31, (trees, length), np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in text_runs(batch["text"]):
                ids = batch["doc_id"].slice(done, len(run))
                done += len(run)
                grams, starts = shingle_sets(run, words)
                some = np.flatnonzero(np.diff(starts))
                at = starts[some]
                if not some.size:
                    continue
                short = (grams >> np.uint64(16)).astype(np.uint32)
                prefixes = np.zeros((len(some), trees), np.uint64)
                for tree in range(trees):
                    for flip, factor in zip(flips[tree], factors[tree]):
                        least = np.minimum.reduceat((short ^ flip) * factor, at)
                        prefixes[:, tree] = mix(prefixes[:, tree] + least + np.uint64(1))
                digests = [np.add.reduceat(mix(grams + np.uint64(1), f), at).view(np.int64)
                           for f in (0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some)), *map(pa.array, digests),
                     pa.array(np.diff(starts)[some]),
                     pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * trees,
                                              prefixes.view(np.int64).ravel())],
                    names=["doc_id", "digest_1", "digest_2", "grams", "prefixes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, digest_1 long, digest_2 long, grams long, prefixes array<long>")


def linked_in_block(table: pa.Table, similarity: float) -> pa.Table:
    """Compare the documents of two blocks, or of one with itself.

    Returns per document how many documents it is linked to, and the smallest id
    that links of these blocks connect it to.
    """
    ids, size, own = (table[c].to_numpy() for c in ("rep", "size", "block"))
    sets = [np.frombuffer(b, np.uint64) for b in table["grams"].to_pylist()]
    order = np.argsort(ids)
    ids, size, own, sets = ids[order], size[order], own[order], [sets[i] for i in order]
    lengths = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    distinct, code = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(distinct), bool)
    links = np.zeros((len(ids), len(ids)), bool)
    for i, length in enumerate(lengths):
        mine = code[starts[i]:starts[i + 1]]
        held[mine] = True
        shared = np.add.reduceat(held[code], starts[:-1], dtype=np.int64)
        held[mine] = False
        links[i] = shared >= similarity * (lengths + length - shared) - 1e-9
    np.fill_diagonal(links, False)
    if own.min() != own.max():
        links &= own[:, None] != own
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root, np.where(links, root, len(ids)).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    return pa.table({"rep": ids, "links": links @ size, "root": ids[root]})


def near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``similarity`` or more.

    Expects ``doc_id``, unique and of an integer type, and ``text``; other columns
    are ignored.  Returns one row per document: doc_id, group_id (the smallest
    doc_id that links connect it to, else its own) and n_links, the number of
    documents it is linked to itself.  A text of fewer than ``words`` words counts
    as one n-gram; null texts and texts without words have no links.
    """
    length = prefix_length(similarity, recall, trees, DEPTH)
    signed = materialize(signatures(docs, words, trees, length))
    same_set = ["digest_1", "digest_2", "grams"]
    classes = signed.groupBy(same_set).agg(F.min("doc_id").alias("rep"),
                                           F.count(F.lit(1)).alias("size"))
    members = materialize(signed.drop("prefixes").join(classes, same_set)
                          .select("doc_id", "rep", "size"))
    reps = members.where("doc_id = rep").select("rep", "size")

    spots = (signed.join(reps, F.col("doc_id") == F.col("rep"))
             .select("rep", F.posexplode("prefixes").alias("tree", "prefix")))
    shared = (spots.groupBy("tree", "prefix")
              .agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    near = spots.join(shared, ["tree", "prefix"]).select(F.col("rep").alias("a"), F.col("first").alias("b"))
    islands = components(near)

    blocks = islands.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = (islands.join(blocks, "component").join(reps, F.col("node") == F.col("rep"))
              .select("rep", "size", "component", "blocks",
                      F.pmod(F.xxhash64("rep"), "blocks").alias("block")))

    @F.arrow_udf("binary")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in text_runs(texts):
                found, at = shingle_sets(run, words)
                yield pa.array([found[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())

    sets = (docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(placed, "rep")
            .withColumn("grams", grams("text")).drop("text")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("component", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j"), "rep", "size", "block", "grams"))
    linked = materialize(sets.groupBy("component", "i", "j").applyInArrow(
        lambda table: linked_in_block(table, similarity), "rep long, links long, root long"))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    by_rep = links.join(groups, F.col("rep") == F.col("node")).select("rep", "links", "component")

    found = (members.join(by_rep, "rep", "left")
             .select("doc_id", F.coalesce("component", "rep").alias("group_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return (docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, that with the smallest id."""
    gone = near_copies(docs).where("doc_id <> group_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the table ``documents``; see ``near_copies``."""
    return near_copies(spark.read.parquet(table_path(folder, "documents")))
