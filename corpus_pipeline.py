"""From raw documents to token ids: the stages of preparing a training corpus.

Every stage takes the session, the documents left by the stage before and the
folder of input tables.  All but the last return the columns of ``documents``.
``run`` stores each stage's result as a table in the session's shared folder, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyhouse.config import materialize, table_path
from tallyhouse.llm import bpe, exact, language, mixing, ngram_join

CLEAR_SCORE = 0.6  # above it a language matches a text better than all others together


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language, and those that are clearly in another one
    than given; fill in languages that are missing.

    Without any labelled text there is nothing to recognise languages by: then every
    text with a letter stays, and its language stays null.  In doubt a given language is
    trusted, as the sample that languages are learned from can miss a rare one, and related
    languages share most of what a text is recognised by.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    found = language.identify(F.col("text"), model, language.LEAST_SHARE)
    # The document is kept apart from what was found, whatever its columns are called.
    both = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    fits = F.when(F.col("doc.lang").isNull(), F.col("found.lang") != language.UNKNOWN).otherwise(
        (F.col("found.lang") == F.col("doc.lang")) | (F.col("found.score") < CLEAR_SCORE))
    kept = both.where(language.has_letter(F.col("doc.text")) & fits)
    return kept.select(*[F.coalesce("doc.lang", "found.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`")
                         for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, packed as 32-bit integers, their number, and a
    digest of the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = docs.select("doc_id", "lang", "source", bpe.encode_and_decode(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids",
                        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2(F.encode("coded.decoded", "UTF-8"), 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
