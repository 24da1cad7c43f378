"""Language identification with n-gram filters whose cells hold language bitmasks.

Every language has a set of byte n-grams.  One Bloom filter holds all sets: each
cell is a bitmask with one bit per language, and ANDing the cells of an n-gram
gives every language that contains it.  A text is scored by counting, per
language, how many of its n-grams have that language's bit.  The share of
n-grams that would match by chance is known from how full the language's slice
of the filter is, and is taken off before the counts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import table_path
from .batches import text_bytes, text_runs

N = 4  # bytes per n-gram
CELL_BITS = 20  # the filter has 2**CELL_BITS cells
PROBES = (0x9E3779B1, 0x85EBCA77)  # odd multipliers, one per hash function
TRAINING_DOCS = 5_000  # per language
UNKNOWN = "und"
LEAST_SHARE = 0.05  # texts match languages of other scripts less, their own far more


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte of the texts, as 32-bit codes, and where
    each text starts, with the total last.  Line feeds surround texts."""
    data, starts = text_bytes(texts, N - 1)
    wide = np.concatenate([np.full(1, 10, np.uint8), data, np.full(N, 10, np.uint8)])
    codes = np.zeros(len(data), np.uint32)
    for i in range(N):
        codes |= wide[i:i + len(data)].astype(np.uint32) << np.uint32(8 * i)
    for i in range(1, N - 1):  # these would reach into the next text
        codes[starts[1:] - i] = 0x0A0A0A0A
    return codes, starts


def cells(codes: np.ndarray, probe: int) -> np.ndarray:
    return (codes * np.uint32(probe)) >> np.uint32(32 - CELL_BITS)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values; ``starts`` has the total length last."""
    return np.add.reduceat(values, starts[:-1], dtype=np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``languages`` in bit order, the filter's cells, and each language's chance rate."""

    languages: list[str]
    masks: np.ndarray  # [words of 8 languages, cells]
    chance: np.ndarray

    @classmethod
    def build(cls, filled: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter from the numbers of the cells that each language fills."""
        languages = sorted(filled)
        masks = np.zeros((max(1, -(-len(languages) // 8)), 1 << CELL_BITS), np.uint8)
        chance = np.ones(len(languages))
        for i, language in enumerate(languages):
            masks[i // 8, filled[language]] |= np.uint8(1 << i % 8)
            chance[i] = (len(filled[language]) / masks.shape[1]) ** len(PROBES)
        return cls(languages, masks, chance)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the share of n-grams that the language contains."""
        codes, starts = ngrams(pc.utf8_lower(texts))
        spots = [cells(codes, probe) for probe in PROBES]
        total = np.maximum(np.diff(starts), 1)
        shares = np.zeros((len(texts), len(self.languages)))
        for word, masks in enumerate(self.masks):
            found = masks[spots[0]]
            for spot in spots[1:]:
                found &= masks[spot]
            for i in range(8 * word, min(8 * word + 8, len(self.languages))):
                hits = sums((found >> np.uint8(i % 8)) & np.uint8(1), starts) / total
                chance = min(self.chance[i], 0.99)
                shares[:, i] = np.clip((hits - chance) / (1 - chance), 0, 1)
        return shares


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Columns lang, gram, n: how often each n-gram occurs in each language's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                own = batch["text"].filter(pc.equal(batch["lang"], lang))
                for run in text_runs(own):
                    gram, n = np.unique(ngrams(pc.utf8_lower(run))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(gram), pa.string()),
                         pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                        names=["lang", "gram", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def filled_cells(grams: DataFrame) -> dict[str, np.ndarray]:
    """The numbers of the filter cells that the n-grams (lang, gram) of each language fill.

    Executors pack them into bitmaps, so the driver gets ``2**CELL_BITS`` bits a language
    however many n-grams there are.
    """
    low = F.col("gram").bitwiseAND(0xFFFF)
    # The product of two 32-bit numbers, modulo 2**32, without going beyond 64 bits.
    spots = [F.shiftright((F.shiftright("gram", 16) * p % 0x10000 * 0x10000 + low * p) % (1 << 32), 32 - CELL_BITS) + 1
             for p in PROBES]
    cell = grams.select("lang", F.explode(F.array(*spots)).alias("cell"))
    maps = cell.groupBy("lang", F.bitmap_bucket_number("cell").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    found: dict[str, list] = {}
    for r in maps.toLocalIterator():
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little"))
        found.setdefault(r.lang, []).append(bits + (r.part - 1) * 8 * len(r.bits))
    return {lang: np.concatenate(parts) for lang, parts in found.items()}


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS, keep_share: float = 0.3
                    ) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of a sample of about ``training_docs`` rows per language.

    The sample is drawn by a hash of ``doc_id``, so reruns agree; a language with fewer rows
    is taken whole.  A language holds an n-gram if the n-gram is at least ``keep_share``
    times as frequent there as in the language where it is most frequent; passages quoted
    from other languages therefore don't blur the sets.  Rows with a null text or
    language teach nothing; without any rows there are no languages.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.select("doc_id", F.col("lang").cast("string"), "text")
    rows = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))  # one row per language
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = known.join(F.broadcast(rows), "lang").where(draw * F.col("rows") < 1_000_000 * training_docs)
    counts = count_ngrams(sample)
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = counts.join(F.broadcast(total), "lang").withColumn("share", F.col("n") / F.col("total"))
    best = share.groupBy("gram").agg(F.max("share").alias("best"))
    held = share.join(best, "gram").where(F.col("share") >= keep_share * F.col("best"))
    return LanguageFilter.build(filled_cells(held.select("lang", "gram")))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, model: LanguageFilter, least_share: float = 0.0) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``lang`` is the language holding the largest share of the text's n-grams, the
    first in code point order of equals; ``score`` is that share against the sum
    over all languages.  A text that is null or has no letter, or any text if the
    model knows no language, gets ``und`` and 0; so does a text of which no language
    holds ``least_share``.  The ends of a text always match, so very short ones pass.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages or [UNKNOWN], object)
        for texts in batches:
            for run in text_runs(texts):
                shares = model.shares(run) if model.languages else np.zeros((len(run), 1))
                best = shares.max(axis=1)
                score = np.where(best < least_share, 0, best / np.maximum(shares.sum(axis=1), 1e-9))
                lang = np.where(best < least_share, UNKNOWN, names[shares.argmax(axis=1)])
                yield pa.StructArray.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(score)],
                    names=["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), guess(text)).otherwise(unknown)


def is_held_out(key: Column) -> Column:
    """Whether a document belongs to the fifth of all that no model learns from."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return (docs.select("doc_id", identify(F.col("text"), model).alias("found"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), "found.score"))
