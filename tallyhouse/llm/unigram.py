"""Token counts under a unigram model, without writing tokens.

The vocabulary is given and stays as it is; how probable its pieces are is estimated
from the documents themselves.  Their distinct words are counted once, and in a few
rounds each word is cut in the most probable way and the pieces of the cuts are counted.

The distinct new words of a batch are inserted into a trie by sorting them: in
that order every word follows the one it shares its longest prefix with.  The best
score of each prefix is therefore computed once and kept while words go on from
it, and a word's token count is what its last prefix holds.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import materialize, table_path
from .batches import text_runs

BLANK = "▁"  # stands for the blank before a word
CACHED_WORDS = 1_500_000  # per process, to bound its memory
RUN_BYTES = 1 << 22  # text counted at once; more words share more prefixes
WORD_BATCHES = 20  # Arrow batches of distinct words cut at once, for the same reason
ROUNDS = 2


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log probabilities of pieces given in order of frequency, by Zipf's law."""
    scale = math.log(sum(1 / (i + 1) for i in range(len(pieces))) or 1)
    return {piece: -math.log(i + 1) - scale for i, piece in enumerate(pieces)}


class TokenCounter:
    """Numbers of tokens in the most probable cuts of words into scored pieces.

    A character that is no piece costs one token per UTF-8 byte.  Of equally probable
    cuts, that with the longest last piece counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Every end of a piece, so that a search back from the end of a prefix stops early.
        self.ends = {piece[i:]: -math.inf for piece in scores for i in range(len(piece))} | scores
        self.unknown_score = min(scores.values(), default=0.0) - 10
        self.cache: dict[str, int] = {}

    def cuts(self, words: Iterable[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Each word, in sorted order, with the token count of all its prefixes and where
        the last piece of each starts.  The lists are reused for the next word."""
        get, unknown = self.ends.get, self.unknown_score
        before, best, tokens, starts = "", [0.0], [0], [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, first = -math.inf, -1
                for start in range(end - 1, -1, -1):
                    score = get(word[start:end])
                    if score is None:
                        break
                    score += best[start]
                    if score >= top:
                        top, first = score, start
                if best[end - 1] + unknown > top:
                    top, first = best[end - 1] + unknown, end - 1
                    tokens.append(tokens[first] + len(word[first].encode("utf-8", "replace")))
                else:
                    tokens.append(tokens[first] + 1)
                best.append(top)
                starts.append(first)
            yield word, tokens, starts
            before = word

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        return {word: tokens[-1] for word, tokens, _ in self.cuts(words)}

    def count_pieces(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece occurs in words that occur so many times."""
        found = Counter()
        for word, _, starts in self.cuts(words):
            end, times = len(word), words[word]
            while end:
                piece = word[starts[end]:end]
                if piece in self.scores:
                    found[piece] += times
                end = starts[end]
        return found

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; every word has a blank before it, null counts as empty."""
        split = [(t or "").split() for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = {w for words in split for w in words} - self.cache.keys()
        counted = self.count_words(BLANK + w for w in new)
        self.cache.update((w, counted[BLANK + w]) for w in new)
        get = self.cache.__getitem__
        return [sum(map(get, words)) for words in split]


def vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model in its order, which is that of frequency."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word of the column ``text`` and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch["text"], RUN_BYTES):
                found = Counter()
                for text in run.drop_null().to_pylist():
                    found.update(text.split())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                    names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def learn_scores(docs: DataFrame, pieces: list[str], rounds: int = ROUNDS) -> dict[str, float]:
    """Log probabilities of the given pieces in the words of all documents.

    Each round cuts every distinct word by the scores of the round before, the first by
    Zipf's law, and counts the pieces.  One is added to each count, so that no piece becomes
    impossible.  What reaches the driver is a number for each piece, however many
    documents there are.
    """
    scores = zipf_scores(pieces)
    words = materialize(word_counts(docs))
    for _ in range(rounds):
        def cut(batches: Iterator[pa.RecordBatch], counter=TokenCounter(scores)) -> Iterator[pa.RecordBatch]:
            for some in batched(batches, WORD_BATCHES):
                known = {BLANK + w: n for batch in some
                         for w, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist())}
                found = counter.count_pieces(known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                    names=["piece", "n"])

        counted = words.mapInArrow(cut, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        times = {r.piece: r.n for r in counted.collect()}
        total = math.log(sum(times.values()) + len(pieces) or 1)
        scores = {piece: math.log(times.get(piece, 0) + 1) - total for piece in pieces}
    return scores


@functools.lru_cache(maxsize=2)
def _counter(scores: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One counter per process and model, so that tasks share its cache of words."""
    return TokenCounter(dict(scores))


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """The number of tokens of a text column; 0 for null and empty texts."""
    model = tuple(scores.items())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(model)
        for texts in batches:
            for run in text_runs(texts, RUN_BYTES):
                yield pa.array(counter.count(run.to_pylist()), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Columns doc_id and n_tokens for every row of the table ``documents``.

    ``model`` names the file of the vocabulary, by default ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``; the scores of its pieces are learned from the table.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(folder, "documents"))
    scores = learn_scores(docs, vocabulary(model))
    return docs.select("doc_id", token_count(F.col("text"), scores).alias("n_tokens"))
