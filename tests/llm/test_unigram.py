import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import unigram

# Made-up texts.
TEXTS = [None, "", "  ", "the theme then the them", "a b\tc", "日本 ÿ €uro", "thththth " * 20_000,
         "x" * 5000, "internationalisation international inter"]


@pytest.fixture(scope="module")
def pieces():
    return unigram.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")


@pytest.fixture(scope="module")
def scores(real, pieces):
    return unigram.learn_scores(real, pieces)


def best_cut(word, scores):
    """The pieces of the best cut, each word on its own and from the front."""
    unknown = min(scores.values()) - 10
    best = [(0.0, [])]
    for end in range(1, len(word) + 1):
        options = [(best[start][0] + scores[word[start:end]], best[start][1] + [word[start:end]])
                   for start in range(end) if word[start:end] in scores]
        options.append((best[end - 1][0] + unknown, best[end - 1][1] + list(word[end - 1].encode())))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_counts_equal_word_by_word_scores(spark, scores):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens int")
    got = dict(map(tuple, docs.select("doc_id", unigram.token_count(F.col("text"), scores)).collect()))
    for i, text in enumerate(TEXTS):
        if text != "x" * 5000:
            times = Counter((text or "").split())
            assert got[i] == sum(n * len(best_cut(unigram.BLANK + w, scores)) for w, n in times.items()), text


def test_whole_texts_have_as_many_tokens_as_in_the_unigram_model_of_the_library(real, scores):
    from tokenizers import Tokenizer, models
    least = min(scores.values())
    in_bytes = [(f"<0x{i:02X}>", least) for i in range(256)]
    library = Tokenizer(models.Unigram([("<unk>", least), *in_bytes, *scores.items()], 0, True))
    known, rows = {}, real.withColumn("n", unigram.token_count(F.col("text"), scores)).collect()
    assert len(rows) >= 200
    for row in rows:
        words = (row.text or "").split()
        for w in set(words) - known.keys():
            known[w] = len(library.encode(unigram.BLANK + w).ids)
        assert row.n == sum(known[w] for w in words), row.doc_id


def test_scores_are_piece_frequencies_of_the_best_cuts(spark):
    # Made-up words: "ab" is frequent as a whole, "ba" only in parts.
    pieces = [unigram.BLANK, "a", "b", "ab", unigram.BLANK + "ab", "never"]
    texts = ["ab ab ab", "ab ba", None, "", "é"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    scores = unigram.zipf_scores(pieces)
    for _ in range(2):
        times = Counter(p for t in texts for w in (t or "").split()
                        for p in best_cut(unigram.BLANK + w, scores) if p in scores)
        total = sum(times.values()) + len(pieces)
        scores = {p: math.log((times[p] + 1) / total) for p in pieces}
    assert unigram.learn_scores(docs, pieces) == pytest.approx(scores)
    assert scores[unigram.BLANK + "ab"] > scores["ab"]


def test_empty_table(spark, pieces):
    docs = spark.createDataFrame([], "doc_id long, text string")
    scores = unigram.learn_scores(docs, pieces)
    assert len(set(scores.values())) == 1
    assert docs.select(unigram.token_count(F.col("text"), scores)).count() == 0
