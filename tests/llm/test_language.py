from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm import language

# Made-up texts.
ROWS = [(1, "the cat and the dog that was there", "en"), (2, "der hund und die katze sind nicht da", "de"),
        (3, None, "en"), (4, "", "de"), (5, "123 ... !!", "en"), (6, "the dog and the cat", None),
        (7, "the cat and the dog that was there", "en"), (8, "die katze und der hund " * 20_000, "de")]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_are_recognised(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts(spark):
    model = language.learn_languages(table(spark, ROWS))
    assert model.languages == ["de", "en"]
    docs = table(spark, ROWS).withColumn("score", F.lit("clash"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(F.col("text"), model)
                                                  .alias("found")).collect()}
    assert [got[i].lang for i in range(1, 9)] == ["en", "de", "und", "und", "und", "en", "en", "de"]
    assert got[3].score == 0 and got[1] == got[7] and 0.5 < got[1].score <= 1


def test_no_rows_to_learn_from(spark):
    model = language.learn_languages(table(spark, []))
    row = table(spark, ROWS).select(language.identify(F.col("text"), model).alias("found")).first()
    assert tuple(row.found) == ("und", 0)
    assert table(spark, []).select(language.identify(F.col("text"), model)).count() == 0


def test_filter_finds_all_members_and_corrects_for_chance(spark):
    rng = np.random.default_rng(5)
    members = {f"l{i:02}": rng.integers(0, 2**32, 30_000, dtype=np.uint32) for i in range(10)}
    grams = spark.createDataFrame(pd.concat(pd.DataFrame({"lang": name, "gram": codes.astype(np.int64)})
                                            for name, codes in members.items()))
    model = language.LanguageFilter.build(language.filled_cells(grams))
    for i, grams in enumerate(members.values()):
        found = np.bitwise_and.reduce([model.masks[i // 8, language.cells(grams, p)]
                                       for p in language.PROBES])
        assert ((found >> (i % 8)) & 1).all()
    letters = "".join(map(chr, rng.integers(97, 123, 50_000)))
    assert model.shares(pa.array([letters])).max() < 0.01


def test_shares_equal_a_count_of_every_ngram(spark):
    """With few n-grams the filter has no false matches, so shares are those of plain sets."""
    known = [(i, text, lang) for i, text, lang in ROWS if text and lang and i < 8]
    model = language.learn_languages(table(spark, known))

    def grams(text):
        padded = f"\n{text}\n\n\n".encode()
        cut = [padded[i:i + 4] for i in range(len(padded) - 3)]
        return cut + [b"\n\n\n\n"] * 2

    counts = {lang: Counter(g for _, t, own in known if own == lang for g in grams(t)) for lang in ("de", "en")}
    share = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()}
    held = {lang: {g for g, s in own.items() if s >= 0.3 * max(o.get(g, 0) for o in share.values())}
            for lang, own in share.items()}
    texts = ["the dog and die katze", "a", "nothing shared: 99"]
    expected = [[sum(g in held[lang] for g in grams(t)) / len(grams(t)) for lang in ("de", "en")] for t in texts]
    assert np.allclose(model.shares(pa.array(texts)), expected, atol=1e-3)


def test_a_language_of_one_short_text_is_learned(spark):
    rows = [*ROWS, (9, "ole hyvä", "fi")]
    model = language.learn_languages(table(spark, rows), training_docs=2)
    docs = table(spark, rows).where("doc_id = 9")
    assert docs.select(language.identify(F.col("text"), model)["lang"]).first()[0] == "fi"
