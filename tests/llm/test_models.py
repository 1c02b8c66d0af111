"""Learned scores: accuracy on rows kept out of training, and odd input."""

import random

import pytest
from pyspark.sql import functions as F

from ironlog.llm import language_id, quality_model, toxicity

COMMON = {"en": "the and of with this that house water going never",
          "de": "der und die nicht eine wasser gehen schule niemals auch",
          "fr": "le et les dans une maison eau jamais aussi avec",
          "es": "el y los para una casa agua nunca también con"}


def sentences(rng, vocabulary, n):
    words = vocabulary.split()
    return [" ".join(rng.choices(words, k=rng.randrange(60, 90))) for _ in range(n)]


def test_languages(spark, odd):
    rng = random.Random(1)
    rows = [(i, t, lang) for lang, v in COMMON.items() for i, t in enumerate(sentences(rng, v, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 20"))
    found = docs.where("doc_id >= 20").select("lang", model.column(F.col("text")).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0.5 < r["f"]["score"] <= 1 for r in found)
    blank = odd.where("doc_id <= 3").select(model.column(F.col("text")).alias("f")).collect()
    assert [tuple(r["f"]) for r in blank] == [("und", 0.0)] * 3
    assert odd.select(model.column(F.col("text")).alias("f")).select("f.lang").count() == odd.count()


def test_languages_without_any_or_with_one(spark, odd):
    none = language_id.fit_languages(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0] for r in odd.select(none.column(F.col("text"))["lang"]).collect()} == {"und"}
    one = language_id.fit_languages(odd.withColumn("lang", F.lit("xx")))
    assert {r[0] for r in odd.where("doc_id = 4").select(one.column(F.col("text"))["lang"]).collect()} == {"xx"}


@pytest.fixture
def labelled(spark):
    """Made-up texts; a third insults (toxic), a quarter is full of symbols (poor)."""
    rng = random.Random(2)
    docs, labels = [], []
    for i, text in enumerate(sentences(rng, COMMON["en"], 240)):
        toxic, poor = i % 3 == 0, i % 4 == 0
        words = [w + ("##" if poor else "") for w in text.split()]
        docs.append((i, " ".join(words + ["you", "idiot"] * toxic)))
        labels.append((i, int(not poor), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)],
                                  "doc_id long, quality int, toxic int"))


def test_toxicity(labelled, odd):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 160)
    assert "idiot" in model.lexicon
    got = docs.where("doc_id >= 160").select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in got)
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns and kept.count() == odd.count()


def test_quality(labelled, odd):
    docs, labels = labelled
    model = quality_model.fit_quality(docs, labels, F.col("doc_id") < 160)
    got = docs.where("doc_id >= 160").select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.7) == (r["doc_id"] % 4 != 0) for r in got)
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(F.col("text"))).collect())


def test_no_labels(labelled, odd):
    docs, labels = labelled
    for model in (toxicity.fit_toxicity(docs, labels, F.lit(False)),
                  quality_model.fit_quality(docs, labels, F.lit(False))):
        assert {r[0] for r in odd.select(model.score(F.col("text"))).collect()} == {0.5}
