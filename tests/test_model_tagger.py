"""The learned tagger, judged on held-out labelled sentences it never trained on."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import model_tagger as M
from revlens.plans import jobs
from revlens.sources.exports import Exports


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_quality(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sentences = Exports(spark, folder).tagged_sentences
    test = M.labelled_tokens(sentences.where(F.col("split") == "test"))
    gold = test.withColumn("tag", F.element_at(F.array(*[F.lit(t) for t in M.TAGS]),
                                               F.col("label").cast("int") + 1))
    found = jobs.train_aspect_tagger_job(spark, folder)
    assert found.count() == test.count()
    scores = M.evaluate(found, gold).first()
    print(scale, scores)
    assert scores["token_accuracy"] >= 0.90
    assert scores["chunk_f1"] >= 0.70


def test_lexicon_is_learned_despite_negation(spark):
    # Sentences and labels are made up for this test.
    rows = []
    for i, (word, good) in enumerate([("crisp", 1), ("fresh", 1), ("stale", 0), ("bland", 0)] * 3):
        for j, between in enumerate((["was"], ["was", "hardly"], ["was", "very"])):
            tag = "B-POS" if good != (j == 1) else "B-NEG"
            tokens = ["The", "Soup", *between, word, "."]
            rows.append((i * 10 + j, tokens, ["O", tag] + ["O"] * (len(tokens) - 2), "train"))
    rows.append((999, ["Rent", "was", "odd", "."], ["B-NEG", "O", "O", "O"], "test"))
    table = spark.createDataFrame(
        rows, "sentence_id long, tokens array<string>, tags array<string>, split string")
    assert {tuple(r) for r in M.learn_lexicon(table).collect()} == {
        ("soup", "aspect", None), ("hardly", "negator", None), ("crisp", "opinion", 1),
        ("fresh", "opinion", 1), ("stale", "opinion", -1), ("bland", "opinion", -1)}


def test_reviews_are_tagged_with_the_learned_lexicon(spark, small):
    found = jobs.tag_reviews_with_model_job(spark, small)
    assert found.columns == ["business_id", "annotation", "sentiment"]
    counts = {r.sentiment: r["count"] for r in found.groupBy("sentiment").count().collect()}
    assert set(counts) == {"POS", "NEG"} and min(counts.values()) > 10
