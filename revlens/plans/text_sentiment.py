"""Is a review positive? A classifier of its text, learned from the stars of earlier reviews.

Words and short phrases are hashed into features, so "not good" counts apart from "good", and a
regularised logistic regression weighs them. Both classes weigh the same however rare one is. Texts
never leave the executors; the fitted pipeline is saved and can be applied to new reviews.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_timestamp
from revlens.session import stage

_WORDS = r"(?U)[\p{L}\p{Nd}'’]+"


def _phrases(text: Column, longest: int = 3) -> Column:
    """All runs of one to ``longest`` words of a sentence, in lower case."""
    sentences = F.split(F.lower(text), r"[.!?,;\r\n]+")

    def following(words: Column, n: int) -> Column:
        def run(word: Column, at: Column) -> Column:
            later = (part for i in range(1, n) for part in (F.lit(" "), F.get(words, at + i)))
            return F.concat(word, *later)  # null where the sentence ends before

        return F.array_compact(F.transform(words, run))

    def runs(sentence: Column) -> Column:
        return F.flatten(F.transform(
            F.array(F.regexp_extract_all(sentence, F.lit(_WORDS), 0)),
            lambda words: F.flatten(F.array(words, *(following(words, n) for n in range(2, longest + 1))))))

    return F.flatten(F.transform(sentences, runs))


def dated_texts(raw_reviews: DataFrame) -> DataFrame:
    """``(review_id, stars, review_ts, phrases)`` of reviews with a text and a full date."""
    return (raw_reviews.dropDuplicates(["review_id"])
            .select("review_id", "stars", parse_timestamp("date").alias("review_ts"), "text")
            .where(F.col("review_ts").isNotNull() & (F.col("text") != ""))
            .select("review_id", "stars", "review_ts", _phrases(F.col("text")).alias("phrases")))


def learn_sentiment(reviews: DataFrame, features: int = 1 << 18) -> PipelineModel:
    """Fit on :func:`dated_texts` with 1, 2, 4 or 5 stars; both classes get half of all weight.

    Texts are turned into features once and saved, as every step of the learning reads them.
    """
    positive = F.when(F.col("stars") >= 4, 1.0).when(F.col("stars") <= 2, 0.0)
    known = reviews.withColumn("label", positive).where(F.col("label").isNotNull())
    hashing = HashingTF(inputCol="phrases", outputCol="counts", numFeatures=features, binary=True)
    counted = stage(hashing.transform(known).select("label", "counts"))
    share = counted.agg(F.avg("label")).first()[0]
    if share is None:
        raise ValueError("no rated review to learn from")
    weight = 0.5 / F.when(F.col("label") == 1, share).otherwise(1 - share)
    idf = IDF(inputCol="counts", outputCol="features", minDocFreq=3).fit(counted)
    regression = LogisticRegression(weightCol="weight", regParam=0.02, maxIter=60).fit(
        idf.transform(counted.withColumn("weight", weight)))
    return PipelineModel([hashing, idf, regression])


def contradicting_reviews(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """``(review_id, stars, positive, contradicts)``: what each text says, and if stars disagree."""
    positive = F.col("prediction") == 1
    contradicts = ((F.col("stars") >= 4) & ~positive) | ((F.col("stars") <= 2) & positive)
    return model.transform(reviews).select(
        "review_id", "stars", positive.alias("positive"),
        F.coalesce(contradicts, F.lit(False)).alias("contradicts"))
