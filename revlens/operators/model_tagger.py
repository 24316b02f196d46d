"""A learned aspect-sentiment tagger: the lexicon is learned from labelled sentences.

Labelled sentences say which phrases are aspects and whether each was judged well, but not which
word said so. The judging word is taken to be the rarest one that follows the aspect in its
clause. A word that makes the same judging word count the other way when it stands before it is
a negator; with negators known, each judging word takes the polarity that most of its sentences
agree on. The result has the shape of a hand-made lexicon, so the lexicon tagger applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators import tagger
from revlens.session import stage

TAGS = ["O", "B-POS", "I-POS", "B-NEG", "I-NEG"]
LEXICON = "term string, kind string, polarity int"


def labelled_tokens(sentences: DataFrame) -> DataFrame:
    """(sentence_id, token_index, token, label) rows from labelled sentences."""
    exploded = sentences.select("sentence_id", F.posexplode(F.arrays_zip("tokens", "tags")).alias("token_index", "t"))
    label = F.array_position(F.array(*[F.lit(t) for t in TAGS]), F.col("t.tags")) - 1
    return exploded.select("sentence_id", F.col("token_index").cast("int"),
                           F.col("t.tokens").alias("token"), label.cast("double").alias("label"))


def _judgements(sentences: DataFrame) -> DataFrame:
    """Per tagged aspect: its phrase, its polarity, and the words after it up to the next clause."""
    rows = sentences.dropDuplicates(["sentence_id"]).select(
        "sentence_id", "tags", F.transform("tokens", F.lower).alias("words"))
    places = F.transform("tags", lambda tag, i: F.struct(tag.alias("tag"), i.alias("i")))
    starts = F.filter(places, lambda p: p["tag"].startswith("B-"))

    def first_place(condition) -> Column:
        return F.coalesce(F.try_element_at(F.filter("places", condition), F.lit(1))["i"],
                          F.size("words"))

    begun = rows.select("*", places.alias("places"), F.explode(starts).alias("start"))
    ended = begun.withColumn("end", first_place(
        lambda p: (p["i"] > F.col("start.i")) & ~p["tag"].startswith("I-")))
    stop = first_place(lambda p: (p["i"] >= F.col("end")) & (
        (p["tag"] != "O") | F.get("words", p["i"]).isin(",", ";", ".")))
    return ended.withColumn("stop", stop).select(
        "sentence_id", F.col("start.i").alias("at"),
        F.array_join(F.slice("words", F.col("start.i") + 1, F.col("end") - F.col("start.i")), " ")
        .alias("aspect"), F.when(F.col("start.tag") == "B-POS", 1).otherwise(-1).alias("polarity"),
        F.slice("words", F.col("end") + 1, F.col("stop") - F.col("end")).alias("clause"))


def _judging_words(judgements: DataFrame, sentences: DataFrame, reach: int) -> DataFrame:
    """``(word, polarity, near)``: each judgement's rarest word and the words just before it."""
    frequency = (sentences.select(F.explode(F.transform("tokens", F.lower)).alias("word"))
                 .groupBy("word").count())
    words = (judgements.select("sentence_id", "at", "polarity", "clause",
                               F.posexplode("clause").alias("i", "word"))
             .where(F.col("word").rlike(r"^\p{L}")).join(frequency, "word"))
    near = F.slice("clause", F.greatest(F.col("i") - reach, F.lit(0)) + 1,
                   F.least(F.col("i"), F.lit(reach)))
    rarest = F.min_by(F.struct("word", "polarity", F.array_distinct(near).alias("near")),
                      F.struct("count", -F.col("i")))
    return words.groupBy("sentence_id", "at").agg(rarest.alias("use")).select("use.*")


def _negators(uses: DataFrame, least: int) -> DataFrame:
    """Words whose presence turns the polarity that the same judging word has without them."""
    good, bad = (F.count_if(F.col("polarity") == sign) for sign in (1, -1))
    overall = uses.groupBy("word").agg(good.alias("all_good"), bad.alias("all_bad"))
    beside = (uses.select("word", "polarity", F.explode("near").alias("term"))
              .groupBy("word", "term").agg(good.alias("good"), bad.alias("bad"))
              .join(overall, "word")
              .withColumn("other_good", F.col("all_good") - F.col("good"))
              .withColumn("other_bad", F.col("all_bad") - F.col("bad")))
    return (beside.groupBy("term").agg(
        F.expr("sum(good * other_bad + bad * other_good)").alias("turned"),
        F.expr("sum(good * other_good + bad * other_bad)").alias("kept"))
        .where((F.col("turned") > 0) & (F.col("turned") >= F.greatest(F.lit(least), 2 * F.col("kept"))))
        .select("term"))


def learn_lexicon(sentences: DataFrame, reach: int = 2, least_turns: int = 3) -> DataFrame:
    """``(term, kind, polarity)`` learned from all rows whose split is 'train'.

    ``reach`` is how many words before a judging word may negate it.
    """
    train = sentences.where(F.col("split") == "train")
    judgements = _judgements(train)
    uses = stage(_judging_words(judgements, train, reach))
    negators = stage(_negators(uses, least_turns))
    turns = negators.agg(F.collect_list("term").alias("negators"))
    vote = F.when(F.arrays_overlap("near", "negators"), -F.col("polarity")).otherwise(F.col("polarity"))
    opinions = (uses.crossJoin(turns).groupBy(F.col("word").alias("term")).agg(F.sum(vote).alias("votes"))
                .where("votes <> 0").join(negators, "term", "left_anti"))
    no_polarity = F.lit(None).cast("int").alias("polarity")
    return (judgements.select(F.col("aspect").alias("term"), F.lit("aspect").alias("kind"), no_polarity)
            .distinct().unionByName(negators.select("term", F.lit("negator").alias("kind"), no_polarity))
            .unionByName(opinions.select("term", F.lit("opinion").alias("kind"),
                                         F.signum("votes").cast("int").alias("polarity"))))


def predict(lexicon: DataFrame, sentences: DataFrame) -> DataFrame:
    """``(sentence_id, token_index, tag)`` for the tokens of labelled sentences."""
    keys = ["sentence_id"]
    tagged = tagger.tag_sentences(sentences.select(*keys, "tokens"), lexicon)
    return tagger.token_tags(tagged, keys).drop("token")


def chunk_spans(tags_by_token: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., first, last, polarity) of each B- chunk with its same-polarity I- tokens."""
    w = Window.partitionBy(*keys).orderBy("token_index")
    starts = F.col("tag").startswith("B-")
    staged = tags_by_token.where(F.col("tag") != "O").withColumn(
        "_c", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return staged.groupBy(*keys, "_c").agg(
        F.min("token_index").alias("first"), F.max("token_index").alias("last"),
        F.first(F.substring("tag", 3, 3)).alias("polarity")).drop("_c")


def evaluate(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Token accuracy and micro-averaged chunk F1 of predictions against gold tags."""
    j = predicted.select("sentence_id", "token_index", F.col("tag").alias("p")).join(
        gold.select("sentence_id", "token_index", F.col("tag").alias("g")),
        ["sentence_id", "token_index"])
    acc = j.agg(F.avg((F.col("p") == F.col("g")).cast("double")).alias("token_accuracy"))
    pc = chunk_spans(predicted, ["sentence_id"])
    gc = chunk_spans(gold, ["sentence_id"])
    tp = pc.join(gc, ["sentence_id", "first", "last", "polarity"]).count()
    n_p, n_g = pc.count(), gc.count()
    prec = tp / n_p if n_p else 0.0
    rec = tp / n_g if n_g else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return acc.withColumn("chunk_f1", F.lit(f1))
