"""Search of texts for licence notices by an exact set-similarity join.

Texts are cut into overlapping blocks, so that every stretch as long as the longest template lies
whole in one of them. A block matches a template if it holds a given share of the template's
different words. Words are put in one order, rarest in the corpus first; to match, a block and a
template must then share one of the first few words of both, which most blocks fail at once. The
lengths and the places of a shared word rule out further pairs before words are compared. No match
is lost. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tables import bind, text_of

#: Phrases that name a licence if their words stand one after the other.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Opening words of common notices, found with changes too.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except "
                 "in compliance with the license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the "
             "terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
_MATCH = "array<struct<start:int,n_words:int,label:string,share:double,phrase:boolean>>"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case.

    ``lower`` also changes other letters, which moves no word boundary; only the Kelvin sign would
    become an ASCII letter, so another letter takes its place first.
    """
    lower = F.lower(F.replace(text, F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(lower, r"[\x00-/:-`{-\x7F]+"), "")


def _order(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words, those rarest in the whole corpus first."""
    counts = (texts.select(F.explode(words_of(F.col("text"))).alias("word"))
              .where(F.col("word").isin(sorted(vocabulary))).groupBy("word").count())
    found = dict(counts.collect())
    return sorted(vocabulary, key=lambda word: (found.get(word, 0), word))


def _template_index(spark: SparkSession, order: list[str], phrases, notices,
                    share: float) -> tuple[DataFrame, set[str], int]:
    """Templates by each word of their prefix, all these words, and the fewest words needed."""
    rows, prefix, least = [], set(), len(order)
    templates = [(*t, 1.0, True) for t in phrases] + [(*t, share, False) for t in notices]
    for label, text, wanted, phrase in templates:
        words = text.split()
        ordered = sorted(set(words), key=order.index)
        need = math.ceil(wanted * len(ordered) - 1e-9)
        least = min(least, need)
        for at, word in enumerate(ordered[:len(ordered) - need + 1]):
            prefix.add(word)
            rows.append(F.struct(
                F.lit(word).alias("word"), F.lit(at).alias("template_at"),
                F.lit(need).alias("need"), F.lit(label).alias("label"),
                F.lit(phrase).alias("phrase"), F.array(*map(F.lit, words)).alias("template"),
                F.array(*map(F.lit, ordered)).alias("template_words")))
    return spark.range(1).select(F.inline(F.array(*rows))), prefix, least


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases=PHRASES, notices=NOTICES, share: float = 0.9,
                  block: int = 64) -> DataFrame:
    """``(<id_column>, n_words, matches)``, one row per row of ``docs``.

    ``matches`` lists, by first word, every place where the words of one of ``phrases`` stand in a
    row (``phrase`` true), and every block that holds at least ``share`` of the different words of
    one of ``notices``; ``share`` there is what it holds. Words count from 0. Blocks start every
    ``block`` words and reach far enough into the next to hold any template whole. Missing and
    empty texts have no words. Rows that repeat an id are searched one by one.
    """
    longest = max(len(text.split()) for _, text in (*phrases, *notices))
    vocabulary = {word for _, text in (*phrases, *notices) for word in text.split()}
    rows = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    order = _order(rows, vocabulary)
    index, prefix, least = _template_index(docs.sparkSession, order, phrases, notices, share)
    telling = F.array(*map(F.lit, sorted(prefix)))

    def candidates(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(block))
        blocks = F.transform(starts, lambda start: F.struct(
            start.alias("start"), F.slice(words, start + 1, block + longest - 1).alias("words")))
        return F.struct(F.size(words).alias("n_words"), F.filter(
            blocks, lambda b: F.arrays_overlap(b["words"], telling)).alias("blocks"))

    searched = (rows.select(F.monotonically_increasing_id().alias("row"), "id",
                            bind(words_of(F.col("text")), candidates).alias("found"))
                .select("row", "id", "found.n_words", F.explode_outer("found.blocks").alias("b")))
    ordered = F.array_intersect(F.array(*map(F.lit, order)), F.col("b.words"))
    tokens = (searched.select("row", "id", "n_words", "b", ordered.alias("ordered"))
              .select("*", F.posexplode_outer(F.slice(
                  "ordered", 1, F.greatest(F.size("ordered") - least + 1, F.lit(0)))
              ).alias("at", "word")))
    common = F.array_intersect("ordered", "template_words")
    possible = F.least(F.size("ordered") - F.col("at"),
                       F.size("template_words") - F.col("template_at")) >= F.col("need")
    pairs = tokens.join(F.broadcast(index), (tokens["word"] == index["word"]) & possible, "left")
    held = F.size(common) / F.size("template_words")
    # A pair may share several prefix words; only the row of the first one counts.
    matched = (F.size(common) >= F.col("need")) & (F.get(common, F.lit(0)) == tokens["word"])
    places = F.filter(
        F.sequence(F.lit(0), F.least(F.size("b.words"), F.lit(block)) - 1),
        lambda i: F.slice("b.words", i + 1, F.size("template")) == F.col("template"))

    def match(start: Column, n_words: Column, part: Column) -> Column:
        return F.struct(start.alias("start"), n_words.alias("n_words"), F.col("label"),
                        part.cast("double").alias("share"), F.col("phrase"))

    found = F.when(matched & F.col("phrase"), F.transform(
        places, lambda i: match(F.col("b.start") + i, F.size("template"), F.lit(1.0)))
    ).when(matched, F.array(match(F.col("b.start"), F.size("b.words"), held)))
    return (pairs.select("row", "id", "n_words", found.cast(_MATCH).alias("found"))
            .groupBy("row", "id", "n_words")
            .agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("matches"))
            .select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"),
                    "matches"))


def licence_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts, places and labels of the matches of each text, and the greatest share held."""
    base = F.filter("matches", lambda m: m["phrase"])

    def labels(matches) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return found.select("*", base.alias("base")).select(
        id_column, "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0))
        .alias("score"))
