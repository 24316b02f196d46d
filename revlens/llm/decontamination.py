"""Search of documents for benchmark items, by spaced seeds.

A seed hashes the words under a fixed mask and skips the others, so it still matches when a
skipped word was replaced. Every seed of every document is looked up among those of the items.
A hit proves the words under its mask equal; the hits on neighbouring alignments of document and
item together give the share of the item's words found there, so words put in or left out do not
hide an item. Items too short for a mask have one seed over all their words. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import bind, broadcast_if_small, text_of, with_row

#: Positions that each seed reads, counted from its first word.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 2, 3, 5, 6, 9), (0, 1, 4, 6, 7, 10))


def _word_hashes(text: Column) -> Column:
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(text: Column, masks) -> Column:
    """Seeds of all masks at every word, mask by mask within a word; null beyond the end."""
    def at(hashes: Column) -> Column:
        def seed(i: Column, number: int, mask) -> Column:
            words = [F.get(hashes, i + offset) for offset in mask]
            return F.when(i + mask[-1] < F.size(hashes), F.xxhash64(F.lit(number), *words))

        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)))
        return F.flatten(F.transform(starts, lambda i: F.array(
            *(seed(i, n, mask) for n, mask in enumerate(masks)))))

    return bind(_word_hashes(text), at)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       item_column: str = "item_id", text_column: str = "text",
                       min_overlap: float = 0.5, masks=MASKS,
                       broadcast_rows: int = 1_000_000) -> DataFrame:
    """``(<id_column>, document_key, item_id, overlap, matched_words)`` of documents with leaks.

    One row for every document and item that share at least ``min_overlap`` of the item's words
    in one place, case and punctuation aside. A place may hold other words between those of the
    item, at most as many at once as the item has. Items shorter than the longest mask match word
    for word, however short; missing and empty texts match nothing; repeated rows give one result.
    ``document_key`` hashes id and text, for joins where ids repeat or are missing.
    """
    item = items.select(F.col(item_column).alias("item_id"), text_of(text_column).alias("text"),
                        F.size(_word_hashes(text_of(text_column))).alias("item_words"))
    spaced = len(masks)
    short = item.where(F.col("item_words").between(1, max(mask[-1] for mask in masks)))
    masks = (*masks, *(tuple(range(row["item_words"])) for row in
                       short.select("item_words").distinct().orderBy("item_words").collect()))
    n = len(masks)
    offsets = F.array(*(F.array(*(F.lit(x) for x in mask)) for mask in masks))
    whole = F.size(F.get(offsets, F.col("item_at") % n)) == F.col("item_words")
    item_seeds = item.select(
        "item_id", "item_words",
        F.posexplode(_seeds(F.col("text"), masks)).alias("item_at", "seed"),
    ).where(F.col("seed").isNotNull() & ((F.col("item_at") % n < spaced) | whole)).distinct()
    doc_seeds = docs.select(
        F.col(id_column).alias("id"), document_key(id_column, text_column).alias("document_key"),
        F.posexplode(_seeds(text_of(text_column), masks)).alias("doc_at", "seed"),
    ).where("seed is not null")
    hits = doc_seeds.join(broadcast_if_small(item_seeds, broadcast_rows), "seed")
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set("item_at"),
        lambda p: F.transform(F.get(offsets, p % n),
                              lambda o: o + F.floor(p / n).cast("int"))))))
    pair = ["id", "document_key", "item_id", "item_words"]
    by_shift = Window.partitionBy(*pair).orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(by_shift) > F.col("item_words") * n
    placed = (hits.withColumn("shift", F.col("doc_at") - F.col("item_at"))
              .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("place", F.sum("apart").over(by_shift)))
    return (placed.groupBy(*pair, "place").agg(covered.alias("matched_words"))
            .groupBy(*pair).agg(F.max("matched_words").alias("matched_words"))
            .withColumn("overlap", F.col("matched_words") / F.col("item_words"))
            .where(F.col("overlap") >= min_overlap)
            .select(F.col("id").alias(id_column), "document_key", "item_id", "overlap",
                    "matched_words"))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    return F.xxhash64(F.col(id_column), text_of(text_column))


def telling_items(docs: DataFrame, items: DataFrame, item_column: str = "item_id",
                  text_column: str = "text", short_words: int = 10,
                  chance: float = 0.01, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``(item_id)`` of the items that texts are unlikely to hold by chance.

    Items of up to ``short_words`` words must be rare: with the words of ``docs`` in random order,
    fewer than ``chance`` places in all would hold the item. So a single word never tells,
    nor do a few common ones. Longer items always tell.
    """
    sized = items.select(F.col(item_column).alias("item_id"),
                         _word_hashes(text_of(text_column)).alias("words"))
    short = sized.where(F.size("words") <= short_words)
    long = sized.where(F.size("words") > short_words).select("item_id")
    if short.isEmpty():
        return long
    words = short.select("item_id", F.explode("words").alias("word"))
    hashes = docs.select(_word_hashes(text_of(text_column)).alias("words"))
    counts = (hashes.select(F.explode("words").alias("word"))
              .join(broadcast_if_small(words.select("word").distinct(), broadcast_rows), "word")
              .groupBy("word").count())
    total = hashes.agg(F.sum(F.size("words"))).first()[0] or 1
    rare = (words.join(counts, "word", "left").groupBy("item_id")
            .agg(F.sum(F.log2(total / F.coalesce("count", F.lit(1)))).alias("bits"))
            .where(F.col("bits") > math.log2(total / chance)))
    return long.unionByName(rare.select("item_id"))


def without_benchmark_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                            item_column: str = "item_id", text_column: str = "text",
                            **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, :func:`telling_items` only."""
    telling = telling_items(docs, items, item_column, text_column)
    chosen = items.join(telling, items[item_column].eqNullSafe(telling["item_id"]), "left_semi")
    found = benchmark_overlaps(docs, chosen, id_column, item_column, text_column, **settings)
    leaks = found.select(F.col("document_key").alias("document key")).distinct()
    return (with_row(docs, document_key(id_column, text_column).alias("document key"))
            .join(leaks, "document key", "left_anti").select("row.*"))
