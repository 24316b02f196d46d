"""Near-duplicate documents by weighted overlap of their word shingles.

Equal texts are folded into one node first. BagMinHash signatures, cut into bands, gather nodes
that may be alike into clusters; within a cluster, nodes that share a band are compared exactly
(multiset Jaccard of their shingles), and verified links join nodes into groups.

Large clusters are cut into blocks of bounded size. They are compared with a few dozen pivots
first, which joins most members of a true group; then only the members left outside the
cluster's largest group are compared with every block. So a group of copies costs work in
proportion to its size, no pair inside it is ever listed, and no link is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import bag_minhash
from revlens.llm.components import connected_components
from revlens.llm.tables import text_of, with_row
from revlens.session import cut_lineage

_WORDS_AT_ONCE = 500_000
#: White space between words: all characters that Unicode or Python count as such.
_SPACE = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          threshold: float = 0.8, shingle: int = 5, band_count: int = 32,
                          band_rows: int = 6, block_words: int = 1_000_000,
                          pivots: int = 64) -> DataFrame:
    """``(<id_column>, digest, group_id, kept)``, one row per row of ``docs``.

    Two texts are near duplicates if the multisets of their runs of ``shingle`` words overlap by
    ``threshold`` or more; ``group_id`` is the smallest id reachable over such links, and
    ``kept`` marks the row that stands for its group. ``digest`` is the MD5 of the text, which
    with the id names a row. A missing text counts as empty, empty texts equal each other, a
    text shorter than a shingle is one shingle, and repeated rows are marked alike.
    """
    row_id = F.col(id_column)
    rows = docs.select(row_id.alias("id"), F.md5(text_of(text_column)).alias("digest"),
                       text_of(text_column).alias("text"))
    nodes = _signed_nodes(rows, shingle, band_count, band_rows)
    links = _verified_links(rows, nodes, threshold, shingle, block_words, pivots)
    components = connected_components(links, "node", "other")
    node_of = (nodes.select("node", "digest").join(components, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("component")))
    grouped = rows.select("id", "digest").join(node_of, "digest")
    first = grouped.groupBy("component").agg(F.min(F.struct("id", "digest")).alias("first"))
    return (grouped.join(first, "component")
            .select(F.col("id").alias(id_column), "digest", F.col("first.id").alias("group_id"),
                    (F.struct("id", "digest").eqNullSafe(F.col("first"))).alias("kept")))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       **settings) -> DataFrame:
    """``docs`` with a single row left of every group of near duplicates, columns unchanged."""
    key = F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.col("digest")))
    stay = (near_duplicate_groups(docs, id_column, text_column, **settings).where("kept")
            .select(key.alias("row key")).distinct())
    marked = with_row(docs, F.md5(F.concat_ws(
        ":", F.col(id_column).cast("string"), F.md5(text_of(text_column)))).alias("row key"))
    return (marked.join(stay, "row key", "left_semi").dropDuplicates(["row key"])
            .select("row.*"))


def _signed_nodes(rows: DataFrame, shingle: int, band_count: int, band_rows: int) -> DataFrame:
    """``(node, digest, n_words, bands)`` for every different text, under new long ids."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            lengths = np.diff(words.offsets.to_numpy())
            values = words.flatten().to_numpy()
            ends = np.cumsum(lengths)
            start = 0
            while start < len(lengths):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + _WORDS_AT_ONCE, "right")))
                document, element, count = bag_minhash.shingle_counts(
                    values[done:ends[stop - 1]], lengths[start:stop], shingle)
                keys = bag_minhash.bands(bag_minhash.signatures(
                    document, element, count, stop - start, band_count * band_rows), band_rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest").slice(start, stop - start),
                     pa.array(lengths[start:stop].astype(np.int64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(0, keys.size + 1, band_count, dtype=np.int32)),
                         pa.array(keys.ravel()))],
                    names=["digest", "n_words", "bands"])
                start = stop

    hashed = rows.select("digest", F.transform(_words(F.col("text")),
                                               lambda w: F.xxhash64(w)).alias("words"))
    signed = hashed.mapInArrow(sign, "digest string, n_words long, bands array<long>")
    return cut_lineage(signed.dropDuplicates(["digest"])
                       .select(F.monotonically_increasing_id().alias("node"), "*"))


def _words(text):
    """Words as ``str.split`` finds them; a text without any has one empty word."""
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))


def _verified_links(rows: DataFrame, nodes: DataFrame, threshold: float, shingle: int,
                    block_words: int, pivots: int) -> DataFrame:
    """``(node, other)``: enough verified links to join every group of near duplicates."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = (buckets.groupBy("bucket").agg(F.min("node").alias("leader"),
                                             F.max("node").alias("last"))
               .where("leader < last"))
    clusters = connected_components(buckets.join(leaders, "bucket"), "node", "leader")
    clusters = clusters.unionByName(
        clusters.select(F.col("component").alias("node"), "component").distinct())
    sized = clusters.join(nodes, "node")
    sizes = sized.groupBy("component").agg(F.count("*").alias("members"),
                                           F.sum("n_words").alias("words"))
    blocks = F.ceil(F.col("words") / block_words)
    members = (sized.join(sizes, "component")
               .select("component", "node", "digest", "bands", "n_words", "members",
                       blocks.alias("blocks"),
                       F.pmod(F.xxhash64("node"), blocks).alias("block")))
    texts = rows.select("digest", "text").join(members, "digest").dropDuplicates(["node"])
    members = cut_lineage(texts.drop("digest"))

    compare = _comparison(threshold, shingle)
    found = "node long, other long"
    large = members.where("blocks > 1").withColumn("known", F.col("node"))
    chosen = large.where(F.pmod(F.xxhash64("node", F.lit(1)),
                                F.ceil(F.col("members") / pivots)) == 0)
    by_pivot = cut_lineage(
        large.withColumn("outside", F.lit(False))
        .unionByName(_to_every_block(chosen, "blocks", "block"))
        .groupBy("component", "block").applyInPandas(compare, found))

    joined = connected_components(by_pivot, "node", "other").withColumnRenamed("component", "known")
    known = members.join(joined, "node", "left").withColumn("known", F.coalesce("known", "node"))
    main = (known.where("blocks > 1").groupBy("component", "known").count()
            .groupBy("component").agg(F.max_by("known", F.struct("count", "known")).alias("main")))
    known = known.join(main, "component", "left")
    outside = known.where("main is null or known != main")
    parts = outside.groupBy("component").agg(
        F.ceil(F.sum("n_words") / block_words).alias("parts"))
    rest = (_to_every_block(outside.join(parts, "component")
                            .withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), "parts")),
                            "blocks", "block")
            .where("blocks > 1"))
    every = _to_every_block(known.join(parts, "component"), "parts", "part")
    by_rest = (every.withColumn("outside", F.col("blocks") == 1).unionByName(rest)
               .groupBy("component", "block", "part").applyInPandas(compare, found))
    return by_pivot.unionByName(by_rest)


def _to_every_block(rows: DataFrame, count: str, name: str) -> DataFrame:
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    return rows.withColumn(name, copies).withColumn("outside", F.lit(True))


def _comparison(threshold: float, shingle: int):
    """Compares the rows marked ``outside`` with all others of a block and links those alike.

    ``known`` names what earlier comparisons have joined; nodes already joined, here or before,
    are not compared again.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("outside", ascending=False).drop_duplicates("node")
        block = block.reset_index(drop=True)
        words = [text.split() for text in block["text"]]
        lengths = np.array([max(len(w), 1) for w in words])
        hashed = pd.util.hash_array(
            np.array([x for w in words for x in (w or [""])], dtype=object))
        document, element, count = bag_minhash.shingle_counts(hashed, lengths, shingle)
        cuts = np.searchsorted(document, np.arange(len(block) + 1))
        bags = [(element[i:j], count[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        total = np.array([n.sum() for _, n in bags])
        bands, node = np.stack(block["bands"].to_numpy()), block["node"].to_numpy()
        group = np.unique(block["known"], return_inverse=True)[1]
        links = []
        for i in np.flatnonzero(block["outside"].to_numpy(bool)):
            near = (bands == bands[i]).any(axis=1) & (group != group[i])
            near &= np.minimum(total, total[i]) >= threshold * np.maximum(total, total[i])
            for j in np.flatnonzero(near):
                if group[i] != group[j] and bag_minhash.overlap(bags[i], bags[j]) >= threshold:
                    links.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["node", "other"], dtype="int64")

    return compare
