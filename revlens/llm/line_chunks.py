"""Removal of passages that recur across documents, found by content-defined chunks of lines.

Rolling hashes over the hashes of neighbouring lines choose where a chunk ends, so text put in or
left out elsewhere shifts no boundary. Chunks that several documents hold are anchors. From them,
passages are extended line by line in both directions as long as other documents agree; lines count
as equal only if their bytes are. What reaches the least number of words is cut from all documents
but the first. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revlens.llm.tables import bind, broadcast_if_small, text_of, with_row
from revlens.session import stage

#: Lines of so many words are chunks of their own.
LONG_LINE = 5
#: Lines between the edge of a passage and the first boundary that depends on the passage alone.
_REACH = 6


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _marked_lines(text: Column) -> Column:
    """``(at, line, hash, words, chunk, near)`` for every line of a text.

    Shorter lines end a chunk where their rolling hash is the least of three in a row, which happens
    at least every third line. So a passage of 50 words holds at least one whole chunk, and its
    other short lines are within reach of one: ``near`` has all chunks that a line may belong to.
    """
    def ends(own: Column, rolled: Column) -> Column:
        def is_end(i: Column) -> Column:
            def least(*steps: int) -> Column:
                return F.least(*(F.get(rolled, i + step) for step in steps))

            after = F.get(own, i + 1)["words"]
            return ((F.get(own, i)["words"] >= LONG_LINE) | after.isNull() | (after >= LONG_LINE)
                    | (F.get(rolled, i) <= F.greatest(least(-2, -1), least(-1, 1), least(1, 2))))

        return F.filter(F.sequence(F.lit(0), F.size(own) - 1), is_end)

    def chunks(own: Column, last: Column) -> Column:
        """Every line's chunk, as the hash of all its lines."""
        def chunk(end: Column, k: Column) -> Column:
            start = F.when(k > 0, F.get(last, k - 1) + 1).otherwise(0)
            lines = F.slice(own, start + 1, end - start + 1)
            return F.array_repeat(F.xxhash64(F.transform(lines, lambda x: x["hash"])), end - start + 1)

        return F.flatten(F.transform(last, chunk))

    def marked(own: Column, chunk: Column) -> Column:
        def mark(x: Column, i: Column) -> Column:
            first = F.greatest(i - _REACH, F.lit(0))
            near = F.array_distinct(F.slice(chunk, first + 1, i - first + _REACH + 1))
            return F.struct(i.alias("at"), x["line"].alias("line"), x["hash"].alias("hash"),
                            x["words"].alias("words"), F.get(chunk, i).alias("chunk"),
                            F.when(x["words"] >= LONG_LINE, F.array(F.get(chunk, i)))
                            .otherwise(near).alias("near"))

        return F.transform(own, mark)

    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("line"), F.xxhash64(line).alias("hash"), _words(line).alias("words")))
    return bind(lines, lambda own: bind(
        F.transform(own, lambda x, i: F.xxhash64(F.get(own, i - 1)["hash"], x["hash"])),
        lambda rolled: bind(ends(own, rolled), lambda last: bind(
            chunks(own, last), lambda chunk: marked(own, chunk)))))


def _passages(lines: DataFrame, passage_words: int) -> DataFrame:
    """``(id, doc, start, end, passage)``: for each line the shortest passages from and up to it.

    ``lines`` has ``id``, ``doc``, ``at``, ``words`` and ``hash``; lines may be missing, and no
    passage spans a missing one.
    """
    in_order = Window.partitionBy("doc").orderBy("at")
    missing = F.col("at") - F.row_number().over(in_order) + 1
    # Every missing line counts as a whole passage, so no frame below reaches across it.
    placed = (lines.withColumn("missing", missing.cast("long"))
              .withColumn("after", F.sum("words").over(in_order) + F.col("missing") * passage_words)
              .withColumn("before", F.col("after") - F.col("words"))
              .withColumn("total", F.sum("words").over(Window.partitionBy("doc", "missing")))
              .where(F.col("total") >= passage_words))

    def passage(frame: WindowSpec) -> Column:
        return F.struct(F.sum("words").over(frame).alias("words"),
                        F.min("at").over(frame).alias("start"), F.max("at").over(frame).alias("end"),
                        F.collect_list("hash").over(frame).alias("passage"))

    whole = Window.partitionBy("doc")
    return (placed.select(
        "id", "doc", passage(whole.orderBy("before").rangeBetween(0, passage_words - 1)).alias("a"),
        passage(whole.orderBy("after").rangeBetween(1 - passage_words, 0)).alias("b"))
        .select("id", "doc", F.inline(F.array("a", "b"))).where(F.col("words") >= passage_words)
        .select("id", "doc", "start", "end", "passage"))


def _without(lines: Column, cuts: Column) -> Column:
    """``lines`` without the stretches ``(start, end)`` in ``cuts``, which are sorted and apart."""
    def kept(k: Column) -> Column:
        start = F.when(k > 0, F.get(cuts, k - 1)["end"] + 1).otherwise(0)
        end = F.when(k < F.size(cuts), F.get(cuts, k)["start"]).otherwise(F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), kept))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", passage_words: int = 50,
                             broadcast_rows: int = 2_000_000,
                             count_column: str | None = "n_removed") -> DataFrame:
    """``docs`` with repeated passages cut from the text.

    ``count_column`` names a column added for the number of stretches cut; None adds none.

    A passage is a run of whole lines that an earlier document holds too, with ``passage_words``
    words or more together; shorter repeats such as licence lines stay. The first document by id
    keeps its text, also where it repeats itself. A missing text stays missing, and rows that
    repeat another row's id and text count as the same document.
    """
    text = text_of(text_column)
    key = F.xxhash64(F.col(id_column), text)
    lines = docs.select(F.col(id_column).alias("id"), key.alias("doc"),
                        F.inline(_marked_lines(text)))
    repeated = (lines.groupBy("chunk").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
                .where("a != b").select("chunk"))
    anchored = stage(lines.select("id", "doc", "at", "line", "hash", "words",
                                  F.explode("near").alias("chunk"))
                     .join(broadcast_if_small(repeated, broadcast_rows), "chunk").drop("chunk"))
    # Among lines of the same hash, only those with the bytes of one of them stay.
    bytes_of = anchored.groupBy("hash").agg(F.min("line").alias("bytes"))
    copies = (anchored.join(bytes_of, "hash").where("line = bytes")
              .select("id", "doc", "at", "words", "hash").repartition("doc").distinct())
    passages = _passages(copies, passage_words)
    first = (passages.groupBy("passage").agg(
        F.min(F.struct("id", "doc", "start", "end")).alias("first"),
        F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b").select("passage", "first"))
    later = (passages.join(first, "passage").where("doc != first.doc")
             .select("doc", "start", "end"))
    in_order = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int")
    removed = (later.withColumn("apart", apart)
               .withColumn("cut", F.sum("apart").over(
                   in_order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("doc", "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"))
               .groupBy(F.col("doc").alias("document key"))
               .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed lines")))
    kept = F.array_join(bind(F.split("text", "\n"),
                             lambda all_lines: _without(all_lines, F.col("removed lines"))), "\n")
    cut = F.when(F.col("removed lines").isNull(), F.col("row")[text_column]).otherwise(kept)
    count = [F.coalesce(F.size("removed lines"), F.lit(0)).alias(count_column)
             ] if count_column else []
    return (with_row(docs, text.alias("text"), key.alias("document key"))
            .join(removed, "document key", "left").select(
                *(cut.alias(name) if name == text_column else F.col("row")[name].alias(name)
                  for name in docs.columns), *count))
