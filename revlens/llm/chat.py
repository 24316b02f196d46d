"""Chat transcripts as training text that parses back to exactly the turns it was made from.

A turn is written as ``### role: text</turn>`` and a line break. Every rendered turn is read
again with the same parser that reads whole transcripts; if the recovered role or text differs
from the source, or the content holds a control string, the content is escaped with backslashes
and read once more. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import bind

HEADER, COLON, END = "### ", ": ", "</turn>\n"


def _escape(content: Column) -> Column:
    """Content with a backslash before or inside each control string, which ends its effect."""
    safe = F.replace(content, F.lit("\\"), F.lit("\\\\"))
    for control, broken in (("###", "\\###"), ("</turn>", "<\\/turn>"), (": ", ":\\ ")):
        safe = F.replace(safe, F.lit(control), F.lit(broken))
    return safe


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"(?s)\\(.)", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEADER), role, F.lit(COLON), text, F.lit(END))


def parse(transcript: Column) -> Column:
    """The turns of a transcript as an array of ``(role, text)``."""
    parts = F.split(transcript, END)
    whole = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(whole, lambda turn: bind(F.instr(turn, COLON), lambda at: F.struct(
        unescape(F.substring(turn, F.lit(len(HEADER) + 1), at - len(HEADER) - 1)).alias("role"),
        unescape(F.substring(turn, at + len(COLON), F.length(turn))).alias("text"))))


def format_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text",
                 trained_role: str = "assistant") -> DataFrame:
    """``(<id_column>, formatted, loss_spans)``, one row per conversation.

    ``loss_spans`` gives the start and length, in characters of ``formatted``, of every text to
    train on. Turns are in the order of ``turn_column``, ties by role and text; missing roles
    and texts count as empty. A conversation is one training example, so it is one row however
    long it is. A turn that did not survive the round trip would stop the job.
    """
    source = turns.select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    same = F.array(F.struct("role", "text"))
    control = F.concat("role", F.lit("\n"), "text").rlike("###|</turn>")
    as_is, escaped = (
        F.struct(role.alias("role"), text.alias("text"))
        for role, text in ((F.col("role"), F.col("text")),
                           (_escape(F.col("role")), _escape(F.col("text")))))

    def survives(written: Column) -> Column:
        return parse(_render(written["role"], written["text"])) == same

    written = (F.when(~control & survives(as_is), as_is).when(survives(escaped), escaped)
               .otherwise(F.raise_error(F.lit("a turn does not parse back to its source"))))
    rendered = source.withColumn("written", written).select(
        "id", "turn", "role", "text", _render(F.col("written.role"), F.col("written.text")
                                              ).alias("rendered"),
        F.length("written.text").alias("length"))
    ordered = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "rendered", "length"))),
        lambda t: F.struct(t["role"].alias("role"), t["rendered"].alias("rendered"),
                           t["length"].alias("length")))
    whole = rendered.groupBy("id").agg(ordered.alias("turns"))
    return whole.select(
        F.col("id").alias(id_column),
        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        _loss_spans(F.col("turns"), trained_role).alias("loss_spans"))


def _loss_spans(turns: Column, trained_role: str) -> Column:
    span = "struct<start:int,length:int>"
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["end"] + F.length(turn["rendered"])
        text = F.struct((end - len(END) - turn["length"]).alias("start"),
                        turn["length"].alias("length"))
        return F.struct(end.alias("end"), F.when(
            turn["role"] == trained_role, F.concat(state["spans"], F.array(text))
        ).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def transcript_digests(transcripts: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, taken from the formatted text.

    ``turns_sha256`` covers role and text of all turns, each followed by a line break, and
    ``loss_sha256`` the texts under the loss mask, one after the other.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (transcripts.withColumn("turns", parse(F.col("formatted"))).withColumn("masked", masked)
            .select(id_column, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("masked").cast("long").alias("loss_chars"),
                    F.sha2("masked", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
