"""Personal data in texts: fixed formats, and identifiers that their contexts give away.

E-mail addresses, IP addresses, card and phone numbers are found by format. With long strings of
mixed letters and digits, which keys and tokens look like, they seed a graph of contexts and values.
A context is what stands before a value on its line: the last two words, or a label such as
``Tel:`` or ``token =``. A context is trusted as far as its values are, and a value as far as its
contexts are. Values found in one round make further contexts known in the next, and trusted
contexts reveal identifiers in formats nobody listed, such as customer numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import text_of
from revlens.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "identifier")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[\w-]+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_REACH = 64
_LABEL = re.compile(r"""(\w+)\s*([:=#]+)\s*["'(\[]*\Z""")
_SWITCH = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each ``@``, so long runs of letters cost no repeated scans."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of values in fixed formats, sorted; kinds index ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256
               for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def looks_secret(word: str, least: int = 20) -> bool:
    """Whether letters and digits take turns as often as in keys, tokens and digests."""
    return len(word) >= least and 6 * len(_SWITCH.findall(word)) >= len(word)


def contexts(before: str) -> list[str]:
    """What tells of a value that follows ``before``: two words or the line's start, and a label."""
    line = before[before.rfind("\n") + 1:].lower()
    words = line.split()[-2:]
    label = _LABEL.search(line)
    found = [" ".join(words if len(words) == 2 else ["^", *words])] if words else []
    return found + ([f"{label[1]} {label[2]}"] if label else [])


def values_in_context(text: str, spans: list[tuple[int, int, int]], least: int = 6) -> list[tuple]:
    """``(context, value, start, end, seed, known)`` of all spans and of other words with digits.

    Other words count from ``least`` characters on, and keys even if digits in them pass for a card
    number. ``known`` marks values in fixed formats, and ``seed`` these and likely secrets. A value
    has a row for each of its contexts, if any.
    """
    values = [(start, end, True) for start, _, end in spans]
    covered = sorted((start, end) for start, _, end in spans)
    past, at = 0, 0
    for digits in _DIGITS.finditer(text):
        if digits.start() < past:
            continue
        start = digits.start()
        while start > past and (text[start - 1].isalnum() or text[start - 1] in "_-"):
            start -= 1
        past = _WORD.match(text, start).end()
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        apart = at == len(covered) or covered[at][0] >= past
        if past - start >= least and (apart or looks_secret(text[start:past])):
            values.append((start, past, False))
    return [(context, text[start:end].lower(), start, end,
             known or looks_secret(text[start:end]), known)
            for start, end, known in values
            for context in contexts(text[max(0, start - _REACH):start])]


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_VALUES = "array<struct<context:string,value:string,start:int,end:int,seed:boolean,known:boolean>>"


def _scan(texts: pd.Series) -> pd.DataFrame:
    spans = [base_spans(text) for text in texts]
    return pd.DataFrame({"base": spans, "found": [
        values_in_context(text, own) for text, own in zip(texts, spans, strict=True)]})


def trusted_contexts(values: DataFrame, rounds: int = 4, least_values: int = 3,
                     least_trust: float = 0.8) -> DataFrame:
    """``(context)``: contexts of which most values are known or trusted identifiers.

    ``values`` has ``context``, ``value`` and ``seed``. In every round a context is trusted if its
    different values have an average trust of ``least_trust`` and a sum of ``least_values``, so
    chance neighbours of one value teach nothing. Values then take on the trust of their contexts.
    """
    pairs = values.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    often = (pairs.groupBy("context").count().where(F.col("count") >= least_values)
             .select("context"))
    graph = cut_lineage(pairs.join(often, "context")
                        .withColumn("trust", F.col("seed").cast("double")))
    for number in range(rounds):
        trusted = (graph.groupBy("context")
                   .agg(F.avg("trust").alias("context trust"), F.sum("trust").alias("in all"))
                   .where((F.col("context trust") >= least_trust) & (F.col("in all") >= least_values)))
        if number + 1 < rounds:
            by_value = (graph.join(trusted, "context").groupBy("value")
                        .agg(F.max("context trust").alias("value trust")))
            graph = cut_lineage(graph.join(by_value, "value", "left").select(
                "context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(
                    F.coalesce("value trust", F.lit(0.0))).alias("trust")))
    return trusted.select("context")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       **settings) -> DataFrame:
    """``(<id_column>, base, spans)``, one row per row of ``docs``.

    ``base`` holds the values in fixed formats and ``spans`` these and the identifiers found by
    context, each as ``(start, kind, end)`` in characters, sorted; ``kind`` indexes ``KINDS``.
    Missing and empty texts hold nothing. Values of one kind never overlap.
    """
    scan = F.pandas_udf(_scan, f"struct<base:{_SPANS},found:{_VALUES}>")
    scanned = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        scan(text_of(text_column)).alias("scan")).select("row", "id", "scan.*"))
    values = scanned.select("row", F.inline("found"))
    more = (values.where("not known").join(trusted_contexts(values, **settings), "context")
            .groupBy("row").agg(F.collect_set(F.struct(
                "start", F.lit(KINDS.index("identifier")).alias("kind"), "end")).alias("more")))
    return (scanned.join(more, "row", "left").select(
        F.col("id").alias(id_column), "base",
        F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.sort_array(F.concat("base", "more"))).alias("spans")))


def span_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts per fixed format, a SHA-256 digest of these spans, and all spans as one string."""
    kinds = F.array(*(F.lit(kind) for kind in KINDS))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(id_column, *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
                        F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
