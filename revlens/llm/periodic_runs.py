"""Stretches in which a text repeats itself: the same few words over and over.

A run needs at least three whole periods, so each of its words occurs three times or more in it.
Words that occur less often within a segment of a text therefore split it, the pieces are split
again by their own counts, and so on until nothing changes. Ordinary prose falls apart this way;
what is left is searched for runs lag by lag, testing only a few well-spaced positions per lag.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import text_of

#: Words are separated by blanks and the ASCII control characters for white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least so many periods and so many words.
PERIODS, WORDS = 3, 24
#: Positions tested in every stretch that is long enough.
_TESTS = 4


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the segments in which every word occurs often enough for a run."""
    waiting, stable = [(0, len(words))], []
    while waiting:
        start, end = waiting.pop()
        if end - start < WORDS:
            continue
        _, place, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[place] < PERIODS)
        if not len(rare):
            stable.append((start, end))
            continue
        cuts = np.concatenate([[-1], rare, [end - start]])
        long = np.flatnonzero(np.diff(cuts) > WORDS)
        waiting += [(start + int(cuts[i]) + 1, start + int(cuts[i + 1])) for i in long]
    return sorted(stable)


def segment_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of one segment.

    A run of period ``q`` is a stretch of at least ``least`` positions whose word is the same ``q``
    words later. Every such stretch holds four neighbouring test positions, so only places where
    four tests in a row succeed are compared word by word.
    """
    found: list[tuple[int, int, int]] = []
    size = len(words)
    for q in range(1, size // PERIODS + 1):
        least = max(WORDS, PERIODS * q) - q
        step = max(least // _TESTS, 1)
        same = words[:size - q:step] == words[q::step]
        hits = same[:len(same) - _TESTS + 1].copy()
        for k in range(1, _TESTS):
            hits &= same[k:len(same) - _TESTS + 1 + k]
        if not hits.any():
            continue
        edge = np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8))
        for first, last in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
            last += _TESTS - 2
            # Inside a run of a period that divides q, the stretch is that run once more.
            if any(q % period == 0 and start <= first * step and last * step + q < start + length
                   for start, length, period in found):
                continue
            low, high = max((first - 1) * step, 0), min((last + 1) * step + 1, size - q)
            equal = words[low:high] == words[low + q:high + q]
            edges = np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8))
            for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
                run = (low + int(a), int(b - a) + q, q)
                if b - a >= least and not any(
                        q % period == 0 and (start, length) == run[:2]
                        for start, length, period in found):
                    found.append(run)
    return found


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period."""
    if len(words) < WORDS:
        return []
    codes = pd.factorize(np.array(words, dtype=object))[0]
    return sorted(((start + at, length, period) for start, end in surviving_segments(codes)
                   for at, length, period in segment_runs(codes[start:end])),
                  key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run contains after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [word for word, kept in zip(words, keep, strict=True) if kept] if runs else words


def collapse_runs(docs: DataFrame, text_column: str = "text", runs_column: str = "runs",
                  collapsed_column: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text and the text with a single period left of each run.

    ``runs`` has structs of ``start`` (word number from 0), ``length`` and ``period`` in words, by
    start and period. A run is a stretch of at least 24 words and three periods in which words one
    period apart are equal; it is as long as possible and its period as short as possible. Runs may
    overlap. ``collapsed`` joins the remaining words by single blanks. Missing, empty and blank
    texts have no runs and an empty ``collapsed``; existing columns of these names are replaced.
    """
    def collapse_one(text: str) -> tuple[list[tuple[int, int, int]], str]:
        words = WORD.findall(text)
        runs = find_runs(words)
        return runs, " ".join(without_repeats(words, runs))

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(collapse_one, texts), columns=["runs", "collapsed"])

    rest = [name for name in docs.columns if name not in (runs_column, collapsed_column)]
    return (docs.select(F.struct(*rest).alias("row"), collapse(text_of(text_column)).alias("done"))
            .select("row.*", F.col("done.runs").alias(runs_column),
                    F.col("done.collapsed").alias(collapsed_column)))


def run_digests(collapsed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The most repetitive run of each text, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length in periods, then the smallest start and period;
    ratios are compared exactly, as fractions.
    """
    def better(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (left > right) | ((left == right) & (
            (a["start"] < b["start"])
            | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))

    best = F.aggregate("runs", F.get("runs", F.lit(0)),
                       lambda top, run: F.when(better(run, top), run).otherwise(top))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))),
        F.lit("\n"))), "")
    return (collapsed.select(id_column, "runs", "collapsed", best.alias("best")).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
