"""Repetitive stretches against a plain search of all periods."""

import hashlib
import random
import re

from revlens.llm import periodic_runs


def plain_runs(words):
    """Every period in turn; a stretch that a shorter period explains is not counted again."""
    runs, seen = [], set()
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q) and (i, j + q) not in seen:
                seen.add((i, j + q))
                runs.append((i, j - i + q, q))
            i = j + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    """Made-up words with stretches that repeat, overlap and nearly repeat."""
    words = []
    for _ in range(rng.randint(1, 5)):
        unit = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 40))[:rng.randint(1, 90)]
        words += [rng.choice("abcdefghijkl") for _ in range(rng.randint(0, 12))]
    return words


def test_finds_the_same_runs_as_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = repetitive_text(rng)
        assert periodic_runs.find_runs(words) == plain_runs(words), words
    assert periodic_runs.find_runs(["a"] * 23) == []
    assert periodic_runs.find_runs(["a"] * 24) == [(0, 24, 1)]


def test_long_repetitions_take_little_time():
    assert periodic_runs.find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    unit = [str(i) for i in range(5000)]
    assert periodic_runs.find_runs(unit * 30) == [(0, 150_000, 5000)]


def test_collapses_texts_and_keeps_other_columns(spark):
    rng = random.Random(8)
    texts = [" ".join(repetitive_text(rng)) for _ in range(40)] + [
        None, "", " \n\t ", "a b " * 30, "x " * 24, "same same"]
    rows = [(i // 2, text, "kept") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, runs_column="found")
    assert found.columns == ["doc_id", "text", "runs", "found", "collapsed"]
    for row in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row["found"]] == runs and row["runs"] == "kept"
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)

    for row in periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect():
        assert (row["n_runs"] == 0) == (row["start"] is None) == (row["exponent_milli"] is None)
    one = periodic_runs.run_digests(periodic_runs.collapse_runs(
        docs.where("text like 'x %'"))).first()
    assert (one["start"], one["length"], one["period"], one["exponent_milli"]) == (0, 24, 1, 24000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,24,1\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"x").hexdigest()
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
