"""Licence search against a plain scan of all places and blocks."""

import random
import re

from revlens.llm import licences


def plain_matches(text, block=64, share=0.9):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    longest = max(len(t.split()) for _, t in (*licences.PHRASES, *licences.NOTICES))
    found = [(i, label) for label, phrase in licences.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    for label, notice in licences.NOTICES:
        wanted = set(notice.split())
        for start in range(0, len(words), block):
            held = len(wanted & set(words[start:start + block + longest - 1]))
            if held >= share * len(wanted):
                found.append((start, label))
    return len(words), sorted(found)


def text_with_notices(rng):
    """Made-up prose with whole, shuffled, shortened and broken notices in it."""
    words = []
    for _ in range(rng.randint(0, 8)):
        words += rng.choices(["the", "of", "Licenſe", "worK", "é1", "license", "mit", "--"],
                             k=rng.randint(0, 90))
        notice = rng.choice((*licences.PHRASES, *licences.NOTICES))[1].split()
        if rng.random() < 0.3:
            rng.shuffle(notice)
        if rng.random() < 0.4:
            notice.pop(rng.randrange(len(notice)))
        words += [w.upper() if rng.random() < 0.3 else w for w in notice]
    return "".join(w + rng.choice([" ", "\n", ", ", "-"]) for w in words)


def test_finds_all_places_and_blocks(spark):
    rng = random.Random(3)
    texts = [text_with_notices(rng) for _ in range(300)] + [None, "", "...", "Under the MIT License"]
    docs = spark.createDataFrame([(i // 3, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string")
    found = licences.find_licences(docs).collect()
    got = sorted((r["doc_id"], r["n_words"], sorted((m["start"], m["label"]) for m in r["matches"]))
                 for r in found)
    assert got == sorted((i // 3, *plain_matches(t)) for i, t in enumerate(texts))
    assert sum(len(m) for _, _, m in got) > 500


def test_summary_counts_places_and_joins_labels(spark):
    # Made-up notices.
    text = "Under the MIT License. Or CC-BY-NC; under the (MIT) license: licensed under the GNU " \
           "General Public License, version 3"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = licences.licence_summary(licences.find_licences(docs)).orderBy("doc_id").collect()
    assert one.asDict() == {
        "doc_id": 1, "n_words": 21, "n_base": 3, "first_word": 0, "last_word": 8,
        "base_labels": "cc-by-nc,mit", "labels": "cc-by-nc,gpl-3,mit", "score": 1.0}
    assert none.asDict() == {
        "doc_id": 2, "n_words": 0, "n_base": 0, "first_word": None, "last_word": None,
        "base_labels": "", "labels": "", "score": 0.0}
    assert licences.find_licences(docs.where("false")).count() == 0
