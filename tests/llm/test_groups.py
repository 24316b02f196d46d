import random

import numpy as np
import pytest

from revlens.llm.components import connected_components
from revlens.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from revlens.llm.vectors import near_duplicate_vectors


def components_of(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def bag(text):
    words = text.split()
    runs = [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    return {run: runs.count(run) for run in runs}


def similarity(a, b):
    both = sum(min(n, b.get(run, 0)) for run, n in a.items())
    return both / (sum(a.values()) + sum(b.values()) - both)


def varied_copies():
    rng = random.Random(5)
    texts = {}
    for base in range(4):
        words = [f"w{rng.randrange(500)}" for _ in range(120)]
        for copy in range(15):
            changed = list(words)
            for _ in range(copy % 5):
                changed[rng.randrange(120)] = f"x{rng.randrange(500)}"
            texts[base * 100 + copy] = " ".join(changed)
    return texts | {900: "", 901: None, 902: "two words", 903: "two words", 904: "one " * 300}


@pytest.mark.parametrize("block_words", [1_000_000, 600])
def test_groups_equal_brute_force_whole_and_in_blocks(spark, block_words):
    texts = varied_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bags = {k: bag(t or "") for k, t in texts.items()}
    linked = [(a, b) for a in bags for b in bags
              if a < b and similarity(bags[a], bags[b]) >= 0.8]
    found = near_duplicate_groups(docs, block_words=block_words, pivots=4).collect()
    assert {r.doc_id: r.group_id for r in found} == components_of(bags, linked)
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)


def test_one_row_stays_whatever_the_columns_are_called(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", "x", 1.0), (1, "a b c d e f", "x", 1.0), (2, "a b c d e f", "y", 2.0),
         (3, "other", "z", 3.0), (None, "no id", "n", 4.0)],
        "doc_id long, text string, digest string, `row key` double")
    stay = keep_one_per_group(docs)
    assert stay.columns == docs.columns
    assert sorted(r.digest for r in stay.collect()) == ["n", "x", "z"]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_outer_and_unusual_white_space_does_not_matter(spark):
    texts = ["hello there", "\nhello there", "hello\u00a0there \u3000", "hello there\r\n", " ", "",
             "\u2003", "hello"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(8)] == [0, 0, 0, 0, 4, 4, 4, 7]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 71: 70}


@pytest.mark.parametrize("block", [2048, 16])
def test_vector_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 32))
    rows = []
    for i in range(400):
        spread = (0.02, 0.05, 0.25)[i % 3]
        vector = centres[i % 12] / np.linalg.norm(centres[i % 12]) + spread * rng.standard_normal(32)
        rows.append((i, [float(x) for x in vector], i % 2))
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] + [1.0] * 31, 1),
           (903, [None] + [1.0] * 31, 1), (904, rows[0][1], None), (905, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = np.array([np.float32(v) for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    np.fill_diagonal(near, False)
    group = components_of(range(400), np.argwhere(np.triu(near)).tolist())
    found = {r.vec_id: r for r in near_duplicate_vectors(table, block=block).collect()}
    assert len(found) == 406
    assert [found[i].n_links for i in range(400)] == near.sum(axis=1).tolist()
    assert {i: found[i].component_id for i in range(400)} == group
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_close_vectors_are_found_across_partitions(spark):
    # Many pairs just above the threshold; one pass and a small window make borders matter.
    rng = np.random.default_rng(1)
    first = rng.standard_normal((2000, 16))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other = first + 0.004 * rng.standard_normal(first.shape)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([first, other]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        found = near_duplicate_vectors(table, passes=6, window=32).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(r.n_links > 0 for r in found) >= 0.99 * len(found)
