"""Whitened embeddings against a plain computation over all rows."""

import math

import numpy as np

from revlens.llm import whitening


def whitened(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")
    return whitening.whiten_embeddings(table, **settings)


def test_equals_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    plain = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))).astype(np.float32)
    plain[100:220] = plain[7]
    # Rows without usable values; all are made up.
    odd = [None, [], [None] * 5, [1.0, 2.0, 3.0, 4.0, math.nan], [1.0, 2.0, 3.0, 4.0, math.inf],
           [1.0, 2.0]]
    rows = [(i % 290, v, "kept") for i, v in enumerate([*plain.tolist(), *odd])]
    found = whitened(spark, rows, components=4).collect()
    assert len(found) == 300 and {r["x"] for r in found} == {"kept"}

    x = np.floor(plain.astype(float) * 64).astype(int) + 1_000_000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / 300)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    by_row = {tuple(r["embedding"]): r for r in found}
    got = np.array([by_row[tuple(map(float, v))]["whitened"] for v in plain])
    expected = apart @ vectors / np.sqrt(values)
    expected *= np.sign((expected * got).sum(axis=0))
    assert np.abs(got - expected).max() < 1e-8
    assert np.allclose(found[0]["explained"], values / np.trace(apart.T @ apart / 300))
    assert all(r["n"] == 300 and r["identity_error"] < 1e-9 for r in found)
    for v, own in zip(plain, x, strict=True):
        exact = sum((300 * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0), strict=True))
        assert by_row[tuple(map(float, v))]["deviation"] == exact


def test_one_row_per_component(spark):
    rows = [(i, [float(i), float(i * i % 7)], "") for i in range(20)]
    table = whitening.component_rows(whitened(spark, rows))
    assert sorted((r["vec_id"], r["component"]) for r in table.collect()) == [
        (i, c) for i in range(20) for c in (1, 2)]


def test_weights_of_one_and_flat_data(spark):
    rows = [(i, [float(i % 2), 3.0], "") for i in range(3)]
    assert {r["n"] for r in whitened(spark, rows).collect()} == {3}
    distinct = whitened(spark, rows, fit_weights="one").collect()
    assert [len(r["whitened"]) for r in distinct] == [1, 1, 1]
    assert {(r["n"], abs(r["whitened"][0])) for r in distinct} == {(2, 1.0)}
    same = whitened(spark, [(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")]).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [([], [], 0)] * 2
    nothing = whitened(spark, [(1, None, "")])
    assert nothing.count() == 0 and nothing.columns == whitened(spark, rows).columns
