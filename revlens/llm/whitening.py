"""Whitening of embeddings with a covariance over distinct vectors, weighted by their copies.

Vectors are scaled to whole numbers, and equal ones are folded into one row with a count. Sums per
dimension are exact; the covariance centres every distinct vector before multiplying, so large
common offsets cost no precision. Only sums per dimension and one square matrix reach the driver;
their size depends on the number of dimensions alone. Each distinct vector is whitened once and
joined back to its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import cut_lineage

#: Eigenvalues below this share of the largest are rounding errors of a constant direction.
_FLAT = 1e-11
#: Scaled entries beyond this size would not keep the sums exact.
_LARGEST = 2**31


@dataclass
class Whitener:
    """Components of a fitted covariance: ``n`` weights in all, with ``sums`` per dimension."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; the numerators are exact whole numbers."""
        return (self.n * x - self.sums) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n*x - sums)**2`` per row, exact; None if it exceeds a long."""
        apart = self.n * x - self.sums
        if np.abs(apart).max(initial=0) < (2**62 / max(x.shape[1], 1)) ** 0.5:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(int(a) ** 2 for a in row) for row in apart]
        return [d if d < 2**63 else None for d in exact]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def scaled_vectors(column: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * entry) + offset`` as whole numbers.

    Null if the vector is missing, empty, or has an entry that is missing, not finite or too large.
    """
    value = F.transform(F.col(column), lambda c: F.floor(F.when(
        F.abs(c.cast("double") * scale) < _LARGEST, c.cast("double") * scale)) + offset)
    return F.when((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull()), value)


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy())


def _gram(rows: DataFrame, column: str, size: int,
          prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over ``rows`` of ``weight * v v'`` for the prepared vectors ``v``, one GEMM a batch."""
    if not size:
        return np.zeros((0, 0))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            v = prepare(_matrix(batch[column]))
            total += (v * batch["weight"].to_numpy(float)[:, None]).T @ v
        yield pd.DataFrame({"line": np.arange(size), "products": list(total)})

    parts = rows.select(column, "weight").mapInPandas(multiply, "line int, products array<double>")
    sums = (parts.select("line", F.posexplode("products").alias("at", "product"))
            .groupBy("line", "at").agg(F.sum("product").alias("product")).collect())
    gram = np.zeros((size, size))
    for line, at, product in sums:
        gram[line, at] = product
    return (gram + gram.T) / 2


def fit_whitener(distinct: DataFrame, components: int = 32) -> Whitener | None:
    """Fit on ``distinct`` rows of ``x`` and ``weight``; None if there are none."""
    sums = (distinct.select("weight", F.posexplode("x").alias("at", "entry"))
            .groupBy("at").agg(F.sum(F.col("entry") * F.col("weight")).alias("total"),
                               F.sum("weight").alias("n")).orderBy("at").collect())
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([row["total"] for row in sums], np.int64)
    fitted = Whitener(n, total, np.ones(0), np.ones((0, 0)), 0.0)
    covariance = _gram(distinct, "x", len(total), fitted.centred) / n
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:components]
    order = order[values[order] > max(values.max(), 0) * _FLAT]
    return Whitener(n, total, values[order], vectors[:, order], float(np.trace(covariance)))


def whiten_embeddings(vectors: DataFrame, vector_column: str = "embedding", components: int = 32,
                      fit_weights: str = "count", scale: int = 64,
                      offset: int = 1_000_000) -> DataFrame:
    """``vectors`` with the columns below; rows without a usable vector go.

    * ``whitened``: the strongest ``components`` of each vector, uncorrelated and of variance one
      over the fitted vectors, and ``explained``, each component's share of all variance;
    * ``n``: the weight of all fitted vectors, and ``deviation``: the exact sum over dimensions of
      ``(n * x - sum of x)**2`` for the scaled vector ``x`` (null beyond the range of a long);
    * ``identity_error``: how far the covariance of the result is from the identity at most.

    ``fit_weights`` is "count" to fit on all vectors or "one" to fit on distinct ones. Directions in
    which all vectors agree have no variance and no component, so constant data give empty lists.
    Vectors are usable if all entries are finite and they have the most common length (the greater
    one on a tie). Columns of the same names as the results are replaced.
    """
    added = ("whitened", "explained", "n", "deviation", "identity_error")
    kept = [name for name in vectors.columns if name not in added]
    rows = vectors.select(F.struct(*kept).alias("row"),
                          scaled_vectors(vector_column, scale, offset).alias("x"))
    weight = F.count("*") if fit_weights == "count" else F.lit(1).cast("long")
    folded = cut_lineage(rows.where("x is not null").groupBy("x").agg(weight.alias("weight")))
    length = (folded.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("weight"))
              .orderBy(F.desc("weight"), F.desc("length")).first())
    distinct = folded.where(F.size("x") == (length["length"] if length else 0))
    fitted = fit_whitener(distinct, components)

    @F.pandas_udf("whitened array<double>, deviation long")
    def whiten(x: pd.Series) -> pd.DataFrame:
        x = _matrix(x)
        return pd.DataFrame({"whitened": list(fitted.whiten(x)),
                             "deviation": pd.array(fitted.deviations(x), "Int64")})

    if fitted is None:
        nothing = F.lit(None)
        return rows.where("false").select(
            "row.*", nothing.cast("array<double>").alias("whitened"),
            nothing.cast("array<double>").alias("explained"), nothing.cast("long").alias("n"),
            nothing.cast("long").alias("deviation"), nothing.cast("double").alias("identity_error"))
    done = cut_lineage(distinct.select("x", "weight", whiten("x").alias("done"))
                       .select("x", "weight", "done.*"))
    size = len(fitted.values)
    apart = _gram(done, "whitened", size, lambda v: v) / fitted.n - np.eye(size)
    return (rows.join(done, "x").select(
        "row.*", "whitened",
        F.array(*map(F.lit, (fitted.values / fitted.trace).tolist() if size else [])
                ).cast("array<double>").alias("explained"),
        F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.lit(float(np.abs(apart).max(initial=0))).alias("identity_error")))


def component_rows(whitened: DataFrame, id_column: str = "vec_id") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance."""
    return (whitened.select(id_column, "n", "deviation", "explained", "identity_error",
                            F.posexplode("whitened").alias("at", "value"))
            .select(id_column, (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.col("value").alias("whitened"),
                    F.get("explained", F.col("at")).alias("explained"), "identity_error"))
