"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of random-hyperplane bits, sorts by it within a label and
compares neighbours in bounded windows; close vectors share long key prefixes and so stand near
each other in most passes. Pairs verified by cosine are joined across passes. Links are then
counted exactly inside the components, without listing the pairs of a dense group: members
within half the linking angle of the group's centre are all linked to each other. The others are
compared with all members, in large components as products of blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.session import cut_lineage

_BITS = 62
#: Up to here the given number of passes misses hardly a pair. The more vectors share a label, the
#: more of them stand between two close ones; the fifth root makes up for it.
_MANY = 500_000


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label",
                           threshold: float = 0.93, passes: int = 16, window: int = 256,
                           block: int = 2048) -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)``, one row per row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine is ``threshold`` or more.
    Vectors without a label, without values, of length zero, or with missing or non-finite
    values link with nothing, as do vectors of different lengths. Rows that repeat an id count
    as vectors of their own. More ``passes`` find more of the rare pairs near the threshold; labels
    of over half a million vectors get more by themselves. ``window`` is the number of neighbours
    compared on either side, and ``block`` the number of vectors in a block when links are counted.
    """
    value = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col(label_column).isNotNull() & F.coalesce(finite, F.lit(False)) & (norm > 0)
    nodes = cut_lineage(vectors.select(
        F.monotonically_increasing_id().alias("node"), F.col(id_column).alias("id"),
        F.struct(F.col(label_column).alias("label"), F.size(vector_column).alias("n")
                 ).alias("kind"),
        F.when(usable, F.transform(value, lambda x: x / norm)).alias("unit")))
    unit = nodes.where("unit is not null")
    largest = unit.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    passes = math.ceil(passes * max(1.0, largest / _MANY) ** 0.2)
    components = connected_components(_neighbours(unit, threshold, passes, window),
                                      "node", "other")
    components = cut_lineage(components.unionByName(
        components.select(F.col("component").alias("node"), "component").distinct()))
    counts = _count_links(unit.select("node", "unit").join(components, "node"), threshold, block)
    joined = (nodes.select("node", "id").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return (joined.join(counts, "node", "left").join(least, "component")
            .select(F.col("id").alias(id_column),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _neighbours(unit: DataFrame, threshold: float, passes: int, window: int) -> DataFrame:
    """``(node, other)``: links found in any pass, enough to join what a window joins."""
    @F.pandas_udf("array<long>")
    def keys(units: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(units), dtype=object)
        for size, rows in units.groupby(units.str.len()):
            planes = np.random.default_rng(size).standard_normal((size, passes * _BITS))
            bits = (np.stack(rows.to_numpy()) @ planes > 0).reshape(len(rows), passes, _BITS)
            found[rows.index.to_numpy()] = list(bits @ (1 << np.arange(_BITS)[::-1]))
        return found

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, before = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            if first < window:
                yield _edge(batch.iloc[:window - first], part)
                first += len(batch)
            for _, rows in batch.groupby("run", sort=False):
                for start in range(0, len(rows), window):
                    block = rows.iloc[start:start + window]
                    both = block
                    if before is not None and before["run"].iloc[0] == block["run"].iloc[0]:
                        both = pd.concat([before, block])
                    yield _links(both, threshold)
                    before = both.iloc[-window:]
        if before is not None:
            yield _edge(before, part + 1)

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(rows.drop_duplicates("node"), threshold)[["node", "other"]]

    run = F.xxhash64("pass", "kind")
    order = ["run", "key", "tie"]
    found = cut_lineage(
        unit.select("node", "kind", "unit", F.posexplode(keys("unit")).alias("pass", "key"))
        .select("node", "unit", run.alias("run"), "key", F.xxhash64("node", "pass").alias("tie"))
        .repartitionByRange(*order).sortWithinPartitions(*order).select("node", "run", "unit")
        .mapInPandas(compare, "node long, other long, border int, run long, unit array<double>"))
    # Rows at both sides of a border between partitions are neighbours too.
    borders = (found.where("border is not null").groupBy("border", "run")
               .applyInPandas(across, "node long, other long"))
    return (found.where("other is not null").select("node", "other").unionByName(borders)
            .distinct())


def _edge(rows: pd.DataFrame, border: int) -> pd.DataFrame:
    """Rows next to a border, in the form of :func:`_links`."""
    return pd.DataFrame({"node": rows["node"], "other": pd.array([None] * len(rows), "Int64"),
                         "border": pd.array([border] * len(rows), "Int32"), "run": rows["run"],
                         "unit": rows["unit"]})


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """A link from every vector to the first one that it reaches among ``rows``."""
    unit, node = np.stack(rows["unit"].to_numpy()), rows["node"].to_numpy()
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, True)
    first, last = np.arange(len(node)), None
    while last is None or (first != last).any():
        last, first = first, np.where(near, first, len(node)).min(axis=1)
    linked = first != np.arange(len(node))
    nothing = [None] * linked.sum()
    return pd.DataFrame({"node": node[linked], "other": node[first[linked]],
                         "border": pd.array(nothing, "Int32"), "run": pd.array(nothing, "Int64"),
                         "unit": pd.Series(nothing, dtype=object)})


def _cosine(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _count_links(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """``(node, n_links)`` of the members of components."""
    centre = (members.select("component", F.posexplode("unit").alias("at", "value"))
              .groupBy("component", "at").agg(F.sum("value").alias("value"))
              .groupBy("component").agg(F.transform(
                  F.sort_array(F.collect_list(F.struct("at", "value"))),
                  lambda x: x["value"]).alias("centre")))
    half_angle = math.acos(threshold) / 2 - 1e-9
    inner = (_cosine(F.col("unit"), F.col("centre"))
             >= math.cos(half_angle) * F.sqrt(_cosine(F.col("centre"), F.col("centre"))))
    placed = cut_lineage(members.join(centre, "component").select(
        "component", "node", "unit", F.coalesce(inner, F.lit(False)).alias("inner")))
    inside = placed.where("inner").groupBy("component").agg((F.count("*") - 1).alias("n_links"))
    sizes = (placed.groupBy("component").agg(
        F.ceil(F.count("*") / block).alias("parts"),
        F.ceil(F.count_if(~F.col("inner")) / block).alias("outer parts"))
        .where(F.col("outer parts") > 0))
    sized = placed.join(sizes, "component")
    outer = sized.where("parts = 1 and not inner").select(
        "component", F.col("node").alias("outer node"), F.col("unit").alias("outer unit"))
    pairs = (sized.where("parts = 1").join(outer, "component")
             .where((F.col("node") != F.col("outer node"))
                    & (_cosine(F.col("unit"), F.col("outer unit")) >= threshold))
             .select(F.explode(F.when(F.col("inner"), F.array("node", "outer node"))
                               .otherwise(F.array("outer node"))).alias("node"))
             .select("node", F.lit(1).cast("long").alias("n_links"))
             .unionByName(_count_in_blocks(sized.where("parts > 1"), threshold)))
    return (placed.where("inner").join(inside, "component").select("node", "n_links")
            .unionByName(pairs)
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def _count_in_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, n_links)``: links of outer members, and those of inner ones with outer ones.

    Every part of a component's outer members meets every part of all its members in one task.
    """
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["left"]], rows[~rows["left"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "n_links": []}, dtype="int64")
        near = np.stack(left["unit"].to_numpy()) @ np.stack(right["unit"].to_numpy()).T >= threshold
        near &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        inner = right["inner"].to_numpy(bool)
        return pd.DataFrame({
            "node": np.concatenate([left["node"], right["node"][inner]]),
            "n_links": np.concatenate([near.sum(axis=1), near.sum(axis=0)[inner]])})

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    part, outer_part = (F.pmod(F.xxhash64("node"), F.col(parts)) for parts in ("parts", "outer parts"))
    rows = ["component", "node", "unit", "inner"]
    left = members.where("not inner").select(
        *rows, F.lit(True).alias("left"), outer_part.alias("a"), every("parts").alias("b"))
    right = members.select(
        *rows, F.lit(False).alias("left"), every("outer parts").alias("a"), part.alias("b"))
    return (left.unionByName(right).groupBy("component", "a", "b")
            .applyInPandas(count, "node long, n_links long"))
