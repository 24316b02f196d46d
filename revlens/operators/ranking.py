"""Sorting, top-k and rank slices with a unique last sort key, so limits are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """First ``k`` rows of a sort; Spark runs it as a bounded top-k per task, then a merge."""
    return df.orderBy(*order).limit(k)


def rank_slice(df: DataFrame, key: str, start: int = 3, stop: int = 5,
               count_col: str = "rows", rank_col: str = "rank") -> DataFrame:
    """Keys ranked by row count (most first, ties by key), zero-based ranks ``start <= r < stop``.

    The counts aggregate partially before their shuffle; the ranking sorts only the top
    ``stop`` keys (a bounded top-k), so no window ever holds all keys in one partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    order = [F.desc(count_col), F.asc(key)]
    top = top_k(counts, order, stop)
    ranked = top.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return ranked.where(F.col(rank_col) >= start).select(key, count_col, rank_col)
