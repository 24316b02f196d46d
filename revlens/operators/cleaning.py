"""Cleaning and reshaping operators.

Each one is a small composition of built-in DataFrame calls, kept as a named function because
the jobs reuse it with the same edge-case rules (which nulls count, how elements are trimmed).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import split_text, strip_text


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of ``subset`` (all columns by default).

    Empty strings are values, not nulls, and survive.
    """
    return df.na.drop("any", subset=list(subset) if subset else None)


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast in one step: ``(source, source_type, target, target_type)``.

    Columns not listed are dropped. A value the target type cannot hold becomes null.
    """
    out = []
    for src, _src_type, dst, dst_type in mapping:
        c = F.col(src)
        out.append((c if dst_type is None else c.try_cast(dst_type)).alias(dst))
    return df.select(*out)


def drop_rows_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Remove rows whose ``col`` matches the regex ``pattern``; nulls are kept."""
    return df.where(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def elements(col: str | Column, sep: str = ",") -> Column:
    """The trimmed elements of a delimited string; repeats and empty elements are kept."""
    return F.transform(split_text(col, sep), lambda x: strip_text(x))


def filter_by_category(df: DataFrame, col: str = "categories",
                       values: Sequence[str] = ("Restaurants",), sep: str = ",") -> DataFrame:
    """Keep rows (once) whose delimited ``col`` has an element exactly equal to one of ``values``.

    Matching is case-sensitive and on whole elements: 'Pop-Up Restaurants' is not 'Restaurants'.
    """
    return df.where(F.exists(elements(col, sep), lambda x: x.isin(list(values))))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping repeats; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
