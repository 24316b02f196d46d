"""Loading catalog tables into warehouse tables through a column mapping.

The mapping is data: each entry names a source table and column, the target column and its type.
Text that the type can't hold becomes null in the target. How many values were lost is counted
while the rows are written, so each source table is read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import COMPLIMENTS
from revlens.sources import landing


class Entry(NamedTuple):
    """One column of the mapping; ``kind`` is string, int, double, time or decimal(p,s)."""

    source: str
    source_column: str
    target_column: str
    kind: str


_KINDS = {"review_count": "int", "is_open": "int", "useful": "int", "funny": "int", "cool": "int",
          "fans": "int", **dict.fromkeys(COMPLIMENTS, "int"), "member_since": "time",
          "date": "time", "latitude": "double", "longitude": "double", "stars": "double",
          "average_stars": "decimal(3,2)"}
_RENAMED = {"annotated_reviews": {"0": "business_id", "1": "annotation", "2": "sentiment"}}


def default_mapping() -> list[Entry]:
    """All named columns of the landed files, under their own names and with warehouse types."""
    entries = []
    for route in landing.ROUTES:
        source = route.file_name.removesuffix(".csv")
        for column in filter(None, route.header.split(",")):
            kind = _KINDS.get(column, "string")
            if (source, column) == ("reviews_notext", "stars"):
                kind = "decimal(2,1)"
            entries.append(Entry(source, column, _RENAMED.get(source, {}).get(column, column), kind))
    return entries


def converted(value: Column, kind: str) -> Column:
    """Text as a value of ``kind``; null if it doesn't read as one or the type can't hold it."""
    if not kind.startswith("decimal"):
        return F.when(landing.field_ok(value, kind), landing.typed_value(value, kind))
    exact = value.try_cast(kind)
    held = exact.cast("double") == value.try_cast("double")
    return F.when(landing.field_ok(value, "double") & held, exact)


def load_mapped_tables(spark: SparkSession, mapping: Sequence[Entry], sources: str,
                       target: str) -> DataFrame:
    """Append the tables of database ``sources`` to those of ``target``, as ``mapping`` says.

    Target tables have the names of their sources and are created where missing. Every source row
    is loaded. Returns ``(source, source_column, target_column, values_read, values_lost)``, the
    non-null values of each column and how many of them are null in the target.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target}`")
    report = []
    for source, group in groupby(sorted(mapping), key=lambda entry: entry.source):
        entries = list(group)
        both = spark.table(f"`{sources}`.`{source}`").select(
            *(F.col(f"`{e.source_column}`").alias(f"from {i}") for i, e in enumerate(entries)),
            *(converted(F.col(f"`{e.source_column}`"), e.kind).alias(f"to {i}")
              for i, e in enumerate(entries)))
        counts = Observation()
        observed = both.observe(
            counts, *(F.count(f"from {i}").alias(f"read {i}") for i in range(len(entries))),
            *(F.count(f"to {i}").alias(f"kept {i}") for i in range(len(entries))))
        typed = observed.select(*(F.col(f"to {i}").alias(e.target_column)
                                  for i, e in enumerate(entries)))
        typed.write.mode("append").saveAsTable(f"`{target}`.`{source}`")
        found = counts.get
        report += [(source, e.source_column, e.target_column, found[f"read {i}"],
                    found[f"read {i}"] - found[f"kept {i}"]) for i, e in enumerate(entries)]
    return spark.createDataFrame(report, "source string, source_column string, "
                                         "target_column string, values_read long, values_lost long")
