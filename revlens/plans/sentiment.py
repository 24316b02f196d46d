"""Aspect sentiment per restaurant name, from the annotations table.

Annotations join the restaurants on business_id (adaptive execution broadcasts the smaller
side after measuring it, and splits partitions of a business with many annotations). Names
compare exactly, so the locations of a chain merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import ratio
from revlens.plans.prepare import RESTAURANT_ROWS_SQL


def _named(annotations: DataFrame, restaurants: DataFrame, aspect: str | None) -> DataFrame:
    ann = annotations if aspect is None else annotations.where(F.col("annotation") == aspect)
    return ann.select("business_id", "sentiment").join(
        restaurants.select("business_id", "name"), "business_id")


def sentiment_counts(annotations: DataFrame, restaurants: DataFrame,
                     aspect: str | None = None) -> DataFrame:
    """(name, sentiment, sentiment_count): non-null sentiments counted per name."""
    return (_named(annotations, restaurants, aspect).groupBy("name", "sentiment")
            .agg(F.count("sentiment").alias("sentiment_count")))


def atmosphere_sentiment(annotations: DataFrame, restaurants: DataFrame) -> DataFrame:
    return sentiment_counts(annotations, restaurants, "atmosphere")


def service_sentiment(annotations: DataFrame, restaurants: DataFrame) -> DataFrame:
    return sentiment_counts(annotations, restaurants, "service")


def sentiment_shares(annotations: DataFrame, restaurants: DataFrame,
                     aspect: str | None = None) -> DataFrame:
    """Each sentiment's share of a name's mentions; totals from a second small aggregate."""
    counts = (_named(annotations, restaurants, aspect).where(F.col("sentiment").isNotNull())
              .groupBy("name", "sentiment").agg(F.count(F.lit(1)).alias("sentiment_count")))
    totals = counts.groupBy("name").agg(F.sum("sentiment_count").alias("_total"))
    return counts.join(totals, "name").select(
        "name", "sentiment", "sentiment_count", ratio("sentiment_count", "_total").alias("share"))


_ANNOTATIONS_CTE = r"""
lines AS (
  SELECT regexp_replace(body, '\r$', '') AS line FROM landing_lines
  WHERE file_name = 'annotated_reviews.csv'
),
fields AS (
  SELECT list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*(?:"|$)|[^,"])*)', 1),
           lambda f: nullif(replace(regexp_replace(f, '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"'), ''))
         AS v
  FROM lines WHERE line <> ',0,1,2' AND NOT regexp_matches(line, '^\s*$')
),
annotations AS (SELECT v[2] AS business_id, v[3] AS annotation, v[4] AS sentiment
                FROM fields WHERE len(v) = 4)"""

# Reference SQL (DuckDB dialect) over views named after the export tables.
_W = "WITH " + RESTAURANT_ROWS_SQL + "," + _ANNOTATIONS_CTE

SENTIMENT_COUNTS_SQL = _W + """
SELECT name, sentiment, count(sentiment) AS sentiment_count
FROM annotations JOIN restaurants USING (business_id) GROUP BY name, sentiment"""

ATMOSPHERE_SENTIMENT_SQL = _W + """
SELECT name, sentiment, count(sentiment) AS sentiment_count
FROM annotations JOIN restaurants USING (business_id) WHERE annotation = 'atmosphere'
GROUP BY name, sentiment"""

SERVICE_SENTIMENT_SQL = _W + """
SELECT name, sentiment, count(sentiment) AS sentiment_count
FROM annotations JOIN restaurants USING (business_id) WHERE annotation = 'service'
GROUP BY name, sentiment"""

SENTIMENT_SHARES_SQL = _W + """
SELECT name, sentiment, count(*) AS sentiment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM annotations JOIN restaurants USING (business_id) WHERE sentiment IS NOT NULL
GROUP BY name, sentiment"""
