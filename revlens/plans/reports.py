"""Saved questions run from their SQL texts, and archives of review texts."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.cleaning import union_all
from revlens.sources.files import read_csv, write_csv
from revlens.sources.warehouse import read_jdbc, run_sql

#: Exploratory questions over the tables business and categories; each gives a label and a value.
SAVED_QUESTIONS = {
    "businesses_per_state": "SELECT state, count(*) FROM business GROUP BY state",
    "category_ratings": """
        SELECT category, avg(stars) AS rating FROM business JOIN categories USING (business_id)
        WHERE state = :state GROUP BY category HAVING count(*) > :more_than
        ORDER BY rating DESC, category LIMIT 20""",
    "best_rated": """SELECT name, stars FROM business WHERE state = :state
        ORDER BY stars DESC, business_id LIMIT 20""",
    "worst_rated": """SELECT name, stars FROM business WHERE state = :state
        ORDER BY stars, business_id LIMIT 20""",
    "star_histogram": """SELECT stars, count(*) FROM business
        WHERE state = :state GROUP BY stars ORDER BY stars DESC LIMIT 10""",
    "categories_per_business": """
        SELECT name, count(*) FROM business JOIN categories USING (business_id)
        WHERE state = :state GROUP BY name, address, city, state""",
    "five_star_categories": """
        SELECT category, review_count FROM business JOIN categories USING (business_id)
        WHERE state = :state AND stars = 5.0""",
    "businesses_per_city": """SELECT city, count(*) FROM business WHERE state = :state
        GROUP BY city""",
}
QUESTION_PARAMETERS = {"state": "MA", "more_than": 50}


def _with_values(text: str, args: Mapping[str, object]) -> str:
    """``text`` with its named parameters written as literals, for databases that take none."""
    def literal(match: re.Match) -> str:
        if match[1] is None:
            return match[0]
        value = args[match[1]]
        return "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)

    return re.sub(r"'[^']*'|(?<!:):([A-Za-z_]\w*)", literal, text)


def run_saved_queries(spark: SparkSession, tables: Mapping[str, DataFrame],
                      questions: Mapping[str, str] = SAVED_QUESTIONS,
                      args: Mapping[str, object] = QUESTION_PARAMETERS,
                      url: str | None = None) -> DataFrame:
    """``(question, label, value)``: every row that the questions return, in one table.

    The texts see ``tables`` under their names, or the tables of the relational database at
    ``url``. Each must return two columns: a label and a number.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)

    def answer(question: str, text: str) -> DataFrame:
        rows = read_jdbc(spark, url, query=_with_values(text, args)) if url else run_sql(
            spark, text, {k: v for k, v in args.items() if f":{k}" in text})
        return rows.toDF("label", "value").select(
            F.lit(question).alias("question"), F.col("label").cast("string").alias("label"),
            F.col("value").cast("double").alias("value"))

    return union_all([answer(*item) for item in questions.items()])


def export_texts(reviews: DataFrame, path: str, compression: str | None = "gzip") -> DataFrame:
    """Write reviews with their texts as CSV with a leading index column; return them read back.

    Compressed files cannot be split, so the archive has one file per partition of ``reviews``.
    """
    index = F.monotonically_increasing_id().cast("string").alias("index")
    write_csv(reviews.select(index, *reviews.columns), path, compression=compression)
    return read_csv(reviews.sparkSession, path, reviews.schema, index_col=True, multi_line=True)
