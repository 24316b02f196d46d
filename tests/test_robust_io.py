"""Inputs that once broke a reader or writer: very long fields, line breaks, empty results."""

import re

import pytest
from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.sources import landing


@pytest.mark.parametrize("field, value", [
    ("x" * 1_000_000, "x" * 1_000_000), ('"' + "a," * 500_000 + '"', "a," * 500_000),
    ('"' + '""' * 500_000 + '"', '"' * 500_000)], ids=["plain", "quoted", "doubled quotes"])
def test_fields_of_a_million_characters(spark, field, value):
    lines = spark.createDataFrame(
        [("/in/restaurant_categories.csv", "restaurant_categories.csv", 0, f"b1,{field}"),
         ("/in/restaurant_categories.csv", "restaurant_categories.csv", 1, f"b1,{field},more")],
        "file_path string, file_name string, offset long, body string")
    parsed = landing.parse_lines(lines)
    assert [r.categories for r in landing.route_rows(parsed, "categories").collect()] == [value]
    assert landing.rejects(parsed).count() == 1


def test_only_one_carriage_return_goes(spark):
    lines = spark.createDataFrame([("/f", "restaurant_categories.csv", 0, "b1,Bars\r\r")],
                                  "file_path string, file_name string, offset long, body string")
    rows = landing.route_rows(landing.parse_lines(lines), "categories").collect()
    assert [r.categories for r in rows] == ["Bars\r"]


def test_yearly_questions_scan_only_what_they_use(spark, small):
    plan = jobs.monthly_reviews_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "review_id" in line)
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan)[1]
    assert {c.split("#")[0] for c in columns.split(",")} == {"review_id", "business_id", "date"}
    assert "GreaterThanOrEqual(date" in scan and "LessThan(date" in scan
    assert jobs.monthly_reviews_job(spark, small).agg(F.sum("review_count")).first()[0] > 0
