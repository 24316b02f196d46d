"""Forecasts of each restaurant's monthly reviews for the year ahead.

A linear model weighs how many reviews a restaurant got lately, over the last year, in the year before
and in the same month a year earlier. It learns from the latest year that is complete: what was known
when that year began, and what then came.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KNOWN = ["latest", "recent", "earlier", "same_month"]


def _month_number(day):
    return F.year(day) * 12 + F.month(day) - 1


def year_ahead(reviews: DataFrame, start: datetime.date) -> DataFrame:
    """Twelve rows per restaurant reviewed before ``start``: what was known then, and ``reviews``.

    ``start`` is the first day of a month. ``reviews`` is what each month really brought.
    """
    at = start.year * 12 + start.month - 1
    monthly = (reviews.where("review_ts is not null")
               .groupBy("business_id", _month_number("review_ts").alias("number"))
               .agg(F.count("*").alias("reviews")))

    def mean_of(first: int, last: int):
        inside = F.col("number").between(at + first, at + last)
        return F.sum(F.when(inside, F.col("reviews")).otherwise(0)) / (last - first + 1)

    known = monthly.where(F.col("number") < at).groupBy("business_id").agg(
        mean_of(-3, -1).alias("latest"), mean_of(-12, -1).alias("recent"),
        mean_of(-24, -13).alias("earlier"),
        F.array(*(mean_of(m - 12, m - 12) for m in range(12))).alias("last_year"))
    months = known.select("business_id", "latest", "recent", "earlier",
                          F.posexplode("last_year").alias("ahead", "same_month"))
    came = monthly.select("business_id", (F.col("number") - at).alias("ahead"), "reviews")
    return months.join(came, ["business_id", "ahead"], "left").select(
        "business_id", F.add_months(F.lit(start), F.col("ahead")).alias("month"), *_KNOWN,
        F.coalesce("reviews", F.lit(0)).alias("reviews"))


def learn_forecast(reviews: DataFrame, start: datetime.date) -> PipelineModel:
    """Fit on the twelve months before ``start``; later reviews are not looked at."""
    year = year_ahead(reviews.where(F.col("review_ts") < F.lit(start)), start.replace(year=start.year - 1))
    if year.isEmpty():
        raise ValueError(f"no review is a year older than {start}")
    return Pipeline(stages=[
        VectorAssembler(inputCols=_KNOWN, outputCol="features"),
        LinearRegression(labelCol="reviews", regParam=0.01, solver="normal"),
    ]).fit(year)


def forecast_reviews(reviews: DataFrame, model: PipelineModel, start: datetime.date) -> DataFrame:
    """``(business_id, month, expected, reviews)`` for the twelve months from ``start`` on."""
    return model.transform(year_ahead(reviews, start)).select(
        "business_id", "month", F.greatest("prediction", F.lit(0.0)).alias("expected"), "reviews")
