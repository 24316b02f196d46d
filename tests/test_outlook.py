"""What to expect and what to improve: forecasts, judging words and shared guests."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.plans import forecast, jobs
from tests.conftest import data_root

START = datetime.date(2020, 1, 1)


def test_forecast_beats_last_years_months(spark):
    folder = f"{data_root()}/sf0.01"
    rows = jobs.forecast_reviews_job(spark, folder).collect()
    reviews = jobs.restaurant_reviews_job(spark, folder).where("review_ts is not null").collect()
    came = Counter((r.business_id, r.review_ts.year, r.review_ts.month) for r in reviews)
    known = {r.business_id for r in reviews if r.review_ts.date() < START}
    assert {(r.business_id, r.month) for r in rows} == {
        (b, datetime.date(2020, m, 1)) for b in known for m in range(1, 13)}
    assert len(rows) == 12 * len(known)
    assert all(r.expected >= 0 and r.reviews == came[r.business_id, 2020, r.month.month] for r in rows)
    error = sum((r.expected - r.reviews) ** 2 for r in rows)
    plain = sum((came[r.business_id, 2019, r.month.month] - r.reviews) ** 2 for r in rows)
    print("squared error against repeating last year:", error / plain)
    assert error <= 0.75 * plain


def test_later_reviews_do_not_change_a_forecast(spark, small):
    reviews = jobs.restaurant_reviews_job(spark, small)
    before = reviews.where(F.col("review_ts") < F.lit(START))

    def expected(rows):
        model = forecast.learn_forecast(rows, START)
        return {(r.business_id, r.month): round(r.expected, 9)
                for r in forecast.forecast_reviews(rows, model, START).collect()}

    assert expected(reviews) == expected(before)


def test_forecast_needs_a_year_of_history(spark, small):
    with pytest.raises(ValueError, match="a year older"):
        forecast.learn_forecast(jobs.restaurant_reviews_job(spark, small), datetime.date(2001, 1, 1))


def test_opinions_add_up_to_the_mentions_of_each_aspect(spark, odd):
    opinions = jobs.aspect_opinions_job(spark, odd).collect()
    assert len({r[:4] for r in opinions}) == len(opinions)
    total = Counter()
    for r in opinions:
        total[r.business_id, r.aspect] += r.mentions
    assert total == {(r.business_id, r.aspect): r.mentions
                     for r in jobs.business_strengths_job(spark, odd).collect()}
