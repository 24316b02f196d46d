"""Questions about surroundings, against reference SQL, hand-made rows and their own totals."""

import datetime

import pytest
from pyspark.sql import functions as F

from revlens.plans import jobs


def test_cube_totals_agree(spark, small):
    cube = jobs.review_cube_job(spark, small).cache()
    dated = jobs.restaurant_reviews_job(spark, small).where("review_ts is not null")
    total = cube.where("year is null and state is null and category is null").collect()
    assert [(r.reviews, r.reviewers) for r in total] == [
        (dated.count(), dated.select("user_id").where("user_id is not null").distinct().count())]
    by_year = cube.where("year is not null and state is null and category is null")
    assert by_year.agg(F.sum("reviews")).first()[0] == total[0].reviews
    assert cube.select("year", "state", "category").distinct().count() == cube.count()


def test_strengths_average_to_typical(spark, small):
    found = jobs.business_strengths_job(spark, small)
    share = F.sum(F.col("mentions") * F.col("positive_share")) / F.sum("mentions")
    rows = found.groupBy("aspect").agg(share.alias("a"), F.min("typical_share").alias("b"),
                                       F.max("typical_share").alias("c")).collect()
    assert rows and all(abs(r.a - r.b) < 1e-9 and r.b == r.c for r in rows)
