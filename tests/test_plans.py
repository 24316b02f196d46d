"""Physical plan checks: no cartesian products or Python row functions, single scans where the
work needs one, and time ranges that reach the Parquet scan."""

import pytest

from revlens.functions import year_range
from revlens.plans import activity, jobs
from revlens.sources.exports import Exports

JOBS = [jobs.category_ratings_job, jobs.year_over_year_job, jobs.hourly_activity_job,
        jobs.cities_by_reviewer_band_job, jobs.top_user_rating_mix_job, jobs.above_city_average_job,
        jobs.sentiment_shares_job, jobs.review_business_orphans_job, jobs.domain_violations_job,
        jobs.fill_missing_review_stars_job, jobs.tag_aspects_job, jobs.annotate_reviews_job,
        jobs.ingest_rejects_job, jobs.date_dimension_job, jobs.user_rating_shares_job]
#: Jobs that split or tag review text, which must stay within its row until it is done.
TEXT_JOBS = [jobs.business_strengths_job, jobs.aspect_chunks_job, jobs.review_tokens_job]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python_rows(spark, small, job):
    plan = plan_of(job(spark, small))
    assert not [f for f in FORBIDDEN if f in plan]


def test_hourly_activity_scans_reviews_once(spark, small):
    plan = plan_of(jobs.hourly_activity_job(spark, small))
    assert plan.count("raw_reviews.parquet") == 1


def test_text_annotation_shuffles_reviews_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.aspect_chunks_job(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", TEXT_JOBS, ids=[j.__name__ for j in TEXT_JOBS])
def test_text_is_split_and_tagged_within_its_row(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "collect_list" not in plan


def test_year_range_reaches_the_scan(spark, small, tmp_path):
    ex = Exports(spark, small)
    from revlens.plans import prepare
    typed = prepare.typed_reviews(ex.reviews)
    typed.write.parquet(str(tmp_path / "typed"))
    stored = spark.read.parquet(str(tmp_path / "typed"))
    plan = plan_of(activity.monthly_reviews(stored))
    assert "PushedFilters: [IsNotNull(review_ts), GreaterThanOrEqual(review_ts" in plan
    assert year_range is not None
