"""Laws the jobs promise, checked on the small and odd-rows tables."""

import pytest
from pyspark.sql import functions as F

from revlens.plans import jobs
from revlens.sources import landing
from revlens.sources.exports import Exports


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_routed_line_is_accepted_rejected_or_skipped(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = Exports(spark, folder).landing
    parsed = landing.parse_lines(lines)
    routed = lines.where(F.col("file_name").isin([r.file_name for r in landing.ROUTES])).count()
    by_status = {r.status: r["count"] for r in parsed.groupBy("status").count().collect()}
    assert sum(by_status.values()) == routed
    counts = jobs.ingest_folder_job(spark, folder).collect()
    assert sum(r.accepted for r in counts) == by_status.get("accept", 0)
    assert sum(r.rejected for r in counts) == by_status.get("reject", 0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shares_sum_to_one(spark, request, which):
    folder = request.getfixturevalue(which)
    for df, key in [(jobs.user_rating_shares_job(spark, folder), None),
                    (jobs.sentiment_shares_job(spark, folder), "name"),
                    (jobs.top_user_rating_mix_job(spark, folder), "user_id")]:
        groups = df.groupBy(*([key] if key else [])).agg(F.sum("share").alias("s")).collect()
        assert all(abs(g.s - 1.0) < 1e-9 for g in groups)


def test_results_do_not_depend_on_partition_count(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(tuple(r) for r in jobs.category_surrogate_ids_job(spark, small).collect())
        b = sorted(tuple(r) for r in jobs.mid_ranked_businesses_job(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == sorted(tuple(r) for r in jobs.category_surrogate_ids_job(spark, small).collect())
    assert b == sorted(tuple(r) for r in jobs.mid_ranked_businesses_job(spark, small).collect())


def test_review_dedup_law(spark, odd):
    raw = Exports(spark, odd).reviews
    assert jobs.review_dedup_job(spark, odd).count() == raw.select("review_id").distinct().count()


def test_approximate_city_counts_within_five_percent(spark, small):
    from revlens.plans import activity, prepare
    ex = Exports(spark, small)
    users, rest = prepare.users(ex.users), prepare.restaurants(ex.business)
    exact = {r.city: r.business_cnt for r in
             activity.cities_by_reviewer_band(users, ex.reviews, rest, k=10 ** 6).collect()}
    est = {r.city: r.est_business_cnt for r in
           jobs.approx_cities_by_reviewer_band_job(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
