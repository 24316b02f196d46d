"""Each query against its reference SQL (run by DuckDB) on the small and odd-rows tables."""

import pytest

from revlens.plans import activity, business, checks_sql, jobs, prepare, sentiment
from revlens.sources import landing
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (jobs.restaurants_job, prepare.RESTAURANTS_QUERY_SQL),
    (jobs.restaurant_categories_job, prepare.RESTAURANT_CATEGORIES_QUERY_SQL),
    (jobs.restaurant_reviews_job, prepare.RESTAURANT_REVIEWS_QUERY_SQL),
    (jobs.users_job, prepare.USERS_QUERY_SQL),
    (jobs.flatten_categories_job, prepare.FLATTEN_CATEGORIES_SQL),
    (jobs.review_dedup_job, prepare.REVIEW_DEDUP_SQL),
    (jobs.businesses_per_state_job, business.BUSINESSES_PER_STATE_SQL),
    (jobs.category_ratings_job, business.CATEGORY_RATINGS_SQL),
    (jobs.best_rated_job, business.BEST_RATED_SQL),
    (jobs.worst_rated_job, business.WORST_RATED_SQL),
    (jobs.star_histogram_job, business.STAR_HISTOGRAM_SQL),
    (jobs.categories_per_business_job, business.CATEGORIES_PER_BUSINESS_SQL),
    (jobs.five_star_categories_job, business.FIVE_STAR_CATEGORIES_SQL),
    (jobs.businesses_per_city_job, business.BUSINESSES_PER_CITY_SQL),
    (jobs.businesses_per_city_ci_job, business.BUSINESSES_PER_CITY_CI_SQL),
    (jobs.most_reviewed_job, business.MOST_REVIEWED_SQL),
    (jobs.business_density_job, business.BUSINESS_DENSITY_SQL),
    (jobs.many_category_businesses_job, business.MANY_CATEGORY_BUSINESSES_SQL),
    (jobs.category_hotspots_job, business.CATEGORY_HOTSPOTS_SQL),
    (jobs.category_street_hotspots_job, business.CATEGORY_STREET_HOTSPOTS_SQL),
    (jobs.above_city_average_job, business.ABOVE_CITY_AVERAGE_SQL),
    (jobs.reviews_by_star_job, business.REVIEWS_BY_STAR_SQL),
    (jobs.chain_summary_job, business.CHAIN_SUMMARY_SQL),
    (jobs.chain_location_spread_job, business.CHAIN_LOCATION_SPREAD_SQL),
    (jobs.review_length_profile_job, activity.REVIEW_LENGTH_PROFILE_SQL),
    (jobs.city_rating_shift_job, activity.CITY_RATING_SHIFT_SQL),
    (jobs.reviewer_loyalty_job, activity.REVIEWER_LOYALTY_SQL),
    (jobs.weekday_profile_job, activity.WEEKDAY_PROFILE_SQL),
    (jobs.first_review_lag_job, activity.FIRST_REVIEW_LAG_SQL),
    (jobs.state_category_mix_job, business.STATE_CATEGORY_MIX_SQL),
    (jobs.open_closed_ratings_job, business.OPEN_CLOSED_RATINGS_SQL),
    (jobs.year_over_year_job, activity.YEAR_OVER_YEAR_SQL),
    (jobs.hourly_activity_job, activity.HOURLY_ACTIVITY_SQL),
    (jobs.hourly_vote_mix_job, activity.HOURLY_VOTE_MIX_SQL),
    (jobs.monthly_reviews_job, activity.MONTHLY_REVIEWS_SQL),
    (jobs.review_seasonality_job, activity.REVIEW_SEASONALITY_SQL),
    (jobs.user_scores_job, activity.USER_SCORES_SQL),
    (jobs.cohort_scores_job, activity.COHORT_SCORES_SQL),
    (jobs.user_rating_shares_job, activity.USER_RATING_SHARES_SQL),
    (jobs.cities_by_reviewer_band_job, activity.CITIES_BY_REVIEWER_BAND_SQL),
    (jobs.top_user_rating_mix_job, activity.TOP_USER_RATING_MIX_SQL),
    (jobs.mid_ranked_businesses_job, activity.MID_RANKED_BUSINESSES_SQL),
    (jobs.date_dimension_job, activity.DATE_DIMENSION_SQL),
    (jobs.fill_missing_review_stars_job, activity.FILL_MISSING_REVIEW_STARS_SQL),
    (jobs.sentiment_counts_job, sentiment.SENTIMENT_COUNTS_SQL),
    (jobs.atmosphere_sentiment_job, sentiment.ATMOSPHERE_SENTIMENT_SQL),
    (jobs.service_sentiment_job, sentiment.SERVICE_SENTIMENT_SQL),
    (jobs.sentiment_shares_job, sentiment.SENTIMENT_SHARES_SQL),
    (jobs.review_key_violations_job, checks_sql.REVIEW_KEY_VIOLATIONS_SQL),
    (jobs.review_business_orphans_job, checks_sql.REVIEW_BUSINESS_ORPHANS_SQL),
    (jobs.review_user_orphans_job, checks_sql.REVIEW_USER_ORPHANS_SQL),
    (jobs.category_surrogate_ids_job, checks_sql.CATEGORY_SURROGATE_IDS_SQL),
    (jobs.column_widths_job, checks_sql.COLUMN_WIDTHS_SQL),
    (jobs.sized_schema_job, checks_sql.SIZED_SCHEMA_SQL),
    (jobs.domain_violations_job, checks_sql.DOMAIN_VIOLATIONS_SQL),
    (jobs.regional_subset_job, checks_sql.REGIONAL_SUBSET_SQL),
    (jobs.regional_reviews_job, checks_sql.REGIONAL_REVIEWS_SQL),
    (jobs.regional_users_job, checks_sql.REGIONAL_USERS_SQL),
    (jobs.regional_categories_job, checks_sql.REGIONAL_CATEGORIES_SQL),
    (jobs.etl_typed_business_job, checks_sql.ETL_TYPED_BUSINESS_SQL),
    (jobs.etl_typed_users_job, checks_sql.ETL_TYPED_USERS_SQL),
    (jobs.catalog_etl_job, checks_sql.CATALOG_ETL_SQL),
    (jobs.append_reviews_partitioned_job, checks_sql.APPEND_REVIEWS_PARTITIONED_SQL),
    (jobs.load_warehouse_job, checks_sql.LOAD_WAREHOUSE_SQL),
    (jobs.prepare_dataset_job, checks_sql.PREPARED_RESTAURANTS_SQL),
    (jobs.bulk_copy_csv_job, checks_sql.PREPARED_RESTAURANTS_SQL),
    (jobs.load_relational_job, checks_sql.PREPARED_RESTAURANTS_SQL),
    (jobs.ingest_restaurant_lines_job, landing.INGEST_RESTAURANT_LINES_SQL),
    (jobs.ingest_review_lines_job, landing.INGEST_REVIEW_LINES_SQL),
    (jobs.ingest_user_lines_job, landing.INGEST_USER_LINES_SQL),
    (jobs.ingest_category_lines_job, landing.INGEST_CATEGORY_LINES_SQL),
    (jobs.ingest_annotation_lines_job, landing.INGEST_ANNOTATION_LINES_SQL),
    (jobs.ingest_rejects_job, landing.INGEST_REJECTS_SQL),
    (jobs.ingest_folder_job, landing.INGEST_FOLDER_SQL),
    (jobs.ingested_user_key_violations_job, landing.INGESTED_USER_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert rows_of(job(spark, folder)) == sql_rows(duck(folder), sql)
