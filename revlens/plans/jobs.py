"""Runnable jobs: each reads the export tables of a data folder and returns one result.

Every job takes ``(spark, root)`` where ``root`` is a folder holding the exports as
``<name>.parquet``; the result is a lazy DataFrame (jobs that must also write do so before
returning, and return what they wrote, read back). Parameters default to the values the
questions were first asked with.
"""

from __future__ import annotations

import datetime
import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import parse_timestamp
from revlens.operators import integrity, model_tagger, text
from revlens.operators.cleaning import union_all
from revlens.plans import (
    activity,
    annotate,
    business,
    current_tables,
    forecast,
    insights,
    network,
    prepare,
    reach,
    reports,
    sentiment,
    star_schema,
    text_sentiment,
    top_up,
    warehouse_jobs,
)
from revlens.schemas import (
    ANNOTATIONS,
    BUSINESS_COLUMNS,
    DECIMAL_LIMITS,
    PREPARED_BUSINESS,
    PREPARED_CATEGORIES,
    PREPARED_REVIEWS,
    PREPARED_USERS,
    WIDTH_LIMITS,
)
from revlens.session import new_run_folder
from revlens.sources import landing
from revlens.sources.exports import Exports
from revlens.sources.files import (
    BY_KEY_OPTIONS,
    read_csv_by_key,
    write_csv_by_key,
    write_json,
)
from revlens.sources.versions import changed_rows, publish, publish_rows
from revlens.sources.warehouse import key_bounds, read_jdbc, write_jdbc


def _restaurants(ex: Exports) -> DataFrame:
    return prepare.restaurants(ex.business)


def _categories(ex: Exports) -> DataFrame:
    return prepare.restaurant_categories(ex.business)


def _reviews(ex: Exports, *columns: str, years: tuple[int, int] | None = None) -> DataFrame:
    return prepare.restaurant_reviews(ex.reviews, _restaurants(ex), *columns, years=years)


def _users(ex: Exports) -> DataFrame:
    return prepare.users(ex.users)


# Prepared tables -------------------------------------------------------------------------

def restaurants_job(spark: SparkSession, root: str) -> DataFrame:
    return _restaurants(Exports(spark, root))


def restaurant_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return _categories(Exports(spark, root))


def restaurant_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return _reviews(Exports(spark, root))


def users_job(spark: SparkSession, root: str) -> DataFrame:
    return _users(Exports(spark, root))


def flatten_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare.flatten_categories(Exports(spark, root).business)


def review_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare.dedup_reviews(Exports(spark, root).reviews)


# Restaurant questions --------------------------------------------------------------------

def businesses_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return business.businesses_per_state(_restaurants(Exports(spark, root)))


def category_ratings_job(spark: SparkSession, root: str, state: str = "MA",
                         more_than: int = 50, k: int = 20) -> DataFrame:
    ex = Exports(spark, root)
    return business.category_ratings(_restaurants(ex), _categories(ex), state, more_than, k)


def best_rated_job(spark: SparkSession, root: str) -> DataFrame:
    return business.best_rated(_restaurants(Exports(spark, root)))


def worst_rated_job(spark: SparkSession, root: str) -> DataFrame:
    return business.worst_rated(_restaurants(Exports(spark, root)))


def star_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return business.star_histogram(_restaurants(Exports(spark, root)))


def categories_per_business_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return business.categories_per_business(_restaurants(ex), _categories(ex))


def five_star_categories_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return business.five_star_categories(_restaurants(ex), _categories(ex))


def businesses_per_city_job(spark: SparkSession, root: str) -> DataFrame:
    return business.businesses_per_city(_restaurants(Exports(spark, root)))


def businesses_per_city_ci_job(spark: SparkSession, root: str) -> DataFrame:
    return business.businesses_per_city_ci(_restaurants(Exports(spark, root)))


def most_reviewed_job(spark: SparkSession, root: str) -> DataFrame:
    return business.most_reviewed(_restaurants(Exports(spark, root)))


def business_density_job(spark: SparkSession, root: str) -> DataFrame:
    return business.business_density(_restaurants(Exports(spark, root)))


def many_category_businesses_job(spark: SparkSession, root: str, more_than: int = 15) -> DataFrame:
    return business.many_category_businesses(Exports(spark, root).business, more_than)


def category_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return business.category_hotspots(Exports(spark, root).business)


def category_street_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return business.category_street_hotspots(Exports(spark, root).business)


def above_city_average_job(spark: SparkSession, root: str, reviews_over: int = 20,
                           city_avg_over: float | None = None) -> DataFrame:
    return business.above_city_average(_restaurants(Exports(spark, root)), reviews_over,
                                       city_avg_over)


def reviews_by_star_job(spark: SparkSession, root: str) -> DataFrame:
    return business.reviews_by_star(_restaurants(Exports(spark, root)))


def chain_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return business.chain_summary(_restaurants(Exports(spark, root)))


# Reviewer and activity questions ---------------------------------------------------------

def year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return activity.year_over_year(_users(ex), _reviews(ex, "review_ts", years=(2019, 2020)))


def hourly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_activity(
        _reviews(Exports(spark, root), "review_ts", "user_id", "useful", "funny", "cool"))


def hourly_vote_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_vote_mix(activity.hourly_activity(
        _reviews(Exports(spark, root), "review_ts", "user_id", "useful", "funny", "cool")))


def monthly_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_reviews(
        _reviews(Exports(spark, root), "review_ts", years=(2006, 2020)))


def review_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.review_seasonality(
        _reviews(Exports(spark, root), "review_ts"))


def user_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_scores(_users(Exports(spark, root)))


def cohort_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.cohort_scores(activity.user_scores(_users(Exports(spark, root))))


def user_rating_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_rating_shares(_users(Exports(spark, root)))


def cities_by_reviewer_band_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    # The restaurant join inside restricts reviews to restaurants, and distinct counts are
    # blind to repeated review rows, so neither the semi-join nor the dedup is repeated here.
    return activity.cities_by_reviewer_band(_users(ex), ex.reviews, _restaurants(ex))


def approx_cities_by_reviewer_band_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    rest = _restaurants(ex)
    # Distinct counts are blind to repeated review rows, so the review dedup is skipped.
    return activity.approx_cities_by_reviewer_band(_users(ex), ex.reviews, rest)


def top_user_rating_mix_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return activity.top_user_rating_mix(_users(ex), _reviews(ex, "user_id", "stars"))


def mid_ranked_businesses_job(spark: SparkSession, root: str, start: int = 3,
                              stop: int = 5) -> DataFrame:
    return activity.mid_ranked_businesses(_reviews(Exports(spark, root), "business_id"), start, stop)


def date_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return activity.date_dimension(_reviews(ex, "review_ts"), ex.holidays)


def fill_missing_review_stars_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.fill_missing_review_stars(prepare.dedup_reviews(Exports(spark, root).reviews))


# Text annotation --------------------------------------------------------------------------

def review_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return text.documents(Exports(spark, root).reviews)


def review_sentences_job(spark: SparkSession, root: str) -> DataFrame:
    return annotate.text_stages(Exports(spark, root).reviews).sentences.drop("business_id")


def review_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return annotate.text_stages(Exports(spark, root).reviews).tokens.drop("business_id", "piece")


def token_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return text.token_vectors(annotate.text_stages(ex.reviews).tokens, ex.word_vectors)


def tag_aspects_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return annotate.tag_aspects(ex.reviews, ex.lexicon)


def aspect_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return annotate.aspect_chunks(ex.reviews, ex.lexicon)


def annotate_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Annotate every review once and write the annotations table; returns what was written."""
    ex = Exports(spark, root)
    out = new_run_folder(spark, "annotations")
    annotate.annotate(ex.reviews, ex.lexicon).write.mode("append").parquet(out)
    return spark.read.schema(ANNOTATIONS).parquet(out)


def annotate_ranked_businesses_job(spark: SparkSession, root: str, start: int = 3,
                                   stop: int = 5) -> DataFrame:
    """Annotate only the businesses at ranks [start, stop) by review count; one CSV output
    folder per chosen business."""
    ex = Exports(spark, root)
    chosen = activity.mid_ranked_businesses(_reviews(ex, "business_id"), start, stop)
    out = new_run_folder(spark, "ranked-annotations")
    write_csv_by_key(annotate.annotate_businesses(ex.reviews, ex.lexicon, chosen), out,
                     "business_id")
    return read_csv_by_key(spark, out, ANNOTATIONS)


def export_annotations_by_business_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all annotations as one CSV folder per business, in place of earlier ones."""
    ex = Exports(spark, root)
    rows = annotate.annotate(ex.reviews, ex.lexicon)
    return publish(spark, "annotations.by_business", ANNOTATIONS,
                   partial(write_csv_by_key, rows, key="business_id"), "csv", BY_KEY_OPTIONS)


# Landing folder ingest ----------------------------------------------------------------------

def _route(spark: SparkSession, root: str, target: str) -> DataFrame:
    # Only the route's own file name is scanned and parsed (the name filter reaches the scan).
    route = landing.ROUTES_BY_TARGET[target]
    return landing.route_rows(landing.parse_lines(Exports(spark, root).landing, (route,)), target)


def ingest_restaurant_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return _route(spark, root, "business")


def ingest_review_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return _route(spark, root, "reviews")


def ingest_user_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return _route(spark, root, "users")


def ingest_category_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return _route(spark, root, "categories")


def ingest_annotation_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return _route(spark, root, "annotations")


def ingest_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.rejects(landing.parse_lines(Exports(spark, root).landing))


def ingest_folder_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_jobs.ingest_folder(Exports(spark, root).landing,
                                        new_run_folder(spark, "landing-ingest"))


def ingested_user_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.primary_key_violations(_route(spark, root, "users"), ["user_id"])


# Sentiment -----------------------------------------------------------------------------------

def _annotations_and_restaurants(spark: SparkSession, root: str):
    return _route(spark, root, "annotations"), _restaurants(Exports(spark, root))


def sentiment_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.sentiment_counts(*_annotations_and_restaurants(spark, root))


def atmosphere_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.atmosphere_sentiment(*_annotations_and_restaurants(spark, root))


def service_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.service_sentiment(*_annotations_and_restaurants(spark, root))


def sentiment_shares_job(spark: SparkSession, root: str, aspect: str | None = None) -> DataFrame:
    return sentiment.sentiment_shares(*_annotations_and_restaurants(spark, root), aspect)


# Integrity and modelling ----------------------------------------------------------------------

def review_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.primary_key_violations(Exports(spark, root).reviews, ["review_id"])


def review_business_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    bad = integrity.foreign_key_violations(ex.reviews.select("review_id", "business_id"),
                                           ex.business, ["business_id"])
    return bad.dropDuplicates(["review_id"]).select("review_id", "business_id")


def review_user_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    bad = integrity.foreign_key_violations(ex.reviews.select("review_id", "user_id"),
                                           ex.users, ["user_id"])
    return bad.dropDuplicates(["review_id"]).select("review_id", "user_id")


def category_surrogate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    cats = prepare.restaurant_categories(Exports(spark, root).business, with_position=True)
    return (integrity.add_surrogate_key(cats, ["business_id", "position"])
            .select("id", "business_id", "category"))


def _measured(spark: SparkSession, root: str):
    ex = Exports(spark, root)
    return {"business": _restaurants(ex), "categories": _categories(ex), "users": _users(ex)}


_MEASURED = {"business": ["business_id", "name", "address", "city", "state", "postal_code"],
             "categories": ["business_id", "category"], "users": ["user_id", "name"]}


def column_widths_job(spark: SparkSession, root: str) -> DataFrame:
    t = _measured(spark, root)
    return union_all([integrity.max_string_widths(t[n], cols, n) for n, cols in _MEASURED.items()])


def sized_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.sized_types(column_widths_job(spark, root))


def domain_violations_job(spark: SparkSession, root: str) -> DataFrame:
    t = _measured(spark, root)
    widths = dict(WIDTH_LIMITS)
    widths["categories"] = {"business_id": 22, **WIDTH_LIMITS["categories"]}
    keys = {"business": "business_id", "categories": "business_id", "users": "user_id"}
    return union_all([integrity.domain_violations(t[n], n, keys[n], widths.get(n, {}),
                                                  DECIMAL_LIMITS.get(n, {})) for n in t])


# Loading routes ------------------------------------------------------------------------------

def prepare_dataset_job(spark: SparkSession, root: str, database: str = "prepared") -> DataFrame:
    """Clean the three exports into four JSON-lines tables; returns the restaurants written.

    Each run replaces the tables of the one before.
    """
    ex = Exports(spark, root)
    tables = {"categories": (_categories(ex), PREPARED_CATEGORIES),
              "reviews": (_reviews(ex), PREPARED_REVIEWS), "users": (_users(ex), PREPARED_USERS),
              "business": (_restaurants(ex), PREPARED_BUSINESS)}
    published = {name: publish(spark, f"{database}.{name}", schema, partial(write_json, rows), "json")
                 for name, (rows, schema) in tables.items()}
    return published["business"]


def publish_dataset_job(spark: SparkSession, root: str, database: str = "published") -> DataFrame:
    """Publish the prepared tables, then the rows landed since; returns the changed restaurants."""
    ex = Exports(spark, root)
    first = {"users": _users(ex), "reviews": _reviews(ex), "business": _restaurants(ex)}
    schemas = {"users": PREPARED_USERS, "reviews": PREPARED_REVIEWS, "business": PREPARED_BUSINESS}
    landed = current_tables.merge_landed_tables(ex.landing, f"landed_{uuid.uuid4().hex[:10]}")
    versions = [{name: publish_rows(tables[name], f"{database}.{name}", schema)
                 for name, schema in schemas.items()} for tables in (first, landed)]
    return changed_rows(*(version["business"] for version in versions), "business_id")


def _regional(spark: SparkSession, root: str, state: str = "MA"):
    ex = Exports(spark, root)
    return warehouse_jobs.regional_subset(_restaurants(ex), _categories(ex), _reviews(ex),
                                          _users(ex), state)


def regional_subset_job(spark: SparkSession, root: str, state: str = "MA") -> DataFrame:
    """Write one state's four tables; returns the businesses written."""
    written = warehouse_jobs.write_tables(_regional(spark, root, state),
                                          new_run_folder(spark, f"regional-{state}"))
    return written["business"]


def regional_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return _regional(spark, root)["reviews"]


def regional_users_job(spark: SparkSession, root: str) -> DataFrame:
    return _regional(spark, root)["users"]


def regional_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return _regional(spark, root)["categories"]


def etl_typed_business_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_jobs.etl_typed_business(Exports(spark, root).business)


def etl_typed_users_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_jobs.etl_typed_users(Exports(spark, root).users)


def catalog_etl_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Cast the five flows and append them to warehouse tables; returns the typed reviews.

    Without a name a new database is made.
    """
    ex = Exports(spark, root)
    db = database or f"etl_{uuid.uuid4().hex[:10]}"
    flows = {"business": ex.business, "users": ex.users, "reviews": ex.reviews,
             "categories": _categories(ex),
             "annotations": _route(spark, root, "annotations")}
    warehouse_jobs.catalog_etl(flows, db, new_run_folder(spark, db))
    return spark.table(f"`{db}`.reviews")


def append_reviews_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = warehouse_jobs.etl_typed_reviews(Exports(spark, root).reviews)
    table = f"reviews_by_year_{uuid.uuid4().hex[:10]}"
    return warehouse_jobs.append_partitioned(reviews, table, new_run_folder(spark, table))


def load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    tables = {"business": _restaurants(ex),
              "categories": prepare.restaurant_categories(ex.business, with_position=True),
              "users": _users(ex), "reviews": _reviews(ex)}
    db = f"warehouse_{uuid.uuid4().hex[:10]}"
    return warehouse_jobs.load_warehouse(spark, tables, db, new_run_folder(spark, db))


def top_up_warehouse_job(spark: SparkSession, root: str, state: str = "MA") -> DataFrame:
    """Load one state's tables, then all tables into the same warehouse; returns the second load."""
    ex = Exports(spark, root)
    tables = {"business": _restaurants(ex),
              "categories": prepare.restaurant_categories(ex.business, with_position=True),
              "users": _users(ex), "reviews": _reviews(ex)}
    regional = warehouse_jobs.regional_subset(tables["business"], tables["categories"],
                                              tables["reviews"], tables["users"], state)
    db = f"warehouse_{uuid.uuid4().hex[:10]}"
    location = new_run_folder(spark, db)
    top_up.top_up_warehouse(spark, regional, db, location)
    return top_up.top_up_warehouse(spark, tables, db, location)


def bulk_copy_csv_job(spark: SparkSession, root: str) -> DataFrame:
    db = f"bulk_{uuid.uuid4().hex[:10]}"
    folder = new_run_folder(spark, db)
    return warehouse_jobs.bulk_copy(_restaurants(Exports(spark, root)), f"{folder}/csv", db,
                                    f"{folder}/db")


def load_relational_job(spark: SparkSession, root: str, url: str | None = None,
                        batch_size: int = 500, parts: int = 8) -> DataFrame:
    """Insert the restaurants into a relational table in batches and read it back in ``parts``.

    Without a URL an in-memory embedded Derby database is used, which lives in this JVM only
    (fine for a local session; on a cluster pass the URL of a real database).
    """
    table = f"RESTAURANTS_{uuid.uuid4().hex[:8].upper()}"
    url = url or f"jdbc:derby:memory:revlens_{uuid.uuid4().hex[:8]};create=true"
    restaurants = _restaurants(Exports(spark, root))
    write_jdbc(restaurants, url, table, batch_size=batch_size, mode="errorifexists",
               column_types={"business_id": "VARCHAR(255)"})
    back = read_jdbc(spark, url, table, key='"business_id"',
                     bounds=key_bounds(restaurants, "business_id", parts))
    return back.select(*[back[c.upper()].alias(c) if c.upper() in back.columns else back[c]
                         for c in BUSINESS_COLUMNS])


# Learned tagger ------------------------------------------------------------------------------

def _learned_lexicon(spark: SparkSession, ex: Exports) -> DataFrame:
    """The lexicon learned from the train split, saved for reuse in a new run folder."""
    out = f"{new_run_folder(spark, 'aspect-tagger')}/lexicon"
    model_tagger.learn_lexicon(ex.tagged_sentences).write.parquet(out)
    return spark.read.schema(model_tagger.LEXICON).parquet(out)


def train_aspect_tagger_job(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the train split; tag every test token."""
    ex = Exports(spark, root)
    test = ex.tagged_sentences.where(F.col("split") == "test")
    return model_tagger.predict(_learned_lexicon(spark, ex), test)


def tag_reviews_with_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Annotate all review texts with the learned lexicon: (business_id, annotation, sentiment)."""
    ex = Exports(spark, root)
    return annotate.annotate(ex.reviews, _learned_lexicon(spark, ex))


# Further questions -----------------------------------------------------------------------------

def chain_location_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return business.chain_location_spread(_restaurants(Exports(spark, root)))


def review_length_profile_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return activity.review_length_profile(ex.reviews, _restaurants(ex))


def aspect_trend_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Positive share of each aspect's mentions per review month, for restaurants.

    Annotations come from the lexicon tagger over the review text; mentions are keyed by
    lower-cased aspect so 'Service' and 'service' trend together.
    """
    ex = Exports(spark, root)
    written = parse_timestamp("date")
    dated = (ex.reviews.join(_restaurants(ex).select("business_id"), "business_id", "left_semi")
             .withColumns({"year": F.year(written), "month": F.month(written)})
             .where(F.col("year").isNotNull()))
    mentions = annotate.mentions(dated, ex.lexicon, ("year", "month")).withColumn(
        "aspect", F.lower("text"))
    return mentions.groupBy("year", "month", "aspect").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg((F.col("sentiment") == "POS").cast("double")).alias("positive_share"))


def city_rating_shift_job(spark: SparkSession, root: str, year_a: int = 2019,
                          year_b: int = 2020) -> DataFrame:
    ex = Exports(spark, root)
    rest = _restaurants(ex)
    return activity.city_rating_shift(prepare.restaurant_reviews(
        ex.reviews, rest, "business_id", "review_ts", "stars"), rest,
                                      year_a, year_b)


def reviewer_loyalty_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.reviewer_loyalty(
        _reviews(Exports(spark, root), "business_id", "user_id"))


def weekday_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_profile(
        _reviews(Exports(spark, root), "review_ts", "stars"))


def first_review_lag_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return activity.first_review_lag(_users(ex), _reviews(ex, "user_id", "review_ts"))


def state_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return business.state_category_mix(_restaurants(ex), _categories(ex))


def open_closed_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return business.open_closed_ratings(Exports(spark, root).business)


def hours_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return insights.hours_coverage(prepare.restaurant_rows(Exports(spark, root).business))


def holiday_effect_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return insights.holiday_effect(_reviews(ex, "review_ts", "stars"), ex.holidays)


def review_cube_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    reviews = _reviews(ex, "business_id", "user_id", "stars", "review_ts")
    return insights.review_cube(reviews, _restaurants(ex), _categories(ex))


def complete_businesses_job(spark: SparkSession, root: str) -> DataFrame:
    return insights.complete_businesses(Exports(spark, root).business)


def trusted_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return insights.trusted_ratings(_reviews(ex, "business_id", "user_id", "stars"), ex.users)


def nearby_competitors_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return insights.nearby_competitors(_restaurants(ex), _categories(ex))


def business_strengths_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return insights.business_strengths(
        annotate.annotate_businesses(ex.reviews, ex.lexicon, _restaurants(ex)))


def aspect_opinions_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    reviews = ex.reviews.join(_restaurants(ex).select("business_id"), "business_id", "left_semi")
    return insights.aspect_opinions(annotate.mentions(reviews, ex.lexicon))


def shared_reviewers_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return insights.shared_reviewers(_reviews(Exports(spark, root), "business_id", "user_id"), k)


def forecast_reviews_job(spark: SparkSession, root: str,
                         start: datetime.date = datetime.date(2020, 1, 1)) -> DataFrame:
    """Learn from the reviews before ``start``, save the model, and forecast the year from then on."""
    reviews = _reviews(Exports(spark, root), "business_id", "review_ts")
    folder = f"{new_run_folder(spark, 'review-forecast')}/model"
    forecast.learn_forecast(reviews, start).save(folder)
    return forecast.forecast_reviews(reviews, PipelineModel.load(folder), start)


def run_saved_queries_job(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    return reports.run_saved_queries(spark, {"business": _restaurants(ex),
                                             "categories": _categories(ex)})


def export_regional_texts_job(spark: SparkSession, root: str, state: str = "MA") -> DataFrame:
    """Archive one state's restaurant reviews with their texts; returns the archive read back."""
    ex = Exports(spark, root)
    chosen = _restaurants(ex).where(F.col("state") == state).select("business_id")
    reviews = prepare.dedup_reviews(ex.reviews.join(chosen, "business_id", "left_semi")
                                    .select(*ex.reviews.columns))
    return reports.export_texts(reviews, new_run_folder(spark, f"review-texts-{state}"))


def build_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions with generated keys and a fact table; returns the facts."""
    ex = Exports(spark, root)
    days = activity.date_dimension(_reviews(ex, "review_ts"), ex.holidays)
    return star_schema.build_star_schema(_restaurants(ex), _users(ex), days, _reviews(ex),
                                         f"star_{uuid.uuid4().hex[:10]}")


def active_reviewers_job(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    ex = Exports(spark, root)
    table = f"reach_{uuid.uuid4().hex[:10]}.reviewers"
    summaries = reach.add_reviews(_reviews(ex, "business_id", "user_id", "review_ts"),
                                  _restaurants(ex), table)
    return reach.active_reviewers(summaries, months)


def reviewer_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return network.reviewer_influence(Exports(spark, root).users.select("user_id", "friends"))


def learn_review_sentiment_job(spark: SparkSession, root: str,
                               start: str = "2020-01-01") -> DataFrame:
    """Learn from reviews before ``start``, save the model, and apply it to the later ones."""
    reviews = text_sentiment.dated_texts(Exports(spark, root).reviews)
    day = F.lit(start).cast("timestamp_ntz")
    folder = f"{new_run_folder(spark, 'review-sentiment')}/model"
    text_sentiment.learn_sentiment(reviews.where(F.col("review_ts") < day)).save(folder)
    return text_sentiment.contradicting_reviews(reviews.where(F.col("review_ts") >= day),
                                                PipelineModel.load(folder))
