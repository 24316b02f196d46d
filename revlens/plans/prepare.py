"""Cleaning of the raw exports into the prepared tables every analysis reads.

* restaurants: businesses without nulls (other than the ignored is_open, attributes and hours)
  whose category list holds the element 'Restaurants';
* restaurant categories: one row per element of a restaurant's category list;
* restaurant reviews: one row per review of a restaurant, typed, without text;
* users: every account, typed, without elite and friends.

All four are narrow plans over one scan each (reviews also semi-join the restaurants), so
Spark prunes the columns at the Parquet scan and keeps the work in whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_timestamp
from revlens.operators.cleaning import drop_null_rows, elements, filter_by_category
from revlens.schemas import BUSINESS_COLUMNS, COMPLIMENTS

# Columns the null check ignores, as the cleaning step drops or never reads them.
_NULL_CHECK_IGNORES = ("is_open", "attributes", "hours")


def restaurants(raw_business: DataFrame, category: str = "Restaurants") -> DataFrame:
    """Businesses with every checked column present and ``category`` among their elements."""
    return restaurant_rows(raw_business, category).select(*BUSINESS_COLUMNS)


def restaurant_rows(raw_business: DataFrame, category: str = "Restaurants") -> DataFrame:
    """The export rows behind :func:`restaurants`, with all their columns."""
    checked = [c for c in raw_business.columns if c not in _NULL_CHECK_IGNORES]
    return filter_by_category(drop_null_rows(raw_business, checked), "categories", (category,))


def restaurant_categories(raw_business: DataFrame, category: str = "Restaurants",
                          with_position: bool = False) -> DataFrame:
    """One row per element of each restaurant's category list (repeats and empties kept).

    Built from the same filtered rows as :func:`restaurants`, so no join is needed.
    """
    rows = restaurant_rows(raw_business, category)
    out = rows.select("business_id", F.posexplode(elements("categories")).alias("position", "category"))
    cols = ["business_id", "position", "category"] if with_position else ["business_id", "category"]
    return out.select(*cols)


def flatten_categories(raw_business: DataFrame) -> DataFrame:
    """Category elements of every business with a category list, with 0-based positions."""
    return raw_business.select(
        "business_id",
        F.posexplode(elements("categories")).alias("position", "category"),
    ).select("business_id", F.col("position").cast("int"), "category")


def typed_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews typed as warehouse reviews: int stars, zone-less review time, no text."""
    return raw_reviews.select(
        "review_id", "user_id", "business_id",
        F.col("stars").cast("int").alias("stars"),
        "useful", "funny", "cool",
        parse_timestamp("date").alias("review_ts"),
    )


def dedup_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per review_id. Copies are exact, so any copy may stay.

    ``dropDuplicates`` aggregates partially before its shuffle, so even a review id that held
    a large share of the rows would collapse map-side.
    """
    return raw_reviews.dropDuplicates(["review_id"])


def restaurant_reviews(raw_reviews: DataFrame, restaurants_df: DataFrame, *columns: str,
                       years: tuple[int, int] | None = None) -> DataFrame:
    """Reviews of restaurants, one per review_id, typed, without text.

    ``columns`` names what the caller needs besides ``review_id``; only these are scanned and
    shuffled. ``years`` (first and last) also bounds the export's date string, so the scan can
    skip row groups.

    The semi-join keeps a review at most once whatever the business side holds; adaptive
    execution broadcasts the restaurants when their measured size allows and splits skewed
    partitions (one business may hold a large share of the reviews) otherwise. Rows sharing a
    review id are exact copies, so a distinct over the typed (text-free) row is the same as
    one row per id; grouping on the row itself runs as a hash aggregation, partial before its
    shuffle, where keeping one copy per id would need a sort-based aggregate.
    """
    if years:
        raw_reviews = raw_reviews.where((F.col("date") >= f"{years[0]}-")
                                        & (F.col("date") < f"{years[1] + 1}-"))
    kept = raw_reviews.join(restaurants_df.select("business_id"), "business_id", "left_semi")
    typed = typed_reviews(kept)
    return (typed.select("review_id", *columns) if columns else typed).distinct()


def users(raw_users: DataFrame) -> DataFrame:
    """All accounts typed as the warehouse users table, without elite and friends."""
    return raw_users.select(
        "user_id", "name", "review_count",
        parse_timestamp("member_since", allow_date_only=True).alias("joined_at"),
        "useful", "funny", "cool", "fans", "average_stars", *COMPLIMENTS,
    )


# Reference SQL (DuckDB dialect) for the prepared tables, used by tests to check the plans.
# Each is a WITH-clause body over views named after the export tables.
RESTAURANT_ROWS_SQL = r"""
restaurant_rows AS (
  SELECT * FROM raw_business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL
    AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND stars IS NOT NULL
    AND review_count IS NOT NULL AND categories IS NOT NULL
    AND list_contains(list_transform(string_split(categories, ','),
                                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), 'Restaurants')
),
restaurants AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
         review_count
  FROM restaurant_rows
),
categories AS (
  SELECT business_id, regexp_replace(c.category, '^\s+|\s+$', '', 'g') AS category
  FROM restaurant_rows, unnest(string_split(categories, ',')) AS c(category)
)"""

RESTAURANT_REVIEWS_SQL = r"""
reviews AS (
  SELECT DISTINCT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars,
         useful, funny, cool,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(date AS TIMESTAMP) END AS review_ts
  FROM raw_reviews
  WHERE business_id IN (SELECT business_id FROM restaurants)
)"""

USERS_SQL = r"""
users AS (
  SELECT user_id, name, review_count,
         CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN TRY_CAST(member_since AS TIMESTAMP) END AS joined_at,
         useful, funny, cool, fans, average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute,
         compliment_list, compliment_note, compliment_plain, compliment_cool,
         compliment_funny, compliment_writer, compliment_photos
  FROM raw_users
)"""

PREPARED_SQL = "WITH " + ",".join([RESTAURANT_ROWS_SQL, RESTAURANT_REVIEWS_SQL, USERS_SQL])

RESTAURANTS_QUERY_SQL = PREPARED_SQL + "\nSELECT * FROM restaurants"
RESTAURANT_CATEGORIES_QUERY_SQL = PREPARED_SQL + "\nSELECT * FROM categories"
RESTAURANT_REVIEWS_QUERY_SQL = PREPARED_SQL + "\nSELECT * FROM reviews"
USERS_QUERY_SQL = PREPARED_SQL + "\nSELECT * FROM users"

FLATTEN_CATEGORIES_SQL = r"""
SELECT business_id, CAST(c.pos - 1 AS INTEGER) AS position,
       regexp_replace(string_split(categories, ',')[c.pos], '^\s+|\s+$', '', 'g') AS category
FROM raw_business,
     unnest(generate_series(1, len(string_split(categories, ',')))) AS c(pos)
WHERE categories IS NOT NULL
"""

REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM raw_reviews"
