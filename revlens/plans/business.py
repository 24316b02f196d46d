"""Questions about restaurants: where they are, how they are rated, which categories they list.

Inputs are the prepared ``restaurants`` and ``categories`` tables. Every query is one or two
aggregations over a dimension-sized table; joins go through adaptive execution, which
broadcasts a side only after measuring it. Rankings carry a unique last sort key so limits
return the same rows at any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import strip_text
from revlens.operators.cleaning import elements
from revlens.plans.prepare import PREPARED_SQL as _W

_SHOWN = ["name", "address", "city", "state", "stars", "review_count"]


def _mean(col: str):
    """Plain mean of a double column, as a double."""
    return F.avg(F.col(col).cast("double"))


def businesses_per_state(restaurants: DataFrame) -> DataFrame:
    return (restaurants.groupBy("state").agg(F.count(F.lit(1)).alias("num_restaurants"))
            .orderBy(F.desc("num_restaurants"), F.asc("state")))


def category_ratings(restaurants: DataFrame, categories: DataFrame, state: str = "MA",
                     more_than: int = 50, k: int = 20) -> DataFrame:
    """Best mean rating per category among one state's restaurants (HAVING on joined rows)."""
    joined = (restaurants.where(F.col("state") == state).select("business_id", "stars")
              .join(categories, "business_id"))
    per = joined.groupBy("category").agg(F.count(F.lit(1)).alias("n"), _mean("stars").alias("avg_stars"))
    return (per.where(F.col("n") > more_than).select("category", "avg_stars")
            .orderBy(F.desc("avg_stars"), F.asc("category")).limit(k))


def best_rated(restaurants: DataFrame, state: str = "MA", k: int = 20) -> DataFrame:
    return (restaurants.where(F.col("state") == state)
            .orderBy(F.desc("stars"), F.asc("business_id")).limit(k).select(*_SHOWN))


def worst_rated(restaurants: DataFrame, state: str = "MA", k: int = 20) -> DataFrame:
    return (restaurants.where(F.col("state") == state)
            .orderBy(F.asc("stars"), F.asc("business_id")).limit(k).select(*_SHOWN))


def star_histogram(restaurants: DataFrame, state: str = "MA", k: int = 10) -> DataFrame:
    return (restaurants.where(F.col("state") == state)
            .groupBy(F.col("stars").alias("star_rating")).agg(F.count("stars").alias("count"))
            .orderBy(F.desc_nulls_last("star_rating")).limit(k))


def categories_per_business(restaurants: DataFrame, categories: DataFrame,
                            state: str = "MA") -> DataFrame:
    keys = ["name", "address", "city", "state"]
    joined = (restaurants.where(F.col("state") == state).select("business_id", *keys)
              .join(categories.select("business_id"), "business_id"))
    return (joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .select("cnt", *keys).orderBy(F.desc("cnt"), *[F.asc(k) for k in keys]))


def five_star_categories(restaurants: DataFrame, categories: DataFrame, state: str = "MA",
                         stars: float = 5.0) -> DataFrame:
    chosen = restaurants.where((F.col("state") == state) & (F.col("stars") == stars))
    return (chosen.join(categories, "business_id")
            .select("name", "category", "address", "city", "state", "stars", "review_count")
            .orderBy(F.desc("review_count"), F.asc("name"), F.asc("category")))


def businesses_per_city(restaurants: DataFrame, state: str = "MA") -> DataFrame:
    return (restaurants.where(F.col("state") == state).groupBy("city")
            .agg(F.count(F.lit(1)).alias("cnt")).select("cnt", "city")
            .orderBy(F.desc("cnt"), F.asc("city")))


def businesses_per_city_ci(restaurants: DataFrame, state: str = "MA",
                           collation: str = "UNICODE_CI_AI") -> DataFrame:
    """City counts with names compared ignoring case, accents and outer blanks.

    Grouping on a collated key lets Spark hash and compare by the collation; the shown name is
    the group's smallest trimmed spelling in code-point order.
    """
    trimmed = strip_text("city")
    return (restaurants.where(F.col("state") == state)
            .groupBy(F.collate(trimmed, collation).alias("_key"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min(trimmed).alias("city"))
            .select("cnt", "city").orderBy(F.desc("cnt"), F.asc("city")))


def most_reviewed(restaurants: DataFrame, k: int = 10) -> DataFrame:
    return (restaurants.orderBy(F.desc("review_count"), F.asc("business_id")).limit(k)
            .select("review_count", "name"))


def business_density(restaurants: DataFrame) -> DataFrame:
    return restaurants.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses"),
        _mean("latitude").alias("mean_latitude"),
        _mean("longitude").alias("mean_longitude"),
    )


def many_category_businesses(raw_business: DataFrame, more_than: int = 15,
                             category: str = "Restaurants") -> DataFrame:
    """Businesses listing more than ``more_than`` distinct non-empty categories (row-local)."""
    elems = elements("categories")
    distinct = F.array_distinct(F.filter(elems, lambda x: x != ""))
    return (raw_business.where(F.col("categories").isNotNull())
            .select("business_id", "name", F.size(distinct).cast("int").alias("n_categories"),
                    F.array_contains(elems, category).alias("is_restaurant"))
            .where(F.col("n_categories") > more_than))


def businesses_with_category(raw_business: DataFrame, category: str) -> DataFrame:
    return raw_business.where(F.array_contains(elements("categories"), category))


def category_hotspots(raw_business: DataFrame, category: str = "Vegan") -> DataFrame:
    return (businesses_with_category(raw_business, category).groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("businesses"))
            .orderBy(F.desc("businesses"), F.asc("state"), F.asc("city")))


def street_of(address) -> F.Column:
    """Street part of an address: no leading house number, nothing from the first comma on."""
    c = F.col(address) if isinstance(address, str) else address
    no_number = F.regexp_replace(c, r"^\d+ *", "")
    return strip_text(F.regexp_replace(no_number, ",.*$", ""))


def category_street_hotspots(raw_business: DataFrame, category: str = "Vegan") -> DataFrame:
    return (businesses_with_category(raw_business, category)
            .groupBy("state", "city", street_of("address").alias("street"))
            .agg(F.count(F.lit(1)).alias("businesses")))


def above_city_average(restaurants: DataFrame, reviews_over: int = 20,
                       city_avg_over: float | None = None) -> DataFrame:
    """Restaurants rated above their city's mean (mean taken over all of the city's restaurants).

    The city means come from a partial aggregation joined back on (state, city) instead of a
    window, so a city holding a large share of the restaurants does not land in one task.
    """
    city = restaurants.groupBy("state", "city").agg(_mean("stars").alias("city_avg"))
    if city_avg_over is not None:
        city = city.where(F.col("city_avg") > city_avg_over)
    chosen = restaurants.where(F.col("review_count") > reviews_over)
    return (chosen.join(city, ["state", "city"])
            .where(F.col("stars") > F.col("city_avg"))
            .select("business_id", "name", "state", "city", "stars", "review_count", "city_avg"))


def reviews_by_star(restaurants: DataFrame) -> DataFrame:
    return restaurants.groupBy("stars").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("review_count").cast("bigint").alias("total_reviews"),
    )


def chain_summary(restaurants: DataFrame, k: int = 10) -> DataFrame:
    per = restaurants.groupBy("name").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("review_count").cast("bigint").alias("total_reviews"),
        _mean("stars").alias("avg_stars"),
    )
    return per.orderBy(F.desc("total_reviews"), F.asc("name")).limit(k)


# Reference SQL (DuckDB dialect) over views named after the export tables; tests compare each
# query with it. Parameters are the defaults of the functions above.

BUSINESSES_PER_STATE_SQL = _W + """
SELECT state, count(*) AS num_restaurants FROM restaurants GROUP BY state
ORDER BY num_restaurants DESC, state"""

CATEGORY_RATINGS_SQL = _W + """
SELECT category, avg(stars) AS avg_stars
FROM restaurants r JOIN categories c USING (business_id)
WHERE r.state = 'MA' GROUP BY category HAVING count(*) > 50
ORDER BY avg_stars DESC, category LIMIT 20"""

BEST_RATED_SQL = _W + """
SELECT name, address, city, state, stars, review_count FROM restaurants WHERE state = 'MA'
ORDER BY stars DESC, business_id LIMIT 20"""

WORST_RATED_SQL = _W + """
SELECT name, address, city, state, stars, review_count FROM restaurants WHERE state = 'MA'
ORDER BY stars ASC, business_id LIMIT 20"""

STAR_HISTOGRAM_SQL = _W + """
SELECT stars AS star_rating, count(stars) AS count FROM restaurants WHERE state = 'MA'
GROUP BY stars ORDER BY star_rating DESC NULLS LAST LIMIT 10"""

CATEGORIES_PER_BUSINESS_SQL = _W + """
SELECT count(*) AS cnt, name, address, city, state
FROM restaurants r JOIN categories c USING (business_id) WHERE r.state = 'MA'
GROUP BY name, address, city, state ORDER BY cnt DESC"""

FIVE_STAR_CATEGORIES_SQL = _W + """
SELECT name, category, address, city, state, stars, review_count
FROM restaurants r JOIN categories c USING (business_id)
WHERE r.state = 'MA' AND r.stars = 5.0 ORDER BY review_count DESC"""

BUSINESSES_PER_CITY_SQL = _W + """
SELECT count(*) AS cnt, city FROM restaurants WHERE state = 'MA' GROUP BY city
ORDER BY cnt DESC"""

BUSINESSES_PER_CITY_CI_SQL = _W + r"""
SELECT count(*) AS cnt, min(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city
FROM restaurants WHERE state = 'MA'
GROUP BY lower(strip_accents(regexp_replace(city, '^\s+|\s+$', '', 'g')))
ORDER BY cnt DESC"""

MOST_REVIEWED_SQL = _W + """
SELECT review_count, name FROM restaurants ORDER BY review_count DESC, business_id LIMIT 10"""

BUSINESS_DENSITY_SQL = _W + """
SELECT state, city, count(*) AS businesses, avg(latitude) AS mean_latitude,
       avg(longitude) AS mean_longitude
FROM restaurants GROUP BY state, city"""

MANY_CATEGORY_BUSINESSES_SQL = r"""
WITH e AS (
  SELECT business_id, name,
         list_transform(string_split(categories, ','),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS el
  FROM raw_business WHERE categories IS NOT NULL
)
SELECT business_id, name,
       CAST(len(list_distinct(list_filter(el, lambda x: x <> ''))) AS INTEGER) AS n_categories,
       list_contains(el, 'Restaurants') AS is_restaurant
FROM e WHERE len(list_distinct(list_filter(el, lambda x: x <> ''))) > 15"""

_WITH_VEGAN = r"""
WITH v AS (
  SELECT * FROM raw_business
  WHERE list_contains(list_transform(string_split(categories, ','),
                                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), 'Vegan')
)"""

CATEGORY_HOTSPOTS_SQL = _WITH_VEGAN + """
SELECT state, city, count(*) AS businesses FROM v GROUP BY state, city
ORDER BY businesses DESC, state, city"""

CATEGORY_STREET_HOTSPOTS_SQL = _WITH_VEGAN + r"""
SELECT state, city,
       regexp_replace(regexp_replace(regexp_replace(address, '^[0-9]+ *', ''), ',.*$', ''),
                      '^\s+|\s+$', '', 'g') AS street,
       count(*) AS businesses
FROM v GROUP BY ALL"""

ABOVE_CITY_AVERAGE_SQL = _W + """,
city AS (SELECT state, city, avg(stars) AS city_avg FROM restaurants GROUP BY state, city)
SELECT business_id, name, state, city, stars, review_count, city_avg
FROM restaurants JOIN city USING (state, city)
WHERE review_count > 20 AND stars > city_avg"""

REVIEWS_BY_STAR_SQL = _W + """
SELECT stars, count(*) AS businesses, CAST(sum(review_count) AS BIGINT) AS total_reviews
FROM restaurants GROUP BY stars"""

CHAIN_SUMMARY_SQL = _W + """
SELECT name, count(*) AS locations, CAST(sum(review_count) AS BIGINT) AS total_reviews,
       avg(stars) AS avg_stars
FROM restaurants GROUP BY name ORDER BY total_reviews DESC, name LIMIT 10"""


def chain_location_spread(restaurants: DataFrame, min_locations: int = 2) -> DataFrame:
    """Names with several locations and how far their ratings spread across sites.

    (name, locations, min_stars, max_stars, stars_stddev): a chain whose sites differ a lot
    has uneven quality; one grouped aggregate with partial aggregation before the shuffle.
    """
    return (restaurants.groupBy("name").agg(
        F.count(F.lit(1)).alias("locations"), F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.stddev_pop(F.col("stars").cast("double")).alias("stars_stddev"))
        .where(F.col("locations") >= min_locations))


CHAIN_LOCATION_SPREAD_SQL = _W + """
SELECT name, count(*) AS locations, min(stars) AS min_stars, max(stars) AS max_stars,
       stddev_pop(stars) AS stars_stddev
FROM restaurants GROUP BY name HAVING count(*) >= 2"""


def state_category_mix(restaurants: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each state's restaurants that list a category, to compare regional profiles.

    (state, category, restaurants, share): a business listing a category twice counts once;
    the denominator is the state's restaurant count (a second small aggregate, joined back).
    """
    pairs = (categories.join(restaurants.select("business_id", "state"), "business_id")
             .select("state", "category", "business_id").distinct())
    per = pairs.groupBy("state", "category").agg(F.count(F.lit(1)).alias("restaurants"))
    totals = restaurants.groupBy("state").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "state").select(
        "state", "category", "restaurants",
        (F.col("restaurants") / F.col("_total")).cast("double").alias("share"))


STATE_CATEGORY_MIX_SQL = _W + """,
p AS (SELECT DISTINCT r.state, c.category, business_id
      FROM categories c JOIN restaurants r USING (business_id)),
t AS (SELECT state, count(*) AS total FROM restaurants GROUP BY state)
SELECT state, category, count(*) AS restaurants, count(*) / any_value(t.total) AS share
FROM p JOIN t USING (state) GROUP BY state, category"""


def open_closed_ratings(raw_business: DataFrame) -> DataFrame:
    """Open versus closed businesses per state: count, mean rating and mean declared reviews.

    Shows whether poorly rated places close; one partial aggregation over all businesses
    (not only restaurants, since closing is not specific to them).
    """
    return raw_business.where(F.col("is_open").isNotNull()).groupBy(
        "state", F.col("is_open").cast("int").alias("is_open")).agg(
        F.count(F.lit(1)).alias("businesses"), _mean("stars").alias("mean_stars"),
        F.avg(F.col("review_count").cast("double")).alias("mean_review_count"))


OPEN_CLOSED_RATINGS_SQL = """
SELECT state, CAST(is_open AS INTEGER) AS is_open, count(*) AS businesses,
       avg(stars) AS mean_stars, avg(CAST(review_count AS DOUBLE)) AS mean_review_count
FROM raw_business WHERE is_open IS NOT NULL GROUP BY 1, 2"""
