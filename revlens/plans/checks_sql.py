"""Reference SQL (DuckDB dialect) for the integrity, regional and loading jobs.

Views are named after the export tables. Tests run each statement next to its Spark plan and
compare the rows; the plans never read these strings.
"""

from revlens.plans.prepare import PREPARED_SQL as _W

REVIEW_KEY_VIOLATIONS_SQL = """
SELECT review_id, count(*) AS copies FROM raw_reviews GROUP BY review_id
HAVING count(*) > 1 OR review_id IS NULL"""

REVIEW_BUSINESS_ORPHANS_SQL = """
SELECT DISTINCT review_id, business_id FROM raw_reviews
WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT business_id FROM raw_business WHERE business_id IS NOT NULL)"""

REVIEW_USER_ORPHANS_SQL = """
SELECT DISTINCT review_id, user_id FROM raw_reviews
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL)"""

CATEGORY_SURROGATE_IDS_SQL = _W + r""",
positioned AS (
  SELECT business_id, unnest(string_split(categories, ',')) AS raw,
         generate_subscripts(string_split(categories, ','), 1) AS pos
  FROM restaurant_rows
)
SELECT CAST(row_number() OVER (ORDER BY business_id, pos) AS BIGINT) AS id, business_id,
       regexp_replace(raw, '^\s+|\s+$', '', 'g') AS category
FROM positioned"""

_WIDTHS = """
SELECT 'business' AS table_name, 'business_id' AS column_name, max(length(business_id)) AS w FROM restaurants
UNION ALL SELECT 'business', 'name', max(length(name)) FROM restaurants
UNION ALL SELECT 'business', 'address', max(length(address)) FROM restaurants
UNION ALL SELECT 'business', 'city', max(length(city)) FROM restaurants
UNION ALL SELECT 'business', 'state', max(length(state)) FROM restaurants
UNION ALL SELECT 'business', 'postal_code', max(length(postal_code)) FROM restaurants
UNION ALL SELECT 'categories', 'business_id', max(length(business_id)) FROM categories
UNION ALL SELECT 'categories', 'category', max(length(category)) FROM categories
UNION ALL SELECT 'users', 'user_id', max(length(user_id)) FROM users
UNION ALL SELECT 'users', 'name', max(length(name)) FROM users"""

COLUMN_WIDTHS_SQL = _W + ", widths AS (" + _WIDTHS + """)
SELECT table_name, column_name, CAST(w AS INTEGER) AS max_width FROM widths"""

SIZED_SCHEMA_SQL = _W + ", widths AS (" + _WIDTHS + """)
SELECT table_name, column_name,
       CASE WHEN column_name = 'business_id' THEN 'char(' ELSE 'varchar(' END
       || CAST(coalesce(w, 1) AS VARCHAR) || ')' AS sql_type
FROM widths"""

DOMAIN_VIOLATIONS_SQL = _W + """,
v AS (
  SELECT 'business' AS t, business_id AS k, 'business_id' AS c, business_id AS val FROM restaurants WHERE length(business_id) > 22
  UNION ALL SELECT 'business', business_id, 'name', name FROM restaurants WHERE length(name) > 54
  UNION ALL SELECT 'business', business_id, 'address', address FROM restaurants WHERE length(address) > 80
  UNION ALL SELECT 'business', business_id, 'city', city FROM restaurants WHERE length(city) > 24
  UNION ALL SELECT 'business', business_id, 'state', state FROM restaurants WHERE length(state) > 2
  UNION ALL SELECT 'business', business_id, 'postal_code', postal_code FROM restaurants WHERE length(postal_code) > 5
  UNION ALL SELECT 'business', business_id, 'stars', CAST(stars AS VARCHAR) FROM restaurants
    WHERE stars IS NOT NULL AND (TRY_CAST(stars AS DECIMAL(2,1)) IS NULL OR CAST(TRY_CAST(stars AS DECIMAL(2,1)) AS DOUBLE) <> stars)
  UNION ALL SELECT 'business', business_id, 'latitude', CAST(latitude AS VARCHAR) FROM restaurants
    WHERE latitude IS NOT NULL AND (TRY_CAST(latitude AS DECIMAL(10,7)) IS NULL OR CAST(TRY_CAST(latitude AS DECIMAL(10,7)) AS DOUBLE) <> latitude)
  UNION ALL SELECT 'business', business_id, 'longitude', CAST(longitude AS VARCHAR) FROM restaurants
    WHERE longitude IS NOT NULL AND (TRY_CAST(longitude AS DECIMAL(10,7)) IS NULL OR CAST(TRY_CAST(longitude AS DECIMAL(10,7)) AS DOUBLE) <> longitude)
  UNION ALL SELECT 'categories', business_id, 'business_id', business_id FROM categories WHERE length(business_id) > 22
  UNION ALL SELECT 'categories', business_id, 'category', category FROM categories WHERE length(category) > 32
  UNION ALL SELECT 'users', user_id, 'user_id', user_id FROM users WHERE length(user_id) > 22
  UNION ALL SELECT 'users', user_id, 'name', name FROM users WHERE length(name) > 60
  UNION ALL SELECT 'users', user_id, 'average_stars', CAST(average_stars AS VARCHAR) FROM users
    WHERE average_stars IS NOT NULL AND (TRY_CAST(average_stars AS DECIMAL(3,2)) IS NULL OR CAST(TRY_CAST(average_stars AS DECIMAL(3,2)) AS DOUBLE) <> average_stars)
)
SELECT DISTINCT t AS table_name, k AS row_key, c AS column_name, val AS value FROM v"""

REGIONAL_SUBSET_SQL = _W + "\nSELECT * FROM restaurants WHERE state = 'MA'"
REGIONAL_REVIEWS_SQL = _W + """
SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM restaurants WHERE state = 'MA')"""
REGIONAL_USERS_SQL = _W + """
SELECT * FROM users WHERE user_id IN (
  SELECT user_id FROM reviews
  WHERE business_id IN (SELECT business_id FROM restaurants WHERE state = 'MA'))"""
REGIONAL_CATEGORIES_SQL = _W + """
SELECT * FROM categories WHERE business_id IN (SELECT business_id FROM restaurants WHERE state = 'MA')"""

ETL_TYPED_BUSINESS_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       CAST(review_count AS INTEGER) AS review_count, CAST(is_open AS INTEGER) AS is_open
FROM raw_business"""

ETL_TYPED_USERS_SQL = r"""
SELECT user_id, name, CAST(review_count AS INTEGER) AS review_count,
       CASE WHEN regexp_full_match(member_since, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
            THEN TRY_CAST(member_since AS TIMESTAMP) END AS joined_at,
       CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny,
       CAST(cool AS INTEGER) AS cool, CAST(fans AS INTEGER) AS fans,
       CAST(average_stars AS DECIMAL(3,2)) AS average_stars,
       CAST(compliment_hot AS INTEGER) AS compliment_hot, CAST(compliment_more AS INTEGER) AS compliment_more,
       CAST(compliment_profile AS INTEGER) AS compliment_profile, CAST(compliment_cute AS INTEGER) AS compliment_cute,
       CAST(compliment_list AS INTEGER) AS compliment_list, CAST(compliment_note AS INTEGER) AS compliment_note,
       CAST(compliment_plain AS INTEGER) AS compliment_plain, CAST(compliment_cool AS INTEGER) AS compliment_cool,
       CAST(compliment_funny AS INTEGER) AS compliment_funny, CAST(compliment_writer AS INTEGER) AS compliment_writer,
       CAST(compliment_photos AS INTEGER) AS compliment_photos
FROM raw_users"""

CATALOG_ETL_SQL = r"""
SELECT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars,
       CAST(useful AS INTEGER) AS useful, CAST(funny AS INTEGER) AS funny, CAST(cool AS INTEGER) AS cool,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(date AS TIMESTAMP) END AS review_ts
FROM raw_reviews"""

APPEND_REVIEWS_PARTITIONED_SQL = "WITH e AS (" + CATALOG_ETL_SQL + """)
SELECT *, CAST(year(review_ts) AS INTEGER) AS year FROM e"""

PREPARED_RESTAURANTS_SQL = _W + "\nSELECT * FROM restaurants"

LOAD_WAREHOUSE_SQL = _W + """
SELECT 'business' AS table_name, count(*) AS expected_rows, count(*) AS loaded_rows FROM restaurants
UNION ALL SELECT 'categories', count(*), count(*) FROM categories
UNION ALL SELECT 'users', count(*), count(*) FROM users
UNION ALL SELECT 'reviews', count(*),
  count(*) FILTER (WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM users)) FROM reviews"""
