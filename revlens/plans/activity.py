"""Questions about reviewers and review activity over time.

Inputs are the prepared ``reviews`` (one per review of a restaurant) and ``users`` tables.
Calendar filters are half-open timestamp ranges, so they reach the Parquet scan as pushed
filters; each fact table is scanned once per query and aggregated partially before any
shuffle, which keeps hot businesses and prolific users from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import date_part, floor_bucket, ratio, year_range
from revlens.operators.ranking import rank_slice
from revlens.plans.prepare import PREPARED_SQL as _W


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def year_over_year(users: DataFrame, reviews: DataFrame, year_a: int = 2019,
                   year_b: int = 2020) -> DataFrame:
    """Monthly sign-ups and reviews of two years side by side.

    One scan and one conditional aggregation per table (not one subquery per year); a month
    is kept only when all four counts are at least one.
    """
    lo, hi = min(year_a, year_b), max(year_a, year_b)

    def monthly(df: DataFrame, ts: str, prefix: str) -> DataFrame:
        y = date_part(ts, "year")
        return (df.where(year_range(ts, lo, hi))
                .groupBy(date_part(ts, "month").alias("month"))
                .agg(_count_if(y == year_a).alias(f"{prefix}_a"),
                     _count_if(y == year_b).alias(f"{prefix}_b")))

    joined = monthly(users, "joined_at", "reg").join(monthly(reviews, "review_ts", "rev"), "month")
    return (joined.where((F.col("reg_a") >= 1) & (F.col("rev_a") >= 1)
                         & (F.col("reg_b") >= 1) & (F.col("rev_b") >= 1))
            .select(F.col("month").cast("int"),
                    F.lit(year_a).cast("int").alias(f"year{year_a}"),
                    F.col("reg_a").alias(f"RegisterNum{year_a}"),
                    F.col("rev_a").alias(f"ReviewNum{year_a}"),
                    F.lit(year_b).cast("int").alias(f"year{year_b}"),
                    F.col("reg_b").alias(f"RegisterNum{year_b}"),
                    F.col("rev_b").alias(f"ReviewNum{year_b}"))
            .orderBy("month"))


def hourly_activity(reviews: DataFrame) -> DataFrame:
    """Reviews (with an author) and vote sums per hour of day, in one pass."""
    return (reviews.where(F.col("review_ts").isNotNull())
            .groupBy(date_part("review_ts", "hour").alias("hour"))
            .agg(F.count("user_id").alias("total_num"),
                 F.sum("useful").cast("bigint").alias("useful_num"),
                 F.sum("funny").cast("bigint").alias("funny_num"),
                 F.sum("cool").cast("bigint").alias("cool_num"))
            .orderBy("hour"))


def hourly_vote_mix(hourly: DataFrame) -> DataFrame:
    votes = F.col("useful_num") + F.col("funny_num") + F.col("cool_num")
    return (hourly.withColumn("votes", votes.cast("bigint"))
            .select("hour", "total_num", "votes",
                    ratio("useful_num", "votes").alias("useful_share"),
                    ratio("funny_num", "votes").alias("funny_share"),
                    ratio("cool_num", "votes").alias("cool_share"),
                    ratio("votes", "total_num").alias("votes_per_review"))
            .orderBy("hour"))


def monthly_reviews(reviews: DataFrame, first: int = 2006, last: int = 2020) -> DataFrame:
    return (reviews.where(year_range("review_ts", first, last))
            .groupBy(date_part("review_ts", "year").alias("year"),
                     date_part("review_ts", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count")))


def review_seasonality(reviews: DataFrame) -> DataFrame:
    """Reviews per year by calendar quarter, with the year's busiest month (earliest on ties).

    Two aggregation levels: (year, month) counts, partial before the shuffle, then a tiny
    per-year fold over at most twelve rows.
    """
    monthly = (reviews.where(F.col("review_ts").isNotNull())
               .groupBy(date_part("review_ts", "year").alias("year"),
                        date_part("review_ts", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    q = F.ceil(F.col("month") / 3)
    quarters = [F.sum(F.when(q == i, F.col("n")).otherwise(0)).cast("bigint").alias(f"q{i}")
                for i in range(1, 5)]
    peak = F.max_by(F.struct("month", "n"), F.struct(F.col("n"), -F.col("month")))
    return (monthly.groupBy("year").agg(*quarters, peak.alias("peak"))
            .select("year", "q1", "q2", "q3", "q4",
                    F.col("peak.month").alias("peak_month"), F.col("peak.n").alias("peak_count")))


def user_scores(users: DataFrame, more_than: int = 10) -> DataFrame:
    return (users.where(F.col("review_count") > more_than)
            .select("name", date_part("joined_at", "year").alias("year_joined"), "useful",
                    "review_count", ratio("useful", "review_count").alias("score"))
            .orderBy(F.desc("useful"), F.desc("score")))


def cohort_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("year_joined").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("score").alias("avg_score"),
        F.avg(F.col("useful").cast("double")).alias("avg_useful"),
    )


def user_rating_shares(users: DataFrame) -> DataFrame:
    """Share of users per whole-star band of their average rating.

    The total is a scalar subquery (one partial aggregate), not a window over all rows.
    """
    rated = users.where(F.col("average_stars").isNotNull())
    total = rated.agg(F.count(F.lit(1)))
    return (rated.groupBy(floor_bucket("average_stars").alias("band"))
            .agg(F.count(F.lit(1)).alias("users"))
            .withColumn("share", ratio("users", total.scalar())))


def band_user_reviews(users: DataFrame, reviews: DataFrame, band: int) -> DataFrame:
    """(user_id, business_id) of reviews written by users with ``band <= average < band+1``."""
    band_users = users.where((F.col("average_stars") >= band) & (F.col("average_stars") < band + 1))
    return (reviews.select("user_id", "business_id")
            .join(band_users.select("user_id"), "user_id", "left_semi"))


def cities_by_reviewer_band(users: DataFrame, reviews: DataFrame, restaurants: DataFrame,
                            band: int = 3, k: int = 20) -> DataFrame:
    """Cities by distinct restaurants reviewed by one band of users.

    The distinct business ids are taken before the restaurant join (partial aggregation
    collapses a hot business map-side), so the join and the city count see one row per
    business. Repeated review rows cannot change a distinct count.
    """
    businesses = band_user_reviews(users, reviews, band).select("business_id").distinct()
    return (businesses.join(restaurants.select("business_id", "city"), "business_id")
            .groupBy("city").agg(F.count(F.lit(1)).alias("business_cnt"))
            .orderBy(F.desc("business_cnt"), F.asc("city")).limit(k)
            .select("business_cnt", "city"))


def approx_cities_by_reviewer_band(users: DataFrame, reviews: DataFrame,
                                   restaurants: DataFrame, band: int = 3,
                                   rsd: float = 0.01) -> DataFrame:
    """Every city with a HyperLogLog++ estimate of its distinct reviewed restaurants.

    Reviews are reduced to one row per business before the join; then each task keeps a
    fixed-size sketch per city and the sketches merge.
    At ``rsd=0.01`` the estimate is within 5% of the exact count with overwhelming probability,
    and exact for small counts.
    """
    reviewed = band_user_reviews(users, reviews, band).select("business_id").distinct()
    pairs = reviewed.join(restaurants.select("business_id", "city"), "business_id")
    return pairs.groupBy("city").agg(
        F.approx_count_distinct("business_id", rsd).cast("double").alias("est_business_cnt"))


def top_user_rating_mix(users: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Share of each star level among the restaurant reviews of the k most useful users.

    The top users are a ``limit(k)`` (a bounded broadcast side); the review counts are a
    grouped count, and the per-user totals come from a second tiny aggregate, not a window.
    """
    top = (users.orderBy(F.desc("useful"), F.asc("user_id")).limit(k)
           .select("user_id", "name", "useful"))
    rated = (reviews.where(F.col("stars").isNotNull())
             .join(F.broadcast(top.select("user_id")), "user_id", "left_semi"))
    counts = rated.groupBy("user_id", "stars").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("user_id").agg(F.sum("reviews").alias("_total"))
    return (counts.join(totals, "user_id").join(top, "user_id")
            .select("user_id", "name", "useful", "stars", "reviews",
                    ratio("reviews", "_total").alias("share")))


def mid_ranked_businesses(reviews: DataFrame, start: int = 3, stop: int = 5) -> DataFrame:
    """Businesses ranked by review count (ties by id), zero-based ranks ``start <= r < stop``."""
    return rank_slice(reviews, "business_id", start, stop, count_col="reviews")


def date_dimension(reviews: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """One row per calendar day with a review: yyyymmdd id, parts and a holiday flag."""
    days = (reviews.where(F.col("review_ts").isNotNull())
            .select(F.to_date("review_ts").alias("day_date")).distinct())
    if holidays is not None:
        marked = days.join(holidays.select(F.col("holiday_date").alias("day_date"))
                           .distinct().withColumn("_h", F.lit(True)), "day_date", "left")
        flag = F.coalesce(F.col("_h"), F.lit(False))
    else:
        marked, flag = days, F.lit(False)
    y, m, d = F.year("day_date"), F.month("day_date"), F.dayofmonth("day_date")
    return marked.select((y * 10000 + m * 100 + d).cast("int").alias("date_id"),
                         y.alias("year"), m.alias("month"), d.alias("day"),
                         flag.alias("is_holiday"))


def fill_missing_review_stars(reviews: DataFrame) -> DataFrame:
    """Null ratings replaced by the mean rating (a scalar subquery), with a flag."""
    mean = reviews.agg(F.avg("stars"))
    return reviews.select("review_id",
                          F.coalesce(F.col("stars"), mean.scalar()).alias("stars"),
                          F.col("stars").isNull().alias("filled"))


# Reference SQL (DuckDB dialect) over views named after the export tables; tests compare each
# query with it. Parameters are the defaults of the functions above.
YEAR_OVER_YEAR_SQL = _W + """,
reg AS (SELECT month(joined_at) AS month,
               count(*) FILTER (WHERE year(joined_at) = 2019) AS a,
               count(*) FILTER (WHERE year(joined_at) = 2020) AS b
        FROM users GROUP BY 1),
rev AS (SELECT month(review_ts) AS month,
               count(*) FILTER (WHERE year(review_ts) = 2019) AS a,
               count(*) FILTER (WHERE year(review_ts) = 2020) AS b
        FROM reviews GROUP BY 1)
SELECT CAST(month AS INTEGER) AS month, 2019 AS year2019, reg.a AS RegisterNum2019,
       rev.a AS ReviewNum2019, 2020 AS year2020, reg.b AS RegisterNum2020, rev.b AS ReviewNum2020
FROM reg JOIN rev USING (month)
WHERE reg.a > 0 AND reg.b > 0 AND rev.a > 0 AND rev.b > 0 ORDER BY month"""

HOURLY_ACTIVITY_SQL = _W + """
SELECT CAST(hour(review_ts) AS INTEGER) AS hour, count(user_id) AS total_num,
       CAST(sum(useful) AS BIGINT) AS useful_num, CAST(sum(funny) AS BIGINT) AS funny_num,
       CAST(sum(cool) AS BIGINT) AS cool_num
FROM reviews WHERE review_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

HOURLY_VOTE_MIX_SQL = _W + """,
h AS (SELECT CAST(hour(review_ts) AS INTEGER) AS hour, count(user_id) AS total_num,
             sum(useful) AS u, sum(funny) AS f, sum(cool) AS c
      FROM reviews WHERE review_ts IS NOT NULL GROUP BY 1)
SELECT hour, total_num, CAST(u + f + c AS BIGINT) AS votes,
       CASE WHEN u + f + c <> 0 THEN u / (u + f + c) END AS useful_share,
       CASE WHEN u + f + c <> 0 THEN f / (u + f + c) END AS funny_share,
       CASE WHEN u + f + c <> 0 THEN c / (u + f + c) END AS cool_share,
       CASE WHEN total_num <> 0 THEN (u + f + c) / total_num END AS votes_per_review
FROM h ORDER BY hour"""

MONTHLY_REVIEWS_SQL = _W + """
SELECT CAST(year(review_ts) AS INTEGER) AS year, CAST(month(review_ts) AS INTEGER) AS month,
       count(*) AS review_count
FROM reviews WHERE year(review_ts) BETWEEN 2006 AND 2020 GROUP BY 1, 2"""

REVIEW_SEASONALITY_SQL = _W + """,
m AS (SELECT CAST(year(review_ts) AS INTEGER) AS year, CAST(month(review_ts) AS INTEGER) AS month,
             count(*) AS n
      FROM reviews WHERE review_ts IS NOT NULL GROUP BY 1, 2)
SELECT year,
       CAST(coalesce(sum(n) FILTER (WHERE month BETWEEN 1 AND 3), 0) AS BIGINT) AS q1,
       CAST(coalesce(sum(n) FILTER (WHERE month BETWEEN 4 AND 6), 0) AS BIGINT) AS q2,
       CAST(coalesce(sum(n) FILTER (WHERE month BETWEEN 7 AND 9), 0) AS BIGINT) AS q3,
       CAST(coalesce(sum(n) FILTER (WHERE month BETWEEN 10 AND 12), 0) AS BIGINT) AS q4,
       CAST(arg_max(month, n * 100 - month) AS INTEGER) AS peak_month,
       max(n) AS peak_count
FROM m GROUP BY year"""

USER_SCORES_SQL = _W + """
SELECT name, CAST(year(joined_at) AS INTEGER) AS year_joined, useful, review_count,
       useful / review_count AS score
FROM users WHERE review_count > 10 ORDER BY useful DESC, score DESC"""

COHORT_SCORES_SQL = _W + """
SELECT CAST(year(joined_at) AS INTEGER) AS year_joined, count(*) AS users,
       avg(useful / review_count) AS avg_score, avg(useful) AS avg_useful
FROM users WHERE review_count > 10 GROUP BY 1"""

USER_RATING_SHARES_SQL = _W + """
SELECT CAST(floor(average_stars) AS INTEGER) AS band, count(*) AS users,
       count(*) / (SELECT count(*) FROM users WHERE average_stars IS NOT NULL) AS share
FROM users WHERE average_stars IS NOT NULL GROUP BY 1"""

CITIES_BY_REVIEWER_BAND_SQL = _W + """
SELECT count(DISTINCT r.business_id) AS business_cnt, b.city
FROM reviews r JOIN users u USING (user_id) JOIN restaurants b USING (business_id)
WHERE u.average_stars >= 3 AND u.average_stars < 4
GROUP BY b.city ORDER BY business_cnt DESC, city LIMIT 20"""

TOP_USER_RATING_MIX_SQL = _W + """,
top AS (SELECT user_id, name, useful FROM users ORDER BY useful DESC, user_id LIMIT 10),
c AS (SELECT user_id, stars, count(*) AS reviews FROM reviews
      WHERE stars IS NOT NULL AND user_id IN (SELECT user_id FROM top) GROUP BY 1, 2)
SELECT user_id, name, useful, stars, reviews,
       reviews / sum(reviews) OVER (PARTITION BY user_id) AS share
FROM c JOIN top USING (user_id)"""

MID_RANKED_BUSINESSES_SQL = _W + """,
c AS (SELECT business_id, count(*) AS reviews FROM reviews GROUP BY 1),
r AS (SELECT business_id, reviews,
             CAST(row_number() OVER (ORDER BY reviews DESC, business_id) - 1 AS INTEGER) AS rank
      FROM c)
SELECT business_id, reviews, rank FROM r WHERE rank >= 3 AND rank < 5"""

DATE_DIMENSION_SQL = _W + """,
d AS (SELECT DISTINCT CAST(review_ts AS DATE) AS day FROM reviews WHERE review_ts IS NOT NULL)
SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_id,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS day,
       day IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM d"""

FILL_MISSING_REVIEW_STARS_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_reviews)
SELECT review_id, coalesce(stars, (SELECT avg(stars) FROM r)) AS stars, stars IS NULL AS filled
FROM r"""


def review_length_profile(raw_reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per star level of restaurant reviews: reviews with text, mean characters and words.

    Shows whether long reviews rate differently. Works on the deduplicated reviews with
    their text; word counts are runs of non-blank characters, counted JVM-side.
    """
    kept = raw_reviews.join(restaurants.select("business_id"), "business_id", "left_semi")
    uniq = kept.dropDuplicates(["review_id"]).where(
        (F.col("text") != "") & F.col("stars").isNotNull())
    words = F.size(F.regexp_extract_all("text", F.lit(r"\S+"), 0))
    return uniq.groupBy(F.col("stars").cast("int").alias("stars")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.char_length("text").cast("double")).alias("mean_chars"),
        F.avg(words.cast("double")).alias("mean_words"))


REVIEW_LENGTH_PROFILE_SQL = _W + r""",
t AS (SELECT DISTINCT review_id, stars, text FROM raw_reviews
      WHERE business_id IN (SELECT business_id FROM restaurants))
SELECT CAST(stars AS INTEGER) AS stars, count(*) AS reviews, avg(length(text)) AS mean_chars,
       avg(len(regexp_extract_all(text, '\S+'))) AS mean_words
FROM t WHERE text <> '' AND stars IS NOT NULL GROUP BY 1"""


def city_rating_shift(reviews: DataFrame, restaurants: DataFrame, year_a: int = 2019,
                      year_b: int = 2020) -> DataFrame:
    """Change of each city's mean review rating between two years, to spot improving and
    declining areas.

    (state, city, reviews_a, mean_a, reviews_b, mean_b, shift): cities with rated restaurant
    reviews in both years. One scan of the reviews in the two-year range (pushed to the scan on
    typed tables), a join to the restaurants' cities, and a conditional aggregation per city.
    """
    y = date_part("review_ts", "year")
    rated = (reviews.where(year_range("review_ts", min(year_a, year_b), max(year_a, year_b))
                           & F.col("stars").isNotNull())
             .select("business_id", y.alias("_y"), F.col("stars").cast("double").alias("_s")))
    per_city = (rated.join(restaurants.select("business_id", "state", "city"), "business_id")
                .groupBy("state", "city")
                .agg(_count_if(F.col("_y") == year_a).alias("reviews_a"),
                     F.avg(F.when(F.col("_y") == year_a, F.col("_s"))).alias("mean_a"),
                     _count_if(F.col("_y") == year_b).alias("reviews_b"),
                     F.avg(F.when(F.col("_y") == year_b, F.col("_s"))).alias("mean_b")))
    return (per_city.where((F.col("reviews_a") > 0) & (F.col("reviews_b") > 0))
            .withColumn("shift", F.col("mean_b") - F.col("mean_a")))


CITY_RATING_SHIFT_SQL = _W + """,
r AS (SELECT b.state, b.city, year(v.review_ts) AS y, CAST(v.stars AS DOUBLE) AS s
      FROM reviews v JOIN restaurants b USING (business_id)
      WHERE year(v.review_ts) IN (2019, 2020) AND v.stars IS NOT NULL)
SELECT state, city,
       count(*) FILTER (WHERE y = 2019) AS reviews_a, avg(s) FILTER (WHERE y = 2019) AS mean_a,
       count(*) FILTER (WHERE y = 2020) AS reviews_b, avg(s) FILTER (WHERE y = 2020) AS mean_b,
       avg(s) FILTER (WHERE y = 2020) - avg(s) FILTER (WHERE y = 2019) AS shift
FROM r GROUP BY state, city
HAVING count(*) FILTER (WHERE y = 2019) > 0 AND count(*) FILTER (WHERE y = 2020) > 0"""


def reviewer_loyalty(reviews: DataFrame, min_reviews: int = 1) -> DataFrame:
    """Share of each restaurant's reviews written by users who reviewed it more than once.

    (business_id, reviews, repeat_reviews, repeat_share) tells regulars from one-time visitors.
    Two aggregations, both partial before their shuffle: (business, user) pair counts, then
    per business; a business or user holding many reviews collapses map-side. Reviews without
    an author count in the total but never as repeats.
    """
    pairs = reviews.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    repeat = F.col("user_id").isNotNull() & (F.col("_n") >= 2)
    per = pairs.groupBy("business_id").agg(
        F.sum("_n").cast("bigint").alias("reviews"),
        F.sum(F.when(repeat, F.col("_n")).otherwise(0)).cast("bigint").alias("repeat_reviews"))
    return (per.where(F.col("reviews") >= min_reviews)
            .withColumn("repeat_share", ratio("repeat_reviews", "reviews")))


REVIEWER_LOYALTY_SQL = _W + """,
p AS (SELECT business_id, user_id, count(*) AS n FROM reviews GROUP BY 1, 2)
SELECT business_id, CAST(sum(n) AS BIGINT) AS reviews,
       CAST(sum(CASE WHEN user_id IS NOT NULL AND n >= 2 THEN n ELSE 0 END) AS BIGINT) AS repeat_reviews,
       sum(CASE WHEN user_id IS NOT NULL AND n >= 2 THEN n ELSE 0 END) / sum(n) AS repeat_share
FROM p GROUP BY business_id"""


def weekday_profile(reviews: DataFrame) -> DataFrame:
    """Restaurant reviews and mean rating per ISO day of week (1 = Monday) and hour.

    Shows when diners write and how satisfied they are then; one partial aggregation over at
    most 168 groups.
    """
    ts = F.col("review_ts")
    iso_day = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return (reviews.where(ts.isNotNull())
            .groupBy(iso_day.alias("day_of_week"), date_part("review_ts", "hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("stars").cast("double")).alias("mean_stars")))


WEEKDAY_PROFILE_SQL = _W + """
SELECT CAST(isodow(review_ts) AS INTEGER) AS day_of_week, CAST(hour(review_ts) AS INTEGER) AS hour,
       count(*) AS reviews, avg(CAST(stars AS DOUBLE)) AS mean_stars
FROM reviews WHERE review_ts IS NOT NULL GROUP BY 1, 2"""


def first_review_lag(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from sign-up to a user's first restaurant review, summarised per sign-up year.

    (year_joined, users, mean_lag_days, median_lag_days): how quickly new members become
    contributors. First reviews come from one partial aggregation per user; the exact median
    is computed per sign-up year (a handful of groups). A negative lag means the export dates
    a review before its author's sign-up.
    """
    first = (reviews.where(F.col("review_ts").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("review_ts").alias("_first")))
    joined = users.where(F.col("joined_at").isNotNull()).select("user_id", "joined_at")
    lag = F.datediff(F.to_date("_first"), F.to_date("joined_at"))
    per_user = first.join(joined, "user_id").select(
        date_part("joined_at", "year").alias("year_joined"), lag.alias("lag"))
    return per_user.groupBy("year_joined").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("lag").cast("double")).alias("mean_lag_days"),
        F.median(F.col("lag").cast("double")).alias("median_lag_days"))


FIRST_REVIEW_LAG_SQL = _W + """,
f AS (SELECT user_id, min(review_ts) AS first_ts FROM reviews
      WHERE review_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(year(u.joined_at) AS INTEGER) AS year_joined,
             date_diff('day', CAST(u.joined_at AS DATE), CAST(f.first_ts AS DATE)) AS lag
      FROM f JOIN users u USING (user_id) WHERE u.joined_at IS NOT NULL)
SELECT year_joined, count(*) AS users, avg(CAST(lag AS DOUBLE)) AS mean_lag_days,
       median(CAST(lag AS DOUBLE)) AS median_lag_days
FROM l GROUP BY year_joined"""
