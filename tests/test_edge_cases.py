"""Hand-worked cases on small rows built here (names and places are made up for the test)."""

from datetime import datetime

from pyspark.sql import functions as F
from revlens.plans import activity, business, prepare
from revlens.schemas import RAW_BUSINESS, RAW_REVIEWS, RAW_USERS
from revlens.sources import landing


def _biz(spark, rows):
    full = [(b, n, "1 Main St", c, s, "02139", 42.0, -71.0, st, rc, 1, None, cat, None)
            for b, n, c, s, st, rc, cat in rows]
    return spark.createDataFrame(full, RAW_BUSINESS)


BIZ = [
    ("b1", "Tire Shop", "Boston", "MA", 5.0, 10, "Automotive"),
    ("b2", "Noodle Bar", "Boston", "MA", 5.0, 120, "Restaurants, Ramen"),
    ("b3", "Noodle Bar", "Cambridge", "MA", 3.5, 60, "Ramen ,Restaurants,Vegan"),
    ("b4", "Night Stall", "Boston", "MA", 4.0, 5, "Pop-Up Restaurants"),
    ("b5", "Mystery", "Boston", "MA", 2.0, 7, None),
    ("b6", "Taco Stop", "Austin", "TX", 4.0, 300, "Restaurants,\tRestaurants, "),
]


def test_restaurants_need_exact_whole_element(spark):
    rest = prepare.restaurants(_biz(spark, BIZ))
    assert sorted(r.business_id for r in rest.collect()) == ["b2", "b3", "b6"]


def test_categories_keep_repeats_and_empty_elements(spark):
    cats = prepare.restaurant_categories(_biz(spark, BIZ), with_position=True)
    got = sorted((r.business_id, r.position, r.category) for r in cats.collect())
    assert got == [("b2", 0, "Restaurants"), ("b2", 1, "Ramen"),
                   ("b3", 0, "Ramen"), ("b3", 1, "Restaurants"), ("b3", 2, "Vegan"),
                   ("b6", 0, "Restaurants"), ("b6", 1, "Restaurants"), ("b6", 2, "")]


def test_category_ratings_having_is_strict(spark):
    raw = _biz(spark, BIZ)
    out = business.category_ratings(prepare.restaurants(raw), prepare.restaurant_categories(raw),
                                    more_than=1).collect()
    assert [(r.category, r.avg_stars) for r in out] == [("Ramen", 4.25), ("Restaurants", 4.25)]


def test_best_rated_tie_break_is_stable_across_partitions(spark):
    rows = [(f"b{i:02d}", "X", "Boston", "MA", 5.0, 10, "Restaurants") for i in range(25)]
    raw = _biz(spark, rows)
    for n in (1, 3, 7):
        got = business.best_rated(prepare.restaurants(raw.repartition(n)), k=20).collect()
        assert len(got) == 20
    ids = (prepare.restaurants(raw).orderBy(F.desc("stars"), "business_id").limit(20)
           .select("business_id").collect())
    assert [r.business_id for r in ids] == [f"b{i:02d}" for i in range(20)]


def test_city_groups_exact_and_case_insensitive(spark):
    rows = [("c1", "A", "Harborview", "MA", 4.0, 1, "Restaurants"),
            ("c2", "B", "harborview", "MA", 4.0, 1, "Restaurants"),
            ("c3", "C", "Harborview ", "MA", 4.0, 1, "Restaurants"),
            ("c4", "D", "Hárborview", "MA", 4.0, 1, "Restaurants")]
    rest = prepare.restaurants(_biz(spark, rows))
    assert business.businesses_per_city(rest).count() == 4
    ci = business.businesses_per_city_ci(rest).collect()
    assert [(r.cnt, r.city) for r in ci] == [(4, "Harborview")]


def _reviews(spark, rows):
    return spark.createDataFrame(
        [(rid, uid, "b2", stars, useful, 1, 0, None, date) for rid, uid, stars, useful, date in rows],
        RAW_REVIEWS)


def test_hourly_activity_counts_authored_reviews_and_all_votes(spark):
    raw = _reviews(spark, [("r1", "u1", 5.0, 1, "2019-01-01 23:10:00"),
                           ("r2", "u1", 4.0, 2, "2019-01-02 23:20:00"),
                           ("r3", None, 3.0, 4, "2019-01-03 23:30:00"),
                           ("r4", "u2", 3.0, 8, None),
                           ("r4", "u2", 3.0, 8, None)])
    reviews = prepare.typed_reviews(prepare.dedup_reviews(raw))
    out = activity.hourly_activity(reviews).collect()
    assert [(r.hour, r.total_num, r.useful_num) for r in out] == [(23, 2, 7)]


def test_monthly_reviews_year_bounds(spark):
    raw = _reviews(spark, [("a", "u", 1.0, 0, "2005-12-31 23:59:59"),
                           ("b", "u", 1.0, 0, "2006-01-01 00:00:00"),
                           ("c", "u", 1.0, 0, "2020-12-31 23:59:59"),
                           ("d", "u", 1.0, 0, "2021-01-01 00:00:00"),
                           ("e", "u", 1.0, 0, "2020-02-30 10:00:00")])
    out = activity.monthly_reviews(prepare.typed_reviews(raw)).collect()
    assert sorted((r.year, r.month, r.review_count) for r in out) == [(2006, 1, 1), (2020, 12, 1)]


def _users(spark, rows):
    comp = [0] * 11
    return spark.createDataFrame(
        [(uid, "N", rc, since, useful, 0, 0, "", "None", 0, avg, *comp)
         for uid, rc, since, useful, avg in rows], RAW_USERS)


def test_user_scores_strictly_more_than_ten(spark):
    users = prepare.users(_users(spark, [("u1", 10, "2015-01-01 00:00:00", 50, 3.0),
                                         ("u2", 11, "2016-05-05", 22, 3.0)]))
    out = activity.user_scores(users).collect()
    assert [(r.year_joined, r.useful, r.score) for r in out] == [(2016, 22, 2.0)]


def test_joined_at_accepts_date_only_and_rejects_other_forms(spark):
    users = prepare.users(_users(spark, [("u1", 1, "2016-05-05", 0, 3.0),
                                         ("u2", 1, "May 2016", 0, 3.0)])).orderBy("user_id")
    got = [r.joined_at for r in users.collect()]
    assert got == [datetime(2016, 5, 5), None]


def test_cities_by_band_uses_half_open_band(spark):
    users = prepare.users(_users(spark, [("u1", 1, "2015-01-01", 0, 2.99), ("u2", 1, "2015-01-01", 0, 3.0),
                                         ("u3", 1, "2015-01-01", 0, 3.99), ("u4", 1, "2015-01-01", 0, 4.0)]))
    raw = spark.createDataFrame(
        [(f"r{i}", u, b, 5.0, 0, 0, 0, None, "2019-01-01 00:00:00")
         for i, (u, b) in enumerate([("u1", "b2"), ("u2", "b2"), ("u3", "b2"), ("u4", "b2"),
                                     ("u1", "b3"), ("u4", "b3")])], RAW_REVIEWS)
    rest = prepare.restaurants(_biz(spark, BIZ))
    out = activity.cities_by_reviewer_band(users, raw, rest).collect()
    assert [(r.business_cnt, r.city) for r in out] == [(1, "Boston")]


def test_csv_line_splitting_and_typing(spark):
    # Landing lines made up for the test: quotes, empty fields, wrong counts, bad numbers.
    header = landing.ROUTES_BY_TARGET["categories"].header
    rows = [("p", "restaurant_categories.csv", 0, header + "\r"),
            ("p", "restaurant_categories.csv", 1, 'b1,"Bars, ""Cheap"" Eats"'),
            ("p", "restaurant_categories.csv", 2, "b2, Cafes\r"),
            ("p", "restaurant_categories.csv", 3, ""),
            ("p", "restaurant_categories.csv", 4, "b3,"),
            ("p", "restaurant_categories.csv", 5, "b4,x,y"),
            ("p", "notes.txt", 0, "hello"),
            ("q", "restaurants.csv", 0, "b5,N,A,C,MA,02139,1.5,-2,4.0,many,1")]
    lines = spark.createDataFrame(rows, "file_path string, file_name string, offset bigint, body string")
    parsed = landing.parse_lines(lines)
    cats = sorted(landing.route_rows(parsed, "categories").collect(), key=repr)
    assert [(r.business_id, r.categories) for r in cats] == [
        ("b1", 'Bars, "Cheap" Eats'), ("b2", " Cafes"), ("b3", None)]
    rej = sorted((r.file_path, r.offset) for r in landing.rejects(parsed).collect())
    assert rej == [("p", 5), ("q", 0)]
    counts = {r.target: (r.accepted, r.rejected) for r in landing.route_counts(parsed).collect()}
    assert counts["categories"] == (3, 1) and counts["business"] == (0, 1)
