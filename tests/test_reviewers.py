"""Questions about reviewers: star schema, reach, influence and what texts say."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.plans import activity, jobs, network, prepare, reach, star_schema, text_sentiment
from revlens.session import stage
from revlens.sources.exports import Exports
from tests.conftest import rows_of


def test_star_schema_keeps_keys_and_joins_without_moving_reviews(spark, small):
    ex = Exports(spark, small)
    restaurants, users = prepare.restaurants(ex.business), prepare.users(ex.users)
    reviews = prepare.restaurant_reviews(ex.reviews, restaurants)
    days = activity.date_dimension(reviews, ex.holidays)
    database = f"star_{random.getrandbits(40):x}"
    some = restaurants.where("stars >= 3")
    star_schema.build_star_schema(some, users.limit(10), days, prepare.restaurant_reviews(
        ex.reviews, some), database, buckets=4)

    def keys_of(name):
        return {r[f"{name}_id"]: r[f"{name}_key"]
                for r in spark.table(f"{database}.{name}_keys").collect()}

    first = {name: keys_of(name) for name in ("business", "user")}
    facts = star_schema.build_star_schema(restaurants, users, days, reviews, database, buckets=4)
    for name, keys in first.items():
        later = keys_of(name)
        assert keys.items() <= later.items() and len(set(later.values())) == len(later)
        assert min(later.values()) == 1

    joined = facts.join(spark.table(f"{database}.restaurants").hint("merge"), "business_key")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    whole = (joined.join(spark.table(f"{database}.users").select("user_key", "user_id"), "user_key")
             .join(spark.table(f"{database}.days"), F.col("date_key") == F.col("date_id")))
    known = users.select(F.col("user_id").alias("known"))
    expected = reviews.join(known, F.col("user_id") == F.col("known"), "left")
    assert rows_of(whole.select("review_id", "business_id", "user_id")) == rows_of(
        expected.select("review_id", "business_id", "known"))


def test_reach_stays_near_exact_counts_with_late_and_repeated_reviews(spark, small):
    ex = Exports(spark, small)
    restaurants = prepare.restaurants(ex.business)
    reviews = prepare.restaurant_reviews(ex.reviews, restaurants).cache()
    table = f"reach_{random.getrandbits(40):x}.reviewers"
    for part in ("stars > 3", "stars <= 3 or stars is null", "stars = 5"):
        summaries = reach.add_reviews(reviews.where(part), restaurants, table)
    got = {(r["state"], r["month"]): r["reviewers"] for r in
           reach.active_reviewers(summaries, 12).collect()}
    seen = {}
    rows = reviews.where("review_ts is not null").join(restaurants, "business_id").select(
        "state", "user_id", F.trunc("review_ts", "month").alias("month")).collect()
    last = max(r["month"] for r in rows)
    for r in rows:
        for k in range(12):
            at = r["month"].year * 12 + r["month"].month - 1 + k
            month = r["month"].replace(year=at // 12, month=at % 12 + 1)
            if month <= last:
                seen.setdefault((r["state"], month), set()).add(r["user_id"])
    assert got.keys() == seen.keys()
    assert all(abs(got[key] - len(people)) <= 0.05 * len(people) for key, people in seen.items())
    reviews.unpersist()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_influence_solves_its_equations(spark, request, which):
    folder = request.getfixturevalue(which)
    users = {r["user_id"]: r["friends"] for r in Exports(spark, folder).users.collect()}
    ids = {user: i for i, user in enumerate(users)}
    links = np.zeros((len(ids), len(ids)))
    for user, friends in users.items():
        for friend in {f.strip() for f in (friends or "").split(",")} - {user}:
            if friend in ids:
                links[ids[friend], ids[user]] = 1
    out = links.sum(axis=0)
    flow = np.where(out > 0, links / np.maximum(out, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * flow, np.full(len(ids), 0.15))
    found = jobs.reviewer_influence_job(spark, folder).collect()
    assert len(found) == len(ids)
    for row in found:
        i = ids[row["user_id"]]
        assert row["named_by"] == links[i].sum()
        assert abs(row["influence"] / exact[i] - 1) < 0.001


def test_influence_without_users_or_links(spark):
    schema = "user_id string, friends string"
    assert network.reviewer_influence(spark.createDataFrame([], schema)).count() == 0
    alone = spark.createDataFrame([("a", "None"), ("b", None), ("c", "c, x,,")], schema)
    assert {r["influence"] for r in network.reviewer_influence(alone).collect()} == {1.0}


def test_influence_steps_move_numbers_instead_of_ids(spark, small, monkeypatch):
    saved = []
    monkeypatch.setattr(network, "stage", lambda df: saved.append(df.schema) or stage(df))
    network.reviewer_influence(Exports(spark, small).users)
    assert len(saved) > 5
    assert sum("string" in schema.simpleString() for schema in saved) == 1


def test_texts_tell_positive_reviews_from_negative_ones(spark, small):
    rows = jobs.learn_review_sentiment_job(spark, small, start="2019-06-01").collect()
    right = {True: [], False: []}
    for row in rows:
        assert row["positive"] in (True, False)
        if row["stars"] not in (None, 3.0):
            right[row["stars"] > 3].append(row["positive"] == (row["stars"] > 3))
            assert row["contradicts"] != right[row["stars"] > 3][-1]
        else:
            assert row["contradicts"] is False
    assert sum(sum(r) / len(r) for r in right.values()) / 2 > 0.8


def test_learning_turns_each_text_into_features_once(spark, small):
    turned = spark.sparkContext.accumulator(0)

    def phrases(text):
        turned.add(1)
        return text.lower().split()

    reviews = Exports(spark, small).reviews.where("text <> '' and stars <> 3")
    text_sentiment.learn_sentiment(reviews.select("stars", F.udf(phrases, "array<string>")("text").alias("phrases")))
    assert turned.value == reviews.count()


def test_phrases_stay_within_sentences(spark):
    row = spark.createDataFrame([("Not good. Very bad!",)], "t string").select(
        text_sentiment._phrases(F.col("t"), 2).alias("p")).first()
    assert row["p"] == ["not", "good", "not good", "very", "bad", "very bad"]
