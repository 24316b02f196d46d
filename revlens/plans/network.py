"""Standing of users in the friend network, by iterative link analysis.

A user's influence is a small base plus shares of the influence of everyone who names them as a
friend. Users who name nobody share theirs with all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import split_text, strip_text
from revlens.session import stage


def friend_links(users: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: each user and the other existing users their list names, once."""
    named = users.select("user_id", F.explode(split_text("friends")).alias("friend_id"))
    named = named.select("user_id", strip_text("friend_id").alias("friend_id")).distinct()
    known = users.select(F.col("user_id").alias("friend_id"))
    return named.where("user_id != friend_id").join(known, "friend_id", "left_semi").select(
        "user_id", "friend_id")


def reviewer_influence(users: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(user_id, named_by, influence)`` of every user.

    ``influence`` averages 1. Iterates until no value moves by more than ``tolerance`` of itself
    in a step, which leaves it within about ``tolerance * damping / (1 - damping)`` of its limit.
    Users are numbered, and each keeps the numbers of all friends in one row, so a step moves little.
    Shares are summed per user before the shuffle, so a user whom very many name is no hot spot;
    ranks are saved after every step, which bounds the plan and what a lost executor costs.
    """
    numbered = stage(users.select("user_id").distinct().select(
        "user_id", F.monotonically_increasing_id().alias("id")))
    friends = numbered.select(F.col("user_id").alias("friend_id"), F.col("id").alias("friend"))
    links = stage(friend_links(users).join(numbered, "user_id").join(friends, "friend_id")
                  .groupBy("id").agg(F.collect_list("friend").alias("friends")))
    ranks = stage(numbered.join(links.select("id", F.lit(False).alias("alone")), "id", "left").select(
        "id", F.coalesce("alone", F.lit(True)).alias("alone"), F.lit(1.0).alias("influence")))
    alone = F.coalesce(F.sum(F.when(F.col("alone"), F.col("influence"))), F.lit(0.0))
    n, unshared = ranks.agg(F.count("*"), alone).first()
    moved = float("inf") if n else 0.0
    while moved > tolerance:
        ranks = stage(_step(ranks, links, unshared / n, damping))
        moved, unshared = ranks.agg(
            F.max(F.abs(F.col("influence") / F.col("previous") - 1)), alone).first()
    named = links.select(F.explode("friends").alias("id")).groupBy("id").agg(F.count("*").alias("named_by"))
    return numbered.join(ranks, "id").join(named, "id", "left").select(
        "user_id", F.coalesce("named_by", F.lit(0)).cast("long").alias("named_by"), "influence")


def _step(ranks: DataFrame, links: DataFrame, spread: float, damping: float) -> DataFrame:
    shares = (links.join(ranks.select("id", "influence"), "id")
              .select(F.explode("friends").alias("id"), (F.col("influence") / F.size("friends")).alias("share"))
              .groupBy("id").agg(F.sum("share").alias("received")))
    return ranks.join(shares, "id", "left").select(
        "id", "alone", F.col("influence").alias("previous"),
        (1 - damping + damping * (F.coalesce("received", F.lit(0.0)) + spread)).alias("influence"))
