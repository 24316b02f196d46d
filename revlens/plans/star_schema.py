"""Star schema of restaurant reviews with generated keys, stored for repeated joins.

Facts and restaurants are bucketed alike by the restaurant's key, so joining them reads matching
buckets side by side and moves no reviews. Keys are kept in tables of their own and never change;
a later load only adds new ones. Each load writes new tables and then points the views at them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import integrity
from revlens.sources.versions import current, publish_rows


def _keys(rows: DataFrame, id_column: str, key: str, table: str) -> DataFrame:
    """``(<id_column>, <key>)`` of all ids seen so far; new ones continue from the last key."""
    ids = rows.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    known = current(rows.sparkSession, table)
    if known is None:
        return publish_rows(integrity.add_surrogate_key(ids, [id_column], key), table)
    new = ids.join(known, id_column, "left_anti")
    last = known.agg(F.max(key)).first()[0] or 0
    return publish_rows(known.unionByName(
        integrity.add_surrogate_key(new, [id_column], key, start=last + 1)), table)


def _with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """The dimension and a row with key 0 that facts without a match point at."""
    unknown = dimension.sparkSession.range(1).select(*(
        F.lit(0 if f.name == key else None).cast(f.dataType).alias(f.name)
        for f in dimension.schema.fields))
    return dimension.unionByName(unknown)


def build_star_schema(restaurants: DataFrame, users: DataFrame, days: DataFrame,
                      reviews: DataFrame, database: str, buckets: int = 64) -> DataFrame:
    """Write ``restaurants``, ``users``, ``days`` and ``facts`` to ``database``; returns the facts.

    Every review becomes one fact with the keys of its restaurant, author and day. Authors without
    an account and missing review times have key 0, which names the row for the unknown.
    """
    spark = restaurants.sparkSession
    business_keys = _keys(restaurants, "business_id", "business_key", f"{database}.business_keys")
    user_keys = _keys(users, "user_id", "user_key", f"{database}.user_keys")
    date_key = F.year("review_ts") * 10000 + F.month("review_ts") * 100 + F.dayofmonth("review_ts")
    facts = (reviews.join(business_keys, "business_id").join(user_keys, "user_id", "left").select(
        "review_id", "business_key", F.coalesce("user_key", F.lit(0)).cast("long").alias("user_key"),
        F.coalesce(date_key, F.lit(0)).cast("int").alias("date_key"), "stars", "useful", "funny",
        "cool", "review_ts"))
    load = uuid.uuid4().hex[:10]
    tables = {"restaurants": restaurants.join(business_keys, "business_id"),
              "users": _with_unknown(users.join(user_keys, "user_id"), "user_key"),
              "days": _with_unknown(days, "date_id"), "facts": facts}
    for name, rows in tables.items():
        bucketed = "business_key" in rows.columns
        if bucketed:  # One shuffle into the buckets; adaptive execution splits those that are large.
            rows = rows.hint("rebalance", buckets, "business_key")
        writer = rows.write.format("parquet")
        if bucketed:
            writer = writer.bucketBy(buckets, "business_key")
        writer.saveAsTable(f"`{database}`.`{name}_{load}`")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT * FROM `{database}`.`{name}_{load}`")
    return spark.table(f"`{database}`.`facts`")
