"""Loading into a warehouse that already holds rows: only what is missing is added."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import integrity
from revlens.schemas import PREPARED_BUSINESS, PREPARED_REVIEWS, PREPARED_USERS, WAREHOUSE_CATEGORIES
from revlens.session import stage
from revlens.sources.warehouse import create_warehouse

_SCHEMAS = {"business": PREPARED_BUSINESS, "categories": WAREHOUSE_CATEGORIES,
            "users": PREPARED_USERS, "reviews": PREPARED_REVIEWS}


def _missing(offered: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Offered rows with a key that is neither null, repeated nor loaded already."""
    return (offered.where(F.col(key).isNotNull()).dropDuplicates([key])
            .join(loaded.select(key), key, "left_anti"))


def _with_parent(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or among ``parents``, which are unique."""
    known = parents.select(F.col(key).alias("_parent"))
    return (rows.join(known, rows[key] == F.col("_parent"), "left")
            .where(F.col(key).isNull() | F.col("_parent").isNotNull()).drop("_parent"))


def top_up_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], database: str,
                     location: str) -> DataFrame:
    """Add to the warehouse what it lacks of ``tables``; loading the same again adds nothing.

    ``tables`` holds ``business``, ``categories`` (with each element's ``position``), ``users`` and
    ``reviews``. A row is skipped if its key is null, repeated or loaded already, or if it names a
    business or user that is neither loaded nor offered. Category rows have no key of their own:
    they come with a business that is new, and their ids continue those in the table. All rows are
    checked and saved before the first write, parents are written before children, and loaded rows
    stay as they are. Returns ``(table_name, rows_before, rows_offered, rows_added, rows_after)``.
    """
    create_warehouse(spark, database, _SCHEMAS, location=location)
    loaded = {name: spark.table(f"`{database}`.`{name}`") for name in _SCHEMAS}
    before = {name: table.count() for name, table in loaded.items()}
    last_id = loaded["categories"].agg(F.max("id")).first()[0] or 0

    new = {name: stage(_missing(tables[name], loaded[name], key))
           for name, key in (("business", "business_id"), ("users", "user_id"))}
    categories = tables["categories"].join(new["business"].select("business_id"), "business_id",
                                           "left_semi")
    new["categories"] = stage(integrity.add_surrogate_key(
        categories, ["business_id", "position"], start=last_id + 1))
    reviews = _missing(tables["reviews"], loaded["reviews"], "review_id")
    for name, key in (("business", "business_id"), ("users", "user_id")):
        reviews = _with_parent(reviews, loaded[name].select(key).unionByName(
            new[name].select(key)), key)
    new["reviews"] = stage(reviews)

    for name in ("business", "users", "categories", "reviews"):
        (new[name].select(*_SCHEMAS[name].fieldNames())
         .write.insertInto(f"`{database}`.`{name}`"))
    counts = [(name, before[name], tables[name].count(), new[name].count(),
               spark.table(f"`{database}`.`{name}`").count()) for name in _SCHEMAS]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_offered long, "
                                         "rows_added long, rows_after long")
