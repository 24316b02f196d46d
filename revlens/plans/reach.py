"""How many different people reviewed restaurants, from summaries that can be combined.

Every state and month has a sketch of its reviewers. Sketches of any months merge into one that
counts people once, so questions about periods never read the reviews again, and reviews that come
late or twice change nothing but their own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.versions import current, publish_rows

#: Sketches of 2**14 registers are about 0.8% off, one time in three.
REGISTERS = 14


def add_reviews(reviews: DataFrame, restaurants: DataFrame, table: str) -> DataFrame:
    """Add ``reviews`` to the stored summaries ``(state, month, reviewers)`` and return them."""
    new = (reviews.where(F.col("review_ts").isNotNull())
           .join(restaurants.select("business_id", "state"), "business_id")
           .groupBy("state", F.trunc("review_ts", "month").alias("month"))
           .agg(F.hll_sketch_agg("user_id", REGISTERS).alias("reviewers")))
    stored = current(reviews.sparkSession, table)
    if stored is not None:
        new = (stored.unionByName(new).groupBy("state", "month")
               .agg(F.hll_union_agg("reviewers").alias("reviewers")))
    return publish_rows(new, table)


def active_reviewers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``(state, month, reviewers)``: people active in the ``months`` that end with each month.

    Months run up to the latest in any state's summaries; those without reviews in their window
    are left out.
    """
    latest = summaries.agg(F.max("month")).scalar()
    windows = summaries.select("state", "reviewers", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))).alias("month"))
    return (windows.where(F.col("month") <= latest).groupBy("state", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double")
                 .alias("reviewers")))
