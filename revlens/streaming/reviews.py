"""Review streams: annotate reviews as they arrive, and keep monthly counts current.

Both deduplicate by review id in the stream's state (RocksDB, checkpointed), with no
watermark: a review re-sent after any delay is still recognised, and a late review is counted
in its own month however late it comes. The state holds one small entry per distinct review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revlens.functions import date_part, year_range
from revlens.plans import annotate, prepare
from revlens.schemas import ANNOTATIONS, RAW_REVIEWS
from revlens.streaming.common import read_batches, run_available, use_disk_state, write_batch

MONTHLY = StructType([StructField("year", LongType()), StructField("month", LongType()),
                      StructField("review_count", LongType())])


def review_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_REVIEWS).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def annotate_new_reviews(spark: SparkSession, source: str, lexicon: DataFrame, target: str,
                         checkpoint: str) -> None:
    """One run: annotate reviews not seen before and append their annotations."""
    use_disk_state(spark)
    fresh = (review_stream(spark, source).select("review_id", "business_id", "text")
             .dropDuplicates(["review_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(annotate.annotate(batch, lexicon, distinct=True), target, batch_id)

    run_available(fresh, handle, checkpoint)


def annotations(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, ANNOTATIONS).drop("batch_id")


def count_new_reviews(spark: SparkSession, source: str, restaurants: DataFrame, target: str,
                      checkpoint: str, first: int = 2006, last: int = 2020) -> None:
    """One run: fold newly arrived restaurant reviews into the monthly counts.

    Update mode emits, per micro-batch, the new totals of the months that changed; each batch's
    updates go to their own folder and the newest update of a month is its current count.
    """
    use_disk_state(spark)
    reviews = (review_stream(spark, source)
               .join(restaurants.select("business_id"), "business_id", "left_semi")
               .dropDuplicates(["review_id"]))
    typed = prepare.typed_reviews(reviews).where(year_range("review_ts", first, last))
    counts = typed.groupBy(date_part("review_ts", "year").cast("long").alias("year"),
                           date_part("review_ts", "month").cast("long").alias("month")).count()
    counts = counts.withColumnRenamed("count", "review_count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def monthly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current (year, month, review_count): each month's newest update."""
    updates = read_batches(spark, target, MONTHLY)
    latest = updates.groupBy("year", "month").agg(
        F.max_by("review_count", "batch_id").alias("review_count"))
    return latest.select(F.col("year").cast("int"), F.col("month").cast("int"), "review_count")
