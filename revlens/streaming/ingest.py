"""Load landing files as they arrive: the streaming form of the folder ingest.

The source is a folder of line files in the landing-lines shape (file_path, file_name, offset,
body, arrived_at). Spark's file source remembers which files it has read in the checkpoint,
so each delivery is loaded once across restarts, and a run with no new files writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revlens.schemas import LANDING_LINES
from revlens.sources import landing
from revlens.streaming.common import read_batches, run_available, write_batch

LOADED_FILES = StructType([StructField("file_path", StringType()), StructField("file_name", StringType()),
                           StructField("loaded", LongType())])


def landing_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream of landing lines from Parquet line files below ``source`` (oldest files first)."""
    reader = spark.readStream.schema(LANDING_LINES).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def ingest_batch(target: str):
    """foreachBatch handler: parse once, write five routes, quarantine and a per-file ledger."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(batch).persist()
        try:
            for r in landing.ROUTES:
                write_batch(landing.route_rows(parsed, r.target), f"{target}/{r.target}", batch_id)
            write_batch(landing.rejects(parsed), f"{target}/rejects", batch_id)
            ledger = parsed.groupBy("file_path", "file_name").agg(
                F.count(F.when(F.col("status") == "accept", 1)).alias("loaded"))
            write_batch(ledger, f"{target}/files", batch_id)
        finally:
            parsed.unpersist()

    return handle


def ingest_new_files(spark: SparkSession, source: str, target: str, checkpoint: str) -> None:
    """One run: load every landing file not loaded by an earlier run, then stop."""
    run_available(landing_stream(spark, source), ingest_batch(target), checkpoint)


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """(file_path, file_name, loaded) for every delivery loaded so far."""
    return (read_batches(spark, f"{target}/files", LOADED_FILES)
            .groupBy("file_path", "file_name").agg(F.sum("loaded").cast("bigint").alias("loaded")))
