"""Shared pieces of the streaming jobs: idempotent per-batch writes and run control."""

from __future__ import annotations

from collections.abc import Callable

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (on local disk, snapshotted to the checkpoint)
    unless the session already chose a provider: the state grows with distinct keys."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of its batch.

    A batch replayed after a failure writes a second, later attempt instead of deleting the
    first; readers keep only the newest attempt of each batch, so every batch counts once.
    Spark's commit protocol makes an attempt's files visible only when the write succeeded.
    """
    attempt = time.time_ns()
    df.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handle`` and wait for the run to end."""
    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Rows of the newest attempt of every batch written by :func:`write_batch` (with
    their batch_id)."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True),
                                             StructField("attempt", LongType(), True)])
    rows = spark.read.schema(full).option("basePath", folder).parquet(f"{folder}/batch_id=*/attempt=*")
    newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(newest, ["batch_id", "attempt"], "left_semi").drop("attempt")
