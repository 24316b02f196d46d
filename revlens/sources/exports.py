"""Read the raw export tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import RAW_SCHEMAS


def export_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One export table (Parquet) of ``root`` with its declared schema.

    Declaring the schema lets Spark skip footer-based inference and prune the scan to the
    columns a plan uses.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(export_path(root, name))


class Exports:
    """Lazy handles on the export tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_export(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def business(self) -> DataFrame:
        return read_export(self.spark, self.root, "raw_business")

    @property
    def users(self) -> DataFrame:
        return read_export(self.spark, self.root, "raw_users")

    @property
    def reviews(self) -> DataFrame:
        return read_export(self.spark, self.root, "raw_reviews")

    @property
    def landing(self) -> DataFrame:
        return read_export(self.spark, self.root, "landing_lines")
