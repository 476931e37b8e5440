"""Access to a folder of feed tables stored as Parquet, one ``<name>.parquet`` per feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from convoy.schemas import FEEDS


def feed_path(folder: str, name: str) -> str:
    return os.path.join(folder, name + ".parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed table under its declared schema; the scan prunes columns and pushes filters."""
    schema = FEEDS[name]
    return spark.read.schema(schema).parquet(feed_path(folder, name))
