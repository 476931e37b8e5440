"""Lookups built from the data itself: group modes and imputation from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_mode(df: DataFrame, keys: Sequence[str], value: str, votes: str = "votes") -> DataFrame:
    """Most frequent non-NULL ``value`` per key, ties to the higher value.

    Counting per (key, value) is a partial aggregation, so a hot key is
    combined map-side before the shuffle; the ranking window then sees one
    row per distinct value of a key, never the raw rows.
    """
    present = df.filter(F.col(value).isNotNull())
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    counted = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(votes))
    w = Window.partitionBy(*keys).orderBy(F.col(votes).desc(), F.col(value).desc())
    return counted.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def impute_from_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], looked_up: str, own: str,
                       out: str) -> DataFrame:
    """``out`` is the lookup's value for the row's key when there is one, else the row's own value."""
    slim = lookup.select(*keys, F.col(looked_up).alias("_looked_up"))
    return (df.join(slim, list(keys), "left")
            .withColumn(out, F.coalesce(F.col("_looked_up"), F.col(own)))
            .drop("_looked_up"))
