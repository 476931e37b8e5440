"""Neighbouring rows and running totals within groups, with large groups spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.session import materialize


def _in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows dealt to ranges of (group, order): ``_group`` and the number of its ``_range``, which stay as they are."""
    return materialize(df.withColumn("_group", F.struct(*group)).repartitionByRange("_group", *order)
                       .withColumn("_range", F.spark_partition_id()))


def with_running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row of the group.

    Each range of rows is summed up by itself, and the totals of the ranges
    before it are added.  ``order`` must tell the rows of a group apart.
    """
    rows = _in_ranges(df, group, order)
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_group", "_range").agg(F.sum(value).alias("_sum")).select(
        "_group", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("_group", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum(value).over(within)).join(carried, ["_group", "_range"]).withColumn(
        name, F.col(name) + F.col("_carried")).drop("_group", "_range", "_carried")


def group_median(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` in each group, as a double: the middle value, or the mean of the two middle ones.

    Equal values are counted first and their ranks come from a running total,
    so no task holds all values of a group.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_running_total(counted, group, [value], "_n", "_upto")
    keyed = ranked.withColumn("_key", F.struct(*group))
    sizes = keyed.groupBy("_key").agg(F.max("_upto").alias("_size"))
    middle = (F.col("_upto") >= F.expr("(_size + 1) div 2")) & (F.col("_upto") - F.col("_n") < F.expr("_size div 2 + 1"))
    return keyed.join(sizes, "_key").filter(middle).groupBy(*group).agg(
        ((F.min(value) + F.max(value)) / 2).cast("double").alias(name))


def with_neighbour(df: DataFrame, group: Sequence[str], order: Sequence[str], values: dict[str, str],
                   ahead: bool = False) -> DataFrame:
    """Add, for each ``new name: column`` of ``values``, the column's value in the previous row of the group.

    With ``ahead`` it is the next row.  Rows are ordered ascending with NULLs
    first; NULL keys form one group.  Rows are dealt to ranges of (group,
    order); each range looks up its own rows, and only the row at its edge is
    handed on to the neighbouring range, so a vehicle with a third of all rows
    does not end up in one task.
    """
    rows = _in_ranges(df, group, order)
    at, value = F.struct(*order), F.struct(*[F.col(c).alias(new) for new, c in values.items()])
    edge = F.min_by(value, at) if ahead else F.max_by(value, at)
    beside = F.lead if ahead else F.lag
    by_range = Window.partitionBy("_group").orderBy("_range")
    carried = rows.groupBy("_group", "_range").agg(edge.alias("_edge")).select(
        "_group", "_range", beside("_edge").over(by_range).alias("_carried"))
    within = Window.partitionBy("_group", "_range").orderBy(*order)
    found = rows.withColumn("_beside", beside(value).over(within)).join(carried, ["_group", "_range"])
    # Inside a range the struct itself is NULL only at the edge.
    chosen = F.coalesce("_beside", "_carried")
    return found.withColumn("_beside", chosen).withColumns({new: F.col("_beside")[new] for new in values}).drop(
        "_group", "_range", "_beside", "_carried")
