"""Running totals over an order that spans the whole table, however large one group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.documents import stored


def with_running_totals(df: DataFrame, group: str, order: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new name: column`` of ``totals``, the sum of ``column`` over the earlier rows of the group.

    Rows are dealt to ranges of (group, order).  Each range is summed up by
    itself, and the sums of the ranges before it are added, so a group that
    holds most rows is spread over many tasks.  ``group`` must not be null;
    rows equal in all of ``order`` stand in any order.
    """
    ranges = stored(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    sums = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias("_of_" + new) for new, c in totals.items()])
    ranges_before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "_range", *[F.coalesce(F.sum("_of_" + new).over(ranges_before), F.lit(0)).alias("_before_" + new) for new in totals])
    rows_before = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.withColumns({new: F.coalesce(F.sum(c).over(rows_before), F.lit(0)) for new, c in totals.items()})
    return (within.join(before, [group, "_range"])
            .withColumns({new: F.col(new) + F.col("_before_" + new) for new in totals})
            .drop("_range", *["_before_" + new for new in totals]))
