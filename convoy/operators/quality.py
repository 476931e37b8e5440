"""Row-quality operators: duplicate choice, routing, group caps and time gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.functions.rules import add_reason


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """One row per key: the first in ``order`` (losers are dropped).

    ``order`` lists (column, "asc" or "desc", nulls_last).  Written as
    ``row_number() = 1`` over the key, which Spark plans as a partial top-1
    per key before the shuffle and a final one after it, so a key held by a
    third of all rows (a payload sent over and over) is cut down map-side and
    never reaches one task whole.
    """
    sort = []
    for name, direction, nulls_last in order:
        col = F.col(name)
        if direction == "desc":
            sort.append(col.desc_nulls_last() if nulls_last else col.desc_nulls_first())
        else:
            sort.append(col.asc_nulls_last() if nulls_last else col.asc_nulls_first())
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


ROW_ID = "_row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row id and checkpoint, so the id stays the same if a task is recomputed."""
    from convoy.session import materialize
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def tag_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str, bool]],
              flag: str = "_keep") -> DataFrame:
    """Mark with ``flag`` the one row per key that comes first in ``order``, keeping every row.

    The winners come from :func:`pick_first` (a top-1 per key that Spark
    combines map-side), and are joined back on the unique row id, so a key held
    by a third of the rows neither lands in one task nor skews the join.
    A frame without the id column of :func:`with_row_id` gets one first.
    """
    if ROW_ID not in df.columns:
        df = with_row_id(df)
    order = list(order) + [(ROW_ID, "asc", True)]
    winners = pick_first(df.select(*keys, *[c for c, _, _ in order]), keys, order)
    marked = winners.select(ROW_ID, F.lit(True).alias(flag))
    return df.join(marked, ROW_ID, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_group_size(df: DataFrame, keys: Sequence[str], name: str = "_group_size") -> DataFrame:
    """Add the row count of each row's group (NULL keys form one group).

    Counting is a partial aggregation, so a hot group is combined before the
    shuffle; the counts are joined back with null-safe equality, one row per
    group, so the join never multiplies rows.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = sizes.select(*[F.col(k).alias("_k_" + k) for k in keys], name)
    cond = [df[k].eqNullSafe(renamed["_k_" + k]) for k in keys]
    return df.join(renamed, cond, "inner").drop(*["_k_" + k for k in keys])


def group_cap(df: DataFrame, keys: Sequence[str], limit: int, reason_col: str, message: str) -> DataFrame:
    """Append ``message`` to every row of a group holding more than ``limit`` rows."""
    sized = with_group_size(df, keys, "_group_size")
    return sized.withColumn(reason_col, add_reason(F.col(reason_col), F.col("_group_size") > limit, message)).drop(
        "_group_size")


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of ``cols``."""
    return df.dropna(subset=list(cols))


def flag_unregistered(df: DataFrame, registry: DataFrame, key: str, reason_col: str, message: str,
                      registry_key: str = "vin") -> DataFrame:
    """Keep-registered and reject-unregistered in one left join: a row that passed every
    other check but whose ``key`` is not in ``registry`` gets ``message`` as its only reason.

    The registry holds one row per key, so the join never multiplies rows.
    """
    known = registry.select(F.col(registry_key).alias(key), F.lit(True).alias("_registered"))
    joined = df.join(known, key, "left")
    unregistered = F.col(reason_col).isNull() & F.col("_registered").isNull()
    return joined.withColumn(reason_col, F.when(unregistered, F.lit(message)).otherwise(F.col(reason_col))).drop(
        "_registered")


def split_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is not in ``keys_df``, rows whose key is)."""
    return df.join(keys_df, list(keys), "left_anti"), df.join(keys_df, list(keys), "left_semi")


def stamp(df: DataFrame, name: str, instant) -> DataFrame:
    """Add a constant processing time (``ingestion_time``, ``snapshot_time``...)."""
    return df.withColumn(name, F.lit(instant).cast("timestamp"))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, converting each with ``try_cast`` (NULL when it does not fit)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def row_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row totals per ``by`` in one aggregation (one job for all groups)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally in ``order`` (a top-n sort, not a full one)."""
    return (df.orderBy(*order) if order else df).limit(n)
