"""Interval operators: overlap contests, upserts, gapless alignment and point-in-interval matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.session import materialize

# An open interval end compares as the last representable second.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
IN_TRANSIT = "IN-TRANSIT"
ARCHIVED = "ARCHIVED"


def open_end(c: Column) -> Column:
    return F.coalesce(c, F.lit(OPEN_END).cast("timestamp"))


# Cells of 1, 2, 4, ... seconds; the largest ones reach past the year 9999.
CELL_LEVELS = 38


def _cells_of_instant(at: str) -> str:
    """The cell of each size that holds an instant."""
    return f"transform(sequence(0, {CELL_LEVELS - 1}), l -> struct(l as level, shiftright({at}, l) as cell))"


def _cells_of_span(start: str, end: str) -> str:
    """The fewest cells that together cover the seconds from ``start`` up to ``end``: at most two of each size."""
    first, last = f"shiftright({start} + shiftleft(1L, l) - 1, l)", f"shiftright({end}, l)"
    edge = lambda odd, cell: f"if({first} < {last} and {odd} % 2 = 1, struct(l as level, {cell} as cell), null)"
    both = f"array({edge(first, first)}, {edge(last, last + ' - 1')})"
    return f"filter(flatten(transform(sequence(0, {CELL_LEVELS - 1}), l -> {both})), c -> c is not null)"


def overlap_losers(df: DataFrame, group: Sequence[str], key: Sequence[str], party: str = "driver_id",
                   rate: str = "daily_rate", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Distinct ``key`` of rows that overlap a higher-rate row of another party in the same group.

    Equal rates and the same party never compete, and a loser still defeats
    others: one pass over the original rows.  Two rows overlap if one starts
    while the other lasts.  So time is cut into cells of growing size, each
    cell keeps the two best rates of different parties, and a row looks only at
    the few cells that make up its own time; rows of a group are never compared
    one by one.  Rows that end before they start are rare and are compared with
    their group directly.

    Spark takes the cells for as small as the rows they come from and would
    broadcast them, so the joins ask for a sorted merge.
    """
    keys = [*group, party, rate]
    rows = df.select("*", F.unix_seconds(start).alias("_from"), F.unix_seconds(open_end(F.col(end))).alias("_to"))
    spread = rows.groupBy(*group).agg(*[f(c).alias(n) for c, names in ((party, "pq"), (rate, "rs")) for f, n in zip((F.min, F.max), names)])
    rows = materialize(rows.join(spread.filter("p <> q and r <> s").select(*group), list(group), "left_semi"))
    sound = rows.filter("_from < _to")

    found = None
    started, lasting = _cells_of_instant("_from"), _cells_of_span("_from", "_to")
    for held, asked in ((lasting, started), (started, _cells_of_span("_from + 1", "_to"))):
        cells = sound.select(*keys, F.expr(f"inline({held})")).groupBy(*group, "level", "cell", party).agg(F.max(rate).alias("_best"))
        place = F.row_number().over(Window.partitionBy(*group, "level", "cell").orderBy(F.desc("_best"), party))
        best = cells.withColumn("_place", place).filter("_place <= 2").withColumnRenamed(party, "_party")
        beaten = sound.select(*dict.fromkeys([*key, *keys]), F.expr(f"inline({asked})")).join(best.hint("merge"), [*group, "level", "cell"]).filter(
            (F.col("_party") != F.col(party)) & (F.col("_best") > F.col(rate))).select(*key)
        found = beaten if found is None else found.unionByName(beaten)

    a, b = rows.alias("a"), rows.alias("b")
    overlap = [F.col("a." + g) == F.col("b." + g) for g in group] + [
        F.col("a." + party) != F.col("b." + party), F.col("b." + rate) > F.col("a." + rate), F.expr("a._from < b._to and a._to > b._from")]
    broken = "_from >= _to"
    for left, right in ((a.filter(broken), b), (a, b.filter(broken))):
        found = found.unionByName(left.join(right.hint("merge"), overlap, "left_semi").select(*key))
    return found.distinct()


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (latest version first)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows with the same key; other stored rows stay."""
    kept = existing.join(incoming.select(*key), list(key), "left_anti")
    return kept.unionByName(incoming)


def align_order(rate: str = "daily_rate", party: str = "driver_id", start: str = "start_date") -> list[Column]:
    return [F.col(start).asc(), F.col(rate).asc(), F.col(party).asc()]


def scd2_align(df: DataFrame, entity: str = "vin", start: str = "start_date", end: str = "end_date",
               order: Sequence[Column] | None = None, aligned: str = "aligned_end") -> DataFrame:
    """Each row ends where the entity's next row starts; the last keeps its own end.

    Adds ``aligned``; rows where ``aligned <= start`` are the ones alignment
    removes.  One window per entity, sorted by (start, rate, party).
    """
    order = list(order) if order is not None else align_order(start=start)
    w = Window.partitionBy(entity).orderBy(*order)
    return df.withColumn(aligned, F.coalesce(F.lead(start).over(w), F.col(end)))


def alignment_removes(aligned: str = "aligned_end", start: str = "start_date") -> Column:
    """True for rows alignment removes; an open end never is."""
    return F.coalesce(F.col(aligned) <= F.col(start), F.lit(False))


def status_of(end: Column) -> Column:
    return F.when(end.isNull(), F.lit(IN_TRANSIT)).otherwise(F.lit(ARCHIVED))


def point_in_interval(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
                      start: str = "start_date", end: str = "end_date", how: str = "left_semi") -> DataFrame:
    """Points joined to intervals of the same keys containing them, both ends inclusive.

    An equi-join on ``keys`` with a range residual; adaptive execution splits a
    hot key on the point side.
    """
    p, i = points.alias("p"), intervals.alias("i")
    cond = [F.col("p." + k) == F.col("i." + k) for k in keys]
    cond += [F.col("i." + start) <= F.col("p." + at),
             F.col("i." + end).isNull() | (F.col("p." + at) <= F.col("i." + end))]
    return p.join(i, cond, how)


def open_assignments(df: DataFrame, by: str = "end") -> DataFrame:
    """Current rows: by ``status`` IN-TRANSIT, or by a NULL ``end_date``."""
    if by == "status":
        return df.filter(F.col("status") == IN_TRANSIT)
    return df.filter(F.col("end_date").isNull())


def expand_days(df: DataFrame, first: str, bound: str, out: str) -> DataFrame:
    """One row per day in [first, bound); callers filter out empty spans first, since a
    descending sequence would count down."""
    return df.withColumn(out, F.explode(F.sequence(F.col(first), F.date_sub(F.col(bound), 1))))
