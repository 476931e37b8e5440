"""Exact nearest-neighbour search over binary codes by multi-index hashing.

Codes are cut into segments.  Two codes at distance d agree on some segment
up to floor(d / segments) bits, so looking up all segment values within a
growing radius finds every code within ``segments * (radius + 1) - 1`` bits.
A query is finished once its k-th verified distance lies within that bound.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.session import materialize

BITS = 64


def sign_code(vector: str) -> Column:
    """A 64-bit code: bit i tells whether the sum of the components i, i + 64, ... is positive.

    A null or empty vector has no code; null components count as 0.
    """
    v = F.col(vector)

    def bit(i: int) -> Column:
        parts = F.filter(v, lambda x, at: at % BITS == i)
        total = F.aggregate(parts, F.lit(0.0), lambda s, x: s + F.coalesce(x.cast("double"), F.lit(0.0)))
        return F.when(total > 0, F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))

    code = bit(0)
    for i in range(1, BITS):
        code = code.bitwiseOR(bit(i))
    return F.when(F.size(v) > 0, code)


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each segment; segments are about log2(count) bits wide, so buckets hold a few codes."""
    parts = max(3, round(BITS / max(1.0, math.log2(max(count, 2)))))
    edges = [i * BITS // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def search(index: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code") -> DataFrame:
    """The ``k`` nearest rows of ``index`` for each row of ``queries``, the row itself left out.

    Both tables have ``key`` and a 64-bit ``code``.  Returns ``query_id``,
    ``rank`` (from 1), ``neighbor_id`` and ``distance``; ties go to the smaller
    id.  Fewer rows come back where the index holds fewer.  Rows without key or
    code take no part; repeated keys with one code count once.

    Equal codes are searched once: each distinct code keeps its count and its
    k + 1 smallest ids, which is all that a result can need.
    """
    held = k + 1
    rows = index.select(F.col(key).alias("id"), F.col(code).alias("code")).dropna().distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    codes = materialize(rows.withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= held)
                        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    segments = _segments(codes.count())
    parts = F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("code", a).bitwiseAND((1 << n) - 1).alias("part"))
                      for s, (a, n) in enumerate(segments)])
    table = codes.select("code", F.size("ids").alias("n"), F.inline(parts))
    asked = queries.select(F.col(key).alias("query_id"), F.col(code).alias("query")).dropna().distinct()
    open_ = materialize(asked.select("query").distinct().withColumn("bound", F.lit(BITS)))
    found = None
    nearest = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    for radius in range(max(n for _, n in segments) + 1):
        # Segments narrower than the radius were looked up in full before.
        flips = [(s, sum(1 << i for i in bits)) for s, (_, n) in enumerate(segments) for bits in combinations(range(n), radius)]
        masks = F.broadcast(open_.sparkSession.createDataFrame(flips, "segment int, mask long"))
        starts = open_.select("query", "bound", F.inline(F.array(*[
            F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("query", a).bitwiseAND((1 << n) - 1).alias("own"))
            for s, (a, n) in enumerate(segments)])))
        probes = starts.join(masks, "segment").select("query", "bound", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("part"))
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("query")))
        near = (probes.alias("p").join(table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (F.col("p.part") == F.col("t.part"))
                                       & (distance <= F.col("bound")))
                .select("query", "code", "n", distance.alias("distance")))
        merged = (near if found is None else found.unionByName(near)).distinct()
        # Keep what can still be among the k + 1 nearest ids.
        ranked = merged.withColumn("upto", F.sum("n").over(nearest))
        found = materialize(ranked.withColumn(
            "kth", F.min(F.when(F.col("upto") >= held, F.col("distance"))).over(Window.partitionBy("query")))
            .where(F.col("kth").isNull() | (F.col("distance") <= F.col("kth"))).select("query", "code", "n", "distance", "kth"))
        covered = len(segments) * (radius + 1) - 1
        bounds = found.groupBy("query").agg(F.min("kth").alias("kth"))
        found = found.drop("kth")
        open_ = materialize(open_.drop("bound").join(bounds, "query", "left").select("query", F.coalesce("kth", F.lit(BITS)).alias("bound"))
                            .where(F.col("bound") > covered))
        if open_.isEmpty():
            break
    pairs = (asked.join(found, "query").join(codes, "code").select("query_id", "distance", F.explode("ids").alias("neighbor_id"))
             .where("neighbor_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "neighbor_id", "distance")
