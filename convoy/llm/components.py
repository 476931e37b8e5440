"""Groups of linked items: connected components, and links found through shared buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.documents import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour or only larger ones."""
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.lit(None).alias("b")))
    return ends.groupBy("a").agg(F.min("b").alias("m"), F.max("b").alias("n"), F.count("b").alias("smaller"), F.count("*").alias("all")).where(
        "m <> n or smaller between 1 and all - 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node other than that smallest one.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter.  The links are rewired until each
    component is a star, in a number of steps that grows with the logarithm
    of its size.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def with_groups(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members with their ``group``: the component of their ``node``, or the node itself."""
    return members.join(joined, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def undecided(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups."""
    mixed = members.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h").select("bucket")
    return members.join(mixed, "bucket", "left_semi")


def group_by_buckets(members: DataFrame, alike: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame],
                     leader_rounds: int = 3, joined: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component`` of items that are linked through candidates in shared buckets.

    ``members`` has ``bucket``, ``node`` and ``about``.  Two nodes of a bucket
    are candidates where ``alike`` holds for their ``about``; ``confirm`` takes
    candidate pairs (``a``, ``b``) and returns those that are links.  ``joined``
    holds the components known before; ``members`` then has their ``group`` too.
    Where nodes share many buckets, ``members`` should list each node's
    ``buckets``: a pair is then taken from the first bucket it shares only.

    Each bucket's nodes are first compared with one leader only, another one in
    each round.  As most of a group is then connected, few pairs of nodes from
    different groups remain in a bucket, and all of those are compared.  So no
    link between groups is lost, and a large group does not yield all its pairs.
    """
    tried, once = None, "buckets" in members.columns
    groups = members.withColumn("group", F.col("node")) if joined is None else stored(undecided(members))
    for step in range(leader_rounds + 1):
        if step < leader_rounds:
            order = F.struct(F.xxhash64("node", F.lit(step)).alias("h"), "node", "about", "group")
            others = groups.groupBy("bucket").agg(F.min(order).alias("l")).select(
                "bucket", F.col("l.node").alias("other"), F.col("l.about").alias("of_other"), F.col("l.group").alias("other_group"))
            apart = F.col("group") != F.col("other_group")
        else:
            listed = [F.col("buckets").alias("other_buckets")] if once else []
            others = groups.select("bucket", F.col("node").alias("other"), F.col("about").alias("of_other"), F.col("group").alias("other_group"), *listed)
            apart = F.col("group") < F.col("other_group")
        found = groups.join(others, "bucket").where(apart & alike(F.col("about"), F.col("of_other")))
        if once and step == leader_rounds:
            found = found.where(F.col("bucket") == F.array_min(F.array_intersect("buckets", "other_buckets")))
        pairs = found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        new = stored(confirm(pairs))
        joined = components(new if joined is None else new.unionByName(joined.toDF("a", "b")))
        if step == leader_rounds:
            break
        groups = stored(undecided(with_groups(groups.drop("group"), joined)))
        if groups.isEmpty():
            break
    return joined
