"""Mixes sources to target weights, in an order that keeps every stretch of the mix close to the weights.

The mix is a row of slots, and each slot takes one block of words from one
source.  Slot number ``i`` stands for the point ``i`` of the van der Corput
sequence (the bits of ``i`` mirrored behind the point), and cumulative weights
say which source that point belongs to.  Such points fill any interval evenly,
so every source comes up at regular distances.  The slots of a source, in
order, take the blocks of its shuffled documents one after the other; a source
that is taken more than once starts again only after its last block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.documents import stored
from convoy.llm.running_totals import with_running_totals

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1 << 16
# Slots that one row of the source table is first split into, so that no task makes all slots of a large source.
SLOTS_AT_ONCE = 4096


def source_key(source: str) -> Column:
    """The source as text that is never null; a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to a table of one row for each source, with its key ``of_source`` and ``source_size``.

    Sources in the order of their names, null last, weigh ``weights`` in turn.
    They share ``share`` times all words.  A target stops at ``repeats`` times
    the size of its source, and what is left over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("of_source") == "", "of_source")
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    # Sources fill up in the order of size per weight.  At each, the level is what all that aren't full yet would get for a weight of 1.
    most, everything = repeats * F.col("source_size"), Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "of_source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(filling), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))))
    levels = weighed.withColumn("_level", level).withColumn("_full", most <= F.col("weight") * F.col("_level"))
    # The level only falls from the first source on that doesn't fill up.
    last = F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything)
    return levels.withColumn("target", F.when(F.col("_full"), most.cast("double")).otherwise(F.col("weight") * last)).drop("_level", "_full")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``of_source`` and ``block`` for a table of sources with ``of_source`` and ``words``, the words to take."""
    by_source, everything = Window.orderBy("of_source"), Window.partitionBy()
    counted = sources.select("of_source", F.ceil(F.col("words") / block_words).alias("n")).where("n > 0")
    # Cumulative weights, in slots; the points lie on a grid of the next power of two.
    counted = counted.select("of_source", "n", (F.sum("n").over(by_source) - F.col("n")).alias("from"), F.sum("n").over(everything).alias("all"))
    spans = counted.withColumn("first", F.explode(F.expr(f"sequence(0L, n - 1, {SLOTS_AT_ONCE}L)"))).repartition("of_source", "first")
    slots = spans.withColumn("k", F.explode(F.expr(f"sequence(first, least(first + {SLOTS_AT_ONCE}, n) - 1)")))
    point = F.lpad(F.bin(F.col("from") + F.col("k")), F.length(F.bin(F.col("all") - 1)), F.lit("0"))
    slots = slots.select("of_source", F.conv(F.reverse(point), 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    return with_running_totals(slots, "of_source", ["slot"], {"block": "one"}).select("slot", "of_source", "block")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of all documents, as stretches of words in the order of ``slot`` and ``place``.

    Takes ``doc_id``, ``text`` and ``source``; other columns don't matter.
    Returns ``row`` (a number of the document within its source), ``doc_id``,
    ``source``, ``size`` (its words), ``source_size``, ``target`` (of the
    source, in words), ``slot``, ``place`` (where the stretch starts within
    the source), ``first_word`` and ``words``.  A document that is taken
    twice, or lies in several blocks, has a row for each stretch.  One that
    the mix leaves out, as all without words, has one row with a null ``slot``
    and 0 ``words``.  Null texts have no words.  Repeated rows count each for
    itself.  The same documents always give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", source_key("source").alias("of_source"), words.alias("size"))
                   .withColumns({"shuffled": F.xxhash64("doc_id", "size"), "one": F.lit(1)}))
    sizes = sized.groupBy("of_source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sizes, weights, share, repeats).withColumn("words", F.floor("target")))
    slots = schedule(sources, block_words)

    rows = with_running_totals(sized, "of_source", ["shuffled", "doc_id", "size"], {"row": "one", "begin": "size"}).join(
        sources.select("of_source", "source_size", "target", F.col("words").alias("wanted")), "of_source")
    # The documents of a source stand in a row that starts again when it ends.
    rounds = F.expr(f"filter(sequence(0, {repeats - 1}), r -> size > 0 and r * source_size + begin < wanted)")
    taken = rows.withColumn("round", F.explode_outer(rounds)).withColumn("place", F.col("round") * F.col("source_size") + F.col("begin"))
    taken = taken.withColumn("end", F.least(F.col("place") + F.col("size"), "wanted"))
    taken = taken.withColumn("block", F.explode_outer(F.expr(f"sequence(place div {block_words}, (end - 1) div {block_words})")))
    start = F.greatest("place", F.col("block") * block_words)
    stretches = taken.withColumns({"first_word": start - F.col("place"), "stretch": F.least("end", (F.col("block") + 1) * block_words) - start,
                                   "place": start})
    return stretches.join(slots, ["of_source", "block"], "left").select(
        "row", "doc_id", "source", "size", "source_size", "target", "slot", "place", "first_word",
        F.when(F.col("slot").isNull(), 0).otherwise(F.col("stretch")).alias("words"))
