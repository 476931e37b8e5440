"""Removes lines that stand elsewhere in the corpus with small changes.

Lines are normalised (case, digits, punctuation and spacing don't count).
Lines that differ in up to a fifth of their words still have runs of a few
words in common, so those that share one of some runs, chosen by hash, are
candidates.  A SimHash of the words and their number sort out most that share
a run by chance, and so do small maps of the words; the others are confirmed by
the edit distance of their words.  Of each connected group of lines the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.components import group_by_buckets
from convoy.llm.documents import document_key, in_small_batches, pack_text, stored, unpack_text
from convoy.llm.word_arrays import AS_IS, IN_WORD, LOWER, measured_words, mix, slices, windows

RUNS, SHORT, RUN_LETTERS = 8, 7, 12
MAX_BITS = 22
MAPS = tuple(f"map{i}" for i in range(8))
ABOUT = ", ".join(["simhash: long", "size: int", *(f"{m}: long" for m in MAPS)])
PAIRS_AT_ONCE = 4_000_000
MIN_CHARS = 10
PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
FOLD = LOWER.copy()
FOLD[48:58] = 48
LETTERS = IN_WORD.copy()
LETTERS[PUNCTUATION] = False
LETTERS[AS_IS[:32]] = False


# Each of four bits in 16 bits of its own, so that one addition counts four bits.
LANES = np.array([sum((i >> b & 1) << 16 * b for b in range(4)) for i in range(16)], np.uint64)


def simhashes(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line, the majority of each bit over its words.

    Words of up to three letters are in nearly every line and count only where
    a line has no others.
    """
    long = lengths > 3
    sizes = np.diff(np.append(starts, len(words)))
    counted = long | np.repeat(np.add.reduceat(long, starts, dtype=np.int64) == 0, sizes)
    total = np.add.reduceat(counted, starts, dtype=np.int64)
    bits = []
    for i in range(0, 64, 4):
        lanes = np.where(counted, LANES[(words >> np.uint64(i)) & np.uint64(15)], np.uint64(0))
        bits.append(np.add.reduceat(lanes, starts).view(np.uint16).reshape(-1, 4))
    return np.packbits(2 * np.concatenate(bits, axis=1).astype(np.int64) > total[:, None], axis=1).view(np.int64).ravel()


def word_maps(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """512 bits for each line, 64 in each array; each word sets one bit, and another one each time that the line repeats it."""
    sizes = np.diff(np.append(starts, len(words)))
    in_line = words ^ mix(np.repeat(np.arange(1, len(starts) + 1, dtype=np.uint64), sizes))
    order = np.argsort(in_line)
    first = np.flatnonzero(np.append(True, in_line[order[1:]] != in_line[order[:-1]]))
    times = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    again = order[times > 0]
    words = words.copy()
    words[again] = mix(words[again] + times[times > 0].astype(np.uint64))
    bit, part = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(len(MAPS) - 1)
    return [np.bitwise_or.reduceat(np.where(part == i, bit, np.uint64(0)), starts).view(np.int64) for i in range(len(MAPS))]


def line_ids(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64 bits that stand for each normalised line."""
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return mix(np.add.reduceat(mix(words + mix(place.astype(np.uint64) + np.uint64(1))), starts)).view(np.int64)


def shared_runs(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """For each line, the ``RUNS`` runs of three words with the smallest hashes, those of few letters last.

    Runs of few letters stand in many unrelated lines.  Short lines, where one
    change may touch every run of three, have all their runs of two as well.
    Lines of up to three words have none: one change leaves too little of them.
    """
    sizes = np.diff(np.append(starts, len(words)))
    row = np.repeat(np.arange(len(starts), dtype=np.min_scalar_type(len(starts))), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(words))
    size = np.repeat(sizes, sizes)
    before = np.append(0, np.cumsum(lengths))
    rows, ranks = [], []
    for n, fits in ((3, (left >= 3) & (size > 3)), (2, (left >= 2) & (size > 3) & (size <= SHORT))):
        at = np.flatnonzero(fits)
        if len(at):
            few = before[at + n] - before[at] < RUN_LETTERS
            # The first bit puts runs of few letters last, the second those of three words before those of two.
            rank = windows(words, n)[at] >> np.uint64(2) | few.astype(np.uint64) << np.uint64(63)
            rows.append(row[at])
            ranks.append(rank | np.uint64((3 - n) << 62))
    if not rows:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(starts) + 1, np.int32)), pa.array([], pa.int64()))
    row, rank = np.concatenate(rows), np.concatenate(ranks)
    order = np.argsort(rank)
    order = order[np.argsort(row[order], kind="stable")]
    row, rank = row[order], rank[order]
    new = np.append(True, (row[1:] != row[:-1]) | (rank[1:] != rank[:-1]))
    row, rank = row[new], rank[new]
    count = np.bincount(row, minlength=len(starts))
    most = np.where(sizes <= SHORT, 2 * SHORT, RUNS)
    kept = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) < np.repeat(most, count)
    ends = np.append(0, np.cumsum(np.minimum(count, most))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rank[kept].view(np.int64)))


def normalised_lines(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the lines that are long enough; hashes and lengths of their words; where each line begins in these."""
    words, lengths, at = measured_words(lines, FOLD, LETTERS, characters=True)
    sizes = np.diff(at)
    letters = np.append(0, np.cumsum(lengths))
    enough = (sizes > 0) & (letters[at[1:]] - letters[at[:-1]] + sizes - 1 >= min_chars)
    keep = np.repeat(enough, sizes)
    kept = np.flatnonzero(enough)
    return kept, words[keep], lengths[keep], np.cumsum(sizes[kept]) - sizes[kept]


def edit_similarity(a: list, b: list) -> float:
    """1 - edit distance / longer length, computed over the bits of long integers."""
    if not a or not b:
        return float(a == b)
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for y in b:
        match = places.get(y, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(more & top) - bool(less & top)
        more = more << 1 | 1
        up, down = (less << 1 | ~(diagonal | more)) & full, more & diagonal & full
    return 1 - distance / max(len(a), len(b))


def may_be_similar(a: list, b: list, similarity: float) -> bool:
    """False where the words of ``a`` that ``b`` lacks already take too many edits; much faster than the edit distance."""
    return len(set(a).difference(b)) <= (1 - similarity) * max(len(a), len(b)) + 1e-6


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key``, ``line``, ``node`` and ``runs`` of each line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                lines = pc.split_pattern(pc.fill_null(batch.column(1).cast(pa.large_string()), ""), "\n")
                first = lines.offsets.to_numpy()
                kept, words, lengths, starts = normalised_lines(lines.values, min_chars)
                if len(kept):
                    row = np.searchsorted(first, kept, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row)), pa.array((kept - first[row]).astype(np.int32)),
                        pa.array(line_ids(words, starts)), shared_runs(words, lengths, starts)], names=["key", "line", "node", "runs"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, f"key {kind}, line int, node long, runs array<long>")


def _line_words(texts: DataFrame, min_chars: int) -> DataFrame:
    """``node``, ``about`` and ``words`` (four bytes of each hash) of the lines that ``lines`` lists for each packed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = []
            for packed, lines in zip(batch.column(0), batch.column(1)):
                text = unpack_text(packed.as_py()).split(b"\n")
                wanted += [text[i] for i in lines.as_py()]
            _, words, lengths, starts = normalised_lines(pa.array(wanted, pa.large_binary()), min_chars)
            if len(starts):
                sizes = np.diff(np.append(starts, len(words))).astype(np.int32)
                about = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (simhashes(words, lengths, starts), sizes, *word_maps(words, starts))], ["simhash", "size", *MAPS])
                yield pa.RecordBatch.from_arrays([
                    pa.array(line_ids(words, starts)), about,
                    pa.array([w.tobytes() for w in np.split(words.astype(np.uint32), starts[1:])], pa.binary())], names=["node", "about", "words"])

    return texts.select("packed", "lines").mapInArrow(run, f"node long, about struct<{ABOUT}>, words binary")


def _confirmed(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of lines that are similar; many pairs are taken in several parts, as each carries its words through a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(([np.frombuffer(x.as_buffer(), np.uint32).tolist() for x in batch.column(i)]) for i in (2, 3)))
            yield batch.select([0, 1]).filter(pa.array([may_be_similar(a, b, similarity) and edit_similarity(a, b) >= similarity for a, b in both], pa.bool_()))

    def confirm(part: DataFrame) -> DataFrame:
        full = (part.join(words.select(F.col("node").alias("a"), F.col("words").alias("x")), "a")
                .join(words.select(F.col("node").alias("b"), F.col("words").alias("y")), "b"))
        return full.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")

    parts = -(-pairs.count() // PAIRS_AT_ONCE)
    if parts < 2:
        return confirm(pairs)
    part = F.pmod(F.xxhash64("a", "b"), F.lit(parts))
    return reduce(DataFrame.unionByName, [stored(confirm(pairs.where(part == i))) for i in range(parts)])


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep one occurrence of each group of similar lines: the first by ``doc_id`` and place.

    Lines of fewer than ``min_chars`` characters once normalised, with one space
    between words, always stay.  Each character of a script written without
    spaces counts as a word.  Candidates are chosen for a ``similarity`` of 0.8
    and more; below it, more pairs are missed.  Returns the columns
    of ``docs`` with the new ``text``, and ``n_lines`` and ``n_dropped``;
    columns of these names are replaced.  A null text stays null and has no
    lines.  Rows that agree in id and text count as one document.
    """
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]).alias("others")
    keyed = in_small_batches(docs).select(document_key(docs).alias("key"), "text", others)
    packed = keyed.withColumns({"packed": pack_text("text"), "no_text": F.col("text").isNull()}).drop("text")
    lines = stored(_lines(keyed, min_chars))
    # Equal lines count once.  Only hashes are dealt to buckets, as most lines share none; the others are then read again.
    placed = lines.groupBy("node").agg(F.first("runs").alias("runs")).select("node", F.explode("runs").alias("bucket"))
    shared = stored(placed.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1").drop("n"))
    nodes = lines.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min(F.struct("key", "line")).alias("at"))
    wanted = nodes.select("at.*").groupBy("key").agg(F.collect_list("line").alias("lines"))
    words = stored(_line_words(packed.select("key", "packed").join(wanted, "key"), min_chars)
                   .groupBy("node").agg(F.first("about").alias("about"), F.first("words").alias("words")))
    met = shared.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    members = stored(words.select("node", "about").join(met, "node")).select("node", "about", "buckets", F.explode("buckets").alias("bucket"))

    def alike(x: Column, y: Column) -> Column:
        long_enough = F.least(x["size"], y["size"]) >= similarity * F.greatest(x["size"], y["size"]) - 1e-6
        # Each word that the other line lacks takes an edit, so this drops no pair that would be confirmed.
        edits = (1 - similarity) * F.greatest(x["size"], y["size"]) + 1e-6
        # The longer line has as many more words that the other lacks as it is longer.
        lacking = [sum(F.bit_count(p[m].bitwiseAND(F.bitwise_not(q[m]))) for m in MAPS) + F.greatest(q["size"] - p["size"], F.lit(0))
                   for p, q in ((x, y), (y, x))]
        return long_enough & (F.bit_count(x["simhash"].bitwiseXOR(y["simhash"])) <= MAX_BITS) & (F.greatest(*lacking) <= edits)

    joined = group_by_buckets(members, alike, lambda pairs: _confirmed(pairs, words, similarity))
    placed = lines.join(joined, "node", "left").select("key", "line", F.coalesce("component", "node").alias("group"))
    first = placed.groupBy("group").agg(F.min(F.struct("key", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (placed.join(first, "group").where(F.struct("key", "line") != F.col("first"))
            .groupBy("key").agg(F.collect_list("line").alias("gone")))

    @F.pandas_udf("text string, n_lines int, n_dropped int")
    def cut(packed: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for data, at in zip(packed, gone):
            kept = unpack_text(data).decode().split("\n")
            n, drop = len(kept), set(() if at is None else map(int, at))
            rows.append(("\n".join(x for i, x in enumerate(kept) if i not in drop), n, len(drop)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    done = packed.join(gone, "key", "left").select("others", "no_text", cut("packed", "gone").alias("cut"))
    return done.select(
        "others.*", F.when(~F.col("no_text"), F.col("cut.text")).alias("text"),
        F.when(F.col("no_text"), 0).otherwise(F.col("cut.n_lines")).alias("n_lines"), F.col("cut.n_dropped").alias("n_dropped"),
    ).select(*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns))
