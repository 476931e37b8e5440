"""Packs tokenized documents into training sequences of a fixed length by column generation.

The pieces' lengths form a small histogram.  A linear program over cutting
patterns (which lengths share a sequence) is solved on that histogram alone;
a knapsack prices new patterns.  The rounded patterns are then dealt to the
pieces by their rank within each length class, as a join.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.documents import in_small_batches
from convoy.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_encoder(path: str | None = None):
    """A byte-level BPE encoder from a tokenizer JSON file; by default the one in TOKENIZER_DIR's folder."""
    import tiktoken

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write unprintable bytes as the characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each text, add ``end_id``, and cut the ids into pieces.

    Whole sequences are cut off first, then half a sequence where the rest is
    longer, so that what is left to be combined is short.  A null text counts
    as empty and yields one piece with the end id.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                at, n = 0, len(ids)
                while at < n:
                    left = n - at
                    size = capacity if left >= capacity else capacity // 2 if left > capacity // 2 else left
                    rows.append((doc, at, size, zlib.crc32(ids[at:at + size].tobytes()), n))
                    at += size
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, PIECES)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, Counter]:
    """Unbounded knapsack: the most valuable multiset of sizes that fits ``room``."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, "right")
        best[space] = best[space - 1]
        if fits:
            values = best[space - sizes[:fits]] + worth[:fits]
            i = int(values.argmax())
            if values[i] > best[space] + 1e-12:
                best[space], choice[space] = values[i], i
    pattern: Counter = Counter()
    space = room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            pattern[int(choice[space])] += 1
            space -= int(sizes[choice[space]])
    return float(best[room]), pattern


def cutting_patterns(demand: dict[int, int], room: int, gap: float = 1e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> copies) and how often to use each, covering ``demand`` exactly.

    Column generation stops when no pattern can lower the linear program's
    value by more than ``gap``.  Its solution is rounded down; what remains,
    at most a few pieces for each size, goes first-fit into further sequences.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), dtype=np.int64)
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes], dtype=np.int64)
    columns = [Counter({i: int(room // s)}) for i, s in enumerate(sizes)]
    inverse, used = np.diag([1.0 / c[i] for i, c in enumerate(columns)]), left / (room // sizes)
    while True:
        value, pattern = _best_pattern(sizes, inverse.sum(0), room)
        if value <= 1 + gap:
            break
        column = np.zeros(len(sizes))
        column[list(pattern)] = list(pattern.values())
        step = inverse @ column
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * step, 0)
        used[out] = ratios[out]
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        columns[out] = pattern
    found = []
    for pattern, times in sorted(zip(columns, used), key=lambda x: -x[1]):
        times = min([int(times + 1e-6), *(int(left[i]) // n for i, n in pattern.items())])
        if times:
            found.append(({int(sizes[i]): n for i, n in pattern.items()}, times))
            for i, n in pattern.items():
                left[i] -= n * times
    spaces: list[int] = []
    rest: list[Counter] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[i])):
            size = int(sizes[i])
            at = min((k for k, s in enumerate(spaces) if s >= size), key=lambda k: spaces[k], default=len(spaces))
            if at == len(spaces):
                spaces.append(room)
                rest.append(Counter())
            spaces[at] -= size
            rest[at][size] += 1
    return found + [(dict(p), 1) for p in rest]


def pack(pieces: DataFrame, capacity: int = 2048, unit: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Lengths are classed in steps of ``unit`` tokens, so at most
    ``capacity / unit`` counts reach the driver, whatever the input.  Ranks
    within a class come from counts per (class, slice), so no class has to be
    sorted as a whole.  Repeated pieces are packed like any others.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    classed = pieces.withColumns({
        "_size": F.ceil(F.col("length") / unit).cast("int"), "_slice": F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")})
    counts = classed.groupBy("_size", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_size", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    demand = {r["_size"]: r["n"] for r in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    runs, taken, sequence = [], Counter(), 0
    for pattern, times in cutting_patterns(demand, capacity // unit):
        slot = 0
        for size, copies in pattern.items():
            runs.append((size, taken[size], taken[size] + copies * times, copies, sequence, slot))
            taken[size] += copies * times
            slot += copies
        sequence += times
    # A few runs for each of the at most capacity / unit classes.
    dealt = F.broadcast(spark.createDataFrame(runs, "_size int, _from long, _to long, _copies int, _first long, _slot int"))
    ranked = (classed.join(bases, ["_size", "_slice"])
              .withColumn("_rank", F.col("_base") + F.row_number().over(Window.partitionBy("_size", "_slice").orderBy(*order)) - 1))
    place = F.col("_rank") - F.col("_from")
    within = Window.partitionBy("sequence_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.join(dealt, "_size").where("_rank >= _from and _rank < _to")
            .withColumns({"sequence_id": F.col("_first") + F.floor(place / F.col("_copies")),
                          "_at": F.col("_slot") + place % F.col("_copies")})
            .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in the packed sequences.  An empty table gives no pieces."""
    return pack(materialize(cut_documents(docs, capacity, end_id, tokenizer)), capacity)
