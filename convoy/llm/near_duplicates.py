"""Near-duplicate documents by MinHash with minimum and maximum.

Each hash function gives two values of the signature, the smallest and the
largest hash of a document's shingles, so half the functions do.  Documents
that agree on a band of values are candidates; links are confirmed on the
full shingle sets.

A group of copies can fill a bucket, so its members are not all compared with
each other.  They are compared with one hub, and then only with those that
differ from the hub in the same shingles.  That loses no link: two sets that
are closer to each other than to the hub share a part of what sets them apart
from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.components import components, group_by_buckets, undecided, with_groups
from convoy.llm.documents import has_unique_ids, in_small_batches, pack_text, stored, unpack_text
from convoy.llm.word_arrays import mix, slices, windows, word_hashes

SHINGLE_WORDS = 5
BANDS, BAND_FUNCTIONS = 32, 3
_seeds = np.random.default_rng(20).integers(1, 1 << 32, (2, BANDS * BAND_FUNCTIONS), dtype=np.uint64)
FACTORS, SHIFTS = (_seeds[0] | np.uint64(1)).astype(np.uint32), _seeds[1].astype(np.uint32)
BLOCK = 2048
MAPS = tuple(f"map{i}" for i in range(4))


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words))))


def bands(found: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of the signature."""
    low = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(len(FACTORS), np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), BLOCK):
        hashed = FACTORS[:, None] * values[None, i:i + BLOCK] + SHIFTS[:, None]
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    kept = (low.astype(np.uint64) << np.uint64(32) | high).reshape(BANDS, BAND_FUNCTIONS)
    return windows(kept.T, BAND_FUNCTIONS)[0]


def set_key(found: np.ndarray) -> bytes:
    """128 bits that stand for a shingle set."""
    with np.errstate(over="ignore"):
        return b"".join(int(mix(found ^ np.uint64(s)).sum(dtype=np.uint64)).to_bytes(8, "big") for s in (0x1234567, 0x89ABCDEF0))


def _per_text(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows of ``schema`` made from (doc_id column, list of shingle sets); texts may be ``packed``."""
    text = "packed" if "packed" in docs.columns else "text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if text == "packed":
                whole = whole.set_column(1, text, pa.array([unpack_text(p) for p in whole.column(1).to_pylist()], pa.large_binary()))
            for batch in slices(whole, 1):
                words, at = word_hashes(batch.column(1))
                yield make(batch.column(0), [shingles(words[a:b]) for a, b in zip(at, at[1:])])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, schema)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` and ``bands`` (null for a text without words)."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "set_key", "bands"])

    return _per_text(docs, make, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``set_key`` and ``shingles`` (sorted 64-bit hashes as bytes) of each text with words."""

    def make(_: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        sets = [s for s in sets if len(s)]
        return pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                          names=["set_key", "shingles"])

    return _per_text(docs, make, "set_key binary, shingles binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of set keys with their sets (x, y)."""
    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y"))


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for x, y in zip(batch.column(2), batch.column(3)):
        yield np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys whose sets share at least ``percent`` % of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in _arrays(batch):
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(run, "a binary, b binary")


def differences(hub: np.ndarray, other: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray, np.ndarray]:
    """Whether two sets are linked, in how many shingles they differ, and which of these to look up.

    Let D(s) be the shingles that are in only one of ``hub`` and s.  Sets s and t
    are linked when they differ in at most q * (|s| + |t|) shingles, with
    q = (100 - percent) / (100 + percent), and D(s) and D(t) share
    (|D(s)| + |D(t)| - that difference) / 2.  Where at least k are shared, the
    first |D(s)| - k + 1 of D(s), in an order common to all sets, hold one of them.

    The first array serves to find sets t that are not linked to the hub.  The
    second one, empty for a linked set, serves to find those that are.  Two sets
    that are both linked to the hub need no comparison.
    """
    # Shingles that the hub lacks come first: few other sets have them.
    apart = np.concatenate([np.setdiff1d(other, hub, assume_unique=True), np.setdiff1d(hub, other, assume_unique=True)])
    d, n, h, total, rest = len(apart), len(other), len(hub), 100 + percent, 100 - percent
    linked = d * total <= rest * (n + h)
    at_least = d - rest * n // percent
    for_unlinked = max(at_least, (d * total + rest * (h - n)) // (2 * total) + 1)
    for_linked = d + 1 if linked else max(at_least, -((rest * (h + n) - d * total) // (2 * total)))
    return linked, d, apart[:max(0, d - for_unlinked + 1)], apart[:max(0, d - for_linked + 1)]


def difference_map(hub: np.ndarray, other: np.ndarray) -> np.ndarray:
    """256 bits in which each shingle that only one of the two sets has sets one.

    Two sets differ in at least as many shingles as their maps, against the same hub, differ in bits.
    """
    apart = np.setxor1d(hub, other, assume_unique=True)
    found = np.zeros(len(MAPS), np.uint64)
    np.bitwise_or.at(found, (apart >> np.uint64(6) & np.uint64(len(MAPS) - 1)).astype(np.int64), np.uint64(1) << (apart & np.uint64(63)))
    return found.view(np.int64)


def _compared_with_hubs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``differences`` and ``difference_map`` of each hub ``a`` and set ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(y), difference_map(x, y), *differences(x, y, percent)) for x, y in _arrays(batch)]
            n, maps, linked, d, first, second = zip(*found) if found else [()] * 6
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(linked, pa.bool_()), pa.array(d, pa.int64()),
                pa.array([v.view(np.int64) for v in first], longs), pa.array([v.view(np.int64) for v in second], longs),
                *(pa.array([m[i] for m in maps], pa.int64()) for i in range(len(MAPS))),
            ], names=["a", "b", "n", "linked", "d", "to_unlinked", "to_linked", *MAPS])

    return _with_sets(pairs, sets).mapInArrow(
        run, ", ".join(["a binary, b binary, n long, linked boolean, d long, to_unlinked array<long>, to_linked array<long>", *(f"{m} long" for m in MAPS)]))


def _by_differences(compared: DataFrame) -> DataFrame:
    """New buckets, of sets that differ from the hub of their ``bucket`` in the same shingle.

    Unlinked sets meet each other in one kind of bucket (side 0), and linked
    ones (side 1) meet unlinked ones (side 2) in the other.
    """
    def place(shingles: str, kind: int, side: Column) -> Column:
        return F.transform(shingles, lambda s: F.struct(F.xxhash64("hub", s, F.lit(kind)).alias("bucket"), side.alias("side")))

    among = F.when(F.col("linked"), F.array()).otherwise(place("to_unlinked", 0, F.lit(0)))
    across = F.when(F.col("linked"), place("to_unlinked", 1, F.lit(1))).otherwise(place("to_linked", 1, F.lit(2)))
    return compared.withColumnRenamed("bucket", "hub").select("node", "group", "n", "d", *MAPS, F.inline(F.concat(among, across))).select(
        "bucket", "node", "group", F.struct("n", "d", "side", *MAPS).alias("about"))


def link_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union, directly or through others.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``
    (``doc_id = component_id``).  Texts without words, or null, stand alone.

    Equal sets are one node, however many documents have them.
    """
    signed = stored(signatures(in_small_batches(docs)))
    nodes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    placed = nodes.select("set_key", "doc_id", F.posexplode("bands").alias("band", "value"))
    shared = placed.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    # Members of buckets with several nodes, a small part of all.
    members = stored(placed.join(shared, ["band", "value"]).select(
        F.xxhash64("band", "value").alias("bucket"), F.col("set_key").alias("node"), "doc_id", "size"))
    wanted = members.select("doc_id").distinct()
    packed = docs.select("doc_id", pack_text("text").alias("packed"))
    sets = stored(shingle_sets(packed.join(wanted, "doc_id", "left_semi"))
                       .groupBy("set_key").agg(F.first("shingles").alias("shingles")))
    # The node that meets most others is likely the text that they were copied from.
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub")).select("bucket", F.col("hub.node").alias("a"))
    pairs = members.join(hubs, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    compared = stored(_compared_with_hubs(pairs, sets, percent))

    def alike(s: Column, t: Column) -> Column:
        may_meet = (s["side"] == 0) | (s["side"] != t["side"])
        apart = F.greatest(F.abs(s["d"] - t["d"]), sum(F.bit_count(s[m].bitwiseXOR(t[m])) for m in MAPS))
        return may_meet & ((100 + percent) * apart <= (100 - percent) * (s["n"] + t["n"]))

    joined = components(compared.where("linked").select("a", "b"))
    around_hubs = with_groups(compared.withColumnsRenamed({"a": "bucket", "b": "node"}), joined)
    joined = group_by_buckets(_by_differences(undecided(around_hubs)), alike, lambda pairs: _confirmed(pairs, sets, percent),
                              leader_rounds=1, joined=joined)
    labels = signed.select("doc_id", "n_shingles", "set_key").join(
        joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("group", F.coalesce("component", "set_key"))
    least = labels.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (labels.join(least, "group", "left").withColumn("component_id", F.coalesce("least", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_first(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: the smallest ``doc_id`` of each group stays.

    Where ids are missing or repeat, rows are told apart by their place in the
    table, and the first one of each group stays.
    """
    if has_unique_ids(docs):
        kept = link_near_duplicates(docs, percent).where("kept").select("doc_id")
        return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
    placed = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    kept = link_near_duplicates(placed.select(F.col("_row").alias("doc_id"), "text"), percent).where("kept").select(F.col("doc_id").alias("_row"))
    return placed.join(kept, "_row", "left_semi").select(docs.columns)
