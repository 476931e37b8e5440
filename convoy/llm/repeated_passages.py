"""Removes passages that stand earlier in the corpus already, by comparing hashes of stretches of text.

Sorting every suffix of a corpus would move many times its size.  Here a
cover of sample positions stands for the suffixes: it is chosen by content,
so that any two equal strings of the given length hold a sample at the same
place.  All string starts that share a sample form one stretch, and the bytes
at the sample name its bucket.

No suffixes are sorted: stretches are grouped by 64-bit hashes of their bytes,
in three rounds.  In each, stretches of one bucket that are equal as a whole
are ranked in corpus order: the first stays, the others are repeats.  Only a
first stretch that meets different ones in its bucket, as at the edge of a
copied passage, is cut finer and grouped again, down to single strings.  No
bucket is held in memory; Spark sorts and spills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.documents import document_key, in_small_batches, pack_text, unpack_text
from convoy.llm.word_arrays import FACTOR, INVERSE, mix, powers, slices, text_bytes
from convoy.session import materialize

LENGTH = 100
SEED = 32
FINE = 8
RUNS = "bucket long, whole long, at long"
# ``at`` packs the first start, its distance from the start of the stretch, and the number of starts.
START, INTO = 1 << 32, 1 << 16


def _prefix_sums(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def sample_stretches(raw: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and sample position of each stretch, and the prefix sums of ``raw``.

    The sample of a string is the place of its smallest hash of ``SEED`` bytes.
    """
    sums = _prefix_sums(raw)
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, sums
    at = np.arange(len(raw) - SEED + 1)
    least = (_hashes(sums, at, at + SEED) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, have = length - SEED + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inside = np.ones(len(least), bool)
    for begin, end in zip(bounds, bounds[1:]):
        inside[max(begin, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none, sums
    sample = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, sample[1:] != sample[:-1]))
    count = np.diff(np.append(first, len(starts)))
    return starts[first], count, sample[first], sums


def _table(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _coarse(docs: DataFrame, length: int) -> DataFrame:
    """A row for each stretch of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                raw, bounds = text_bytes(batch.column(1))
                first, count, sample, sums = sample_stretches(raw, bounds, length)
                doc = np.searchsorted(bounds, first, "right") - 1
                made = (_hashes(sums, sample, sample + SEED), _hashes(sums, first, first + count - 1 + length), (first - bounds[doc]) * START + count)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *(pa.array(x.view(np.int64)) for x in made)],
                                                 names=["key", *_table(RUNS)])

    return docs.select("key", "text").mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, {RUNS}")


def _sorted_buckets(runs: DataFrame) -> DataFrame:
    """``key``, ``at`` and ``repeated`` of all runs that are repeats, or that meet different runs in their bucket."""
    bucket = Window.partitionBy("bucket")
    rank = F.row_number().over(Window.partitionBy("bucket", "whole").orderBy("key", "at"))
    return (runs.withColumns({"n": F.count("*").over(bucket), "low": F.min("whole").over(bucket), "high": F.max("whole").over(bucket)})
            .where("n > 1").withColumn("repeated", rank > 1).where("repeated or low <> high").select("key", "at", "repeated"))


def _undecided(found: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each undecided stretch, and where its sample lies in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (packed, runs) in enumerate(zip(batch.column(1), batch.column(2))):
                text = unpack_text(packed.as_py())
                for at in runs.values.to_numpy():
                    start, count = int(at // START), int(at % INTO)
                    part = text[start:start + count - 1 + length]
                    raw = np.frombuffer(part, np.uint8)
                    rows.append((i, start, int(sample_stretches(raw, np.array([0, len(raw)]), length)[2][0]), part))
            doc, *made = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *(pa.array(x, t) for x, t in zip(made, (pa.int64(), pa.int64(), pa.binary())))],
                                             names=["key", "first", "sample", "part"])

    listed = found.where("not repeated").groupBy("key").agg(F.collect_list("at").alias("runs"))
    kind = found.schema["key"].dataType.simpleString()
    return (texts.select("key", "packed").join(listed, "key").select("key", "packed", "runs")
            .mapInArrow(run, f"key {kind}, first long, sample long, part binary"))


def _finer(parts: DataFrame, length: int) -> DataFrame:
    """Cut stretches into runs of at most ``FINE`` starts, at fixed distances from the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 3):
                raw, bounds = text_bytes(batch.column(3))
                sums = _prefix_sums(raw)
                count = np.diff(bounds) - length + 1
                row = np.repeat(np.arange(len(count)), count)
                into = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                sample = batch.column(2).to_numpy()[row]
                band = (sample - into) // FINE
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(band, prepend=-1 << 40) != 0))
                size = np.diff(np.append(new, len(row)))
                row, into, core = row[new], into[new], (sample - band * FINE)[new]
                start = bounds[row] + into
                # The bytes that all strings of a full run have in common name the bucket.
                made = (_hashes(sums, bounds[row] + core, bounds[row] + core - FINE + 1 + length), _hashes(sums, start, start + size - 1 + length),
                        (batch.column(1).to_numpy()[row] + into) * START + into * INTO + size)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(x.view(np.int64)) for x in made)],
                                                 names=["key", *_table(RUNS)])

    return parts.mapInArrow(run, f"key {parts.schema['key'].dataType.simpleString()}, {RUNS}")


def _single(found: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """A row for each string of the runs that are still undecided."""
    into = F.floor(F.col("at") % START / INTO)
    open_ = found.where("not repeated").select("key", "at", into.alias("into"), (F.floor(F.col("at") / START) - into).alias("first"))
    one = F.explode(F.sequence(F.lit(0), (F.col("at") % INTO - 1).cast("int")))
    strings = open_.join(parts, ["key", "first"]).select("key", "first", "into", "part", one.alias("i"))
    text = F.col("part").substr((F.col("into") + F.col("i") + 1).cast("int"), F.lit(length))
    return strings.select("key", F.xxhash64(text).alias("bucket"), F.xxhash64(F.lit(1), text).alias("whole"),
                          ((F.col("first") + F.col("into") + F.col("i")) * START + 1).alias("at"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that starts earlier as well.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one.  Strings are those of the input, may overlap, and never
    span two documents.  Returns the columns of ``docs`` without ``text``, and
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``remaining`` (bytes); columns
    of these names are replaced.  A null text counts as empty.  Rows that
    agree in id and text count as one document; rows that share an id only are
    ordered by a hash of the text.
    """
    if length < SEED + FINE:
        raise ValueError(f"length must be at least {SEED + FINE}")
    made = ["n_bytes", "n_removed", "n_spans", "remaining"]
    others = F.struct(*[c for c in docs.columns if c not in ("text", *made)]).alias("others")
    keyed = in_small_batches(docs).select(document_key(docs).alias("key"), "text", others)
    texts = keyed.withColumn("packed", pack_text("text")).drop("text")

    def each_once(rows: DataFrame) -> DataFrame:
        """Rows of one key are one document, which must not count as a repeat of itself."""
        return rows.dropDuplicates(["key"]) if rows.schema["key"].dataType != docs.schema["doc_id"].dataType else rows

    coarse = materialize(_sorted_buckets(_coarse(each_once(keyed.select("key", "text")), length)))
    parts = materialize(_undecided(coarse, each_once(texts.select("key", "packed")), length))
    fine = materialize(_sorted_buckets(_finer(parts, length)))
    single = _sorted_buckets(_single(fine, parts, length))
    repeats = coarse.unionByName(fine).unionByName(single).where("repeated").groupBy("key").agg(F.collect_list("at").alias("runs"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, remaining binary")
    def cut(data: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(data, runs):
            text = unpack_text(text)
            edges = np.zeros(len(text) + 1, np.int32)
            if at is not None and len(at):
                at = np.asarray(at, np.int64)
                np.add.at(edges, at // START, 1)
                np.add.at(edges, at // START + at % INTO - 1 + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=made)

    return texts.join(repeats, "key", "left").select("others", cut("packed", "runs").alias("cut")).select("others.*", "cut.*")
