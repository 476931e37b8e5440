"""Stupid-backoff language-model scores of every document against the rest of the corpus.

N-gram counts are a table partitioned by hash.  To keep it small, a row does
not hold one n-gram but all that one slice of the corpus has in one hash
range: each slice counts its own n-grams first, so frequent ones make no
large group.  The ranges are summed, and each slice gets back how often the
other slices have its n-grams, which is never for most.  Scores are added up
per document.  Such rows never outnumber the n-grams.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.documents import stored
from convoy.llm.word_arrays import slices, windows, word_hashes

SLICE_BYTES = 8 << 20
RANGE_NGRAMS = 2_000_000
COUNTS = "part binary, range long, hashes binary, counts binary"
ELSEWHERE = "part binary, range long, elsewhere binary"
SCORES = "n_words long, log_score double, mean_log_score double"


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte and compressed: the many zero bytes lie together."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes())


def _values(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def _ngrams(words: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each word, for n = 1 to ``order``; 0 where a text has too few words before."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    found = []
    for n in range(1, order + 1):
        at = np.zeros(len(words), np.uint64)
        if len(words) >= n:
            at[n - 1:] = windows(words, n) | np.uint64(1)
        at[place < n - 1] = 0
        found.append(at)
    return found


def _sliced(docs: DataFrame) -> DataFrame:
    """Slices of about ``SLICE_BYTES`` of text: a name made from the content, the ids and texts packed, and the number of words."""
    import zstandard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, SLICE_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch)
                packed = zstandard.ZstdCompressor(level=3).compress(sink.getvalue())
                words = sum(len(word_hashes(b.column(1))[0]) for b in slices(batch, 1))
                yield pa.RecordBatch.from_arrays([pa.array([hashlib.md5(packed).digest()], pa.binary()), pa.array([packed], pa.binary()),
                                                  pa.array([words], pa.int64())], names=["part", "packed", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "part binary, packed binary, words long")


def _words(packed: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, word hashes and word bounds of a slice."""
    import zstandard

    batch = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(packed)).read_next_batch()
    made = [word_hashes(b.column(1)) for b in slices(batch, 1)]
    sizes = np.concatenate([np.diff(at) for _, at in made])
    return batch.column(0), np.concatenate([w for w, _ in made]), np.concatenate([[0], np.cumsum(sizes)])


def _distinct(words: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(np.concatenate(_ngrams(words, bounds, order)), return_counts=True)
    return (found[1:], counts[1:]) if len(found) and not found[0] else (found, counts)


def _in_others(ngrams: np.ndarray, text: np.ndarray, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often documents other than its own have the n-gram at each place.

    ``text`` numbers the document of each place; ``counts`` holds the corpus count of each n-gram of ``found``.
    """
    out = np.zeros(len(ngrams), np.int64)
    if len(ngrams):
        order = np.argsort(ngrams, kind="stable")
        sorted_, text = ngrams[order], text[order]
        # Equal n-grams of one document now stand together.
        starts = np.flatnonzero(np.append(True, (sorted_[1:] != sorted_[:-1]) | (text[1:] != text[:-1])))
        own = np.diff(starts, append=len(order))
        out[order] = np.repeat(counts[np.searchsorted(found, sorted_[starts])] - own, own)
        out[ngrams == 0] = 0
    return out


def score(docs: DataFrame, order: int = 2, backoff: float = 0.4) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (sum of natural logarithms) and ``mean_log_score`` of each document.

    A word's score is the share of its context's occurrences that it follows,
    counted over all other documents; where they never have the n-gram, the
    next shorter one counts, times ``backoff``.  Words that no other document
    has count as seen once.  Texts without words, or null, score 0 with a null
    mean.  Words are compared in lower case for A to Z.
    """
    parts = stored(_sliced(docs.withColumn("doc_id", F.col("doc_id").cast("long"))))
    total = parts.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    ranges = max(1, math.ceil(total * order / RANGE_NGRAMS))
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch.column(0), batch.column(1)):
                found, counts = _distinct(*_words(packed.as_py())[1:], order)
                cut = [0, *np.searchsorted(found, edges), len(found)]
                rows = [(part.as_py(), i, _planes(np.diff(found[a:b], prepend=np.uint64(0))), _planes(counts[a:b].astype(np.uint32)))
                        for i, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
                yield _batch(rows, COUNTS)

    def add(group: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_values(x.as_py(), np.uint64), dtype=np.uint64) for x in group["hashes"]]
        counts = np.concatenate([_values(x.as_py(), np.uint32) for x in group["counts"]])
        found, at = np.unique(np.concatenate(hashes), return_inverse=True)
        others = np.bincount(at, counts, len(found)).astype(np.uint64)[at] - counts
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        rows = [(p.as_py(), r.as_py(), _planes(t)) for p, r, t in zip(group["part"], group["range"], np.split(others, cuts))]
        return pa.Table.from_batches([_batch(rows, ELSEWHERE)])

    def sum_up(part: pa.Table, elsewhere: pa.Table) -> pa.Table:
        rows = []
        for packed in part["packed"]:
            ids, words, bounds = _words(packed.as_py())
            found, counted = _distinct(words, bounds, order)
            # Equal slices have one name, and then each range comes once for each of them.
            by_range = dict(zip(elsewhere["range"].to_pylist(), elsewhere["elsewhere"]))
            if len(found):
                counted = counted + np.concatenate([_values(by_range[r].as_py(), np.uint64) for r in sorted(by_range)]).astype(np.int64)
            size = np.repeat(np.diff(bounds), np.diff(bounds))
            logs = np.zeros(len(words))
            open_, context, weight = np.ones(len(words), bool), None, 0.0
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            others = [_in_others(ngrams, text, found, counted) for ngrams in _ngrams(words, bounds, order)]
            for n in range(order, 0, -1):
                seen = open_ & (others[n - 1] > 0)
                if n > 1:
                    context = np.append(0, others[n - 2][:-1])
                    seen &= context > 0
                else:
                    context = np.maximum(total - size, 1)
                logs[seen] = weight + np.log(others[n - 1][seen] / context[seen])
                open_ &= ~seen
                weight += math.log(backoff)
            logs[open_] = weight - math.log(backoff) - np.log(np.maximum(total - size, 1)[open_])
            for doc, a, b in zip(ids.to_pylist(), bounds, bounds[1:]):
                score = float(logs[a:b].sum())
                rows.append((doc, int(b - a), score, score / int(b - a) if b > a else None))
        return pa.Table.from_batches([_batch(rows, f"doc_id long, {SCORES}")])

    sums = stored(parts.mapInArrow(count, COUNTS).groupBy("range").applyInArrow(add, ELSEWHERE))
    return (parts.select("part", "packed").groupBy("part").cogroup(sums.groupBy("part"))
            .applyInArrow(sum_up, f"doc_id long, {SCORES}"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])
