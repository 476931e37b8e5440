"""SentencePiece encoding through a table of distinct words.

No piece of the vocabulary holds a space marker after another character, so
no piece spans the start of a marked word.  Each distinct marked word of a
batch is segmented once, and its ids are put back at each place it stands.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.word_arrays import slices

MARKER = "▁"


def piece_model(path: str | None = None) -> str:
    """Path of the model file; by default the one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class WordTableEncoder:
    """Encodes batches of texts exactly as the sentencepiece library encodes each text."""

    def __init__(self, path: str):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        names = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        if any(MARKER in n.lstrip(MARKER) for n in names):
            raise ValueError("pieces of this model cross word starts")

    def _distinct(self, words: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids and decoded text of marked words, each with its leading space."""
        # The library adds one marker itself, but not to an empty text.
        ids = self.pieces.encode([w[1:] for w in words], num_threads=1)
        alone = self.pieces.piece_to_id(MARKER)
        ids = [i if len(w) > 1 else [alone] for i, w in zip(ids, words)]
        return ids, [" " + t for t in self.pieces.decode(ids, num_threads=1)] if ids else []

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Ids (a list for each text) and decoded texts; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        marked = pc.binary_join_element_wise(nothing, pc.replace_substring(texts, MARKER, " "), space)
        _, offsets, data = marked.buffers()
        bounds = np.frombuffer(offsets, np.int64)[marked.offset:marked.offset + len(marked) + 1]
        raw = np.frombuffer(data, np.uint8)[:bounds[-1]] if len(marked) else np.zeros(0, np.uint8)
        starts = raw == 32
        starts[1:] &= raw[:-1] != 32
        starts[bounds[:-1]] = True
        at = np.append(np.flatnonzero(starts), len(raw))
        words = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), data])
        table = words.dictionary_encode()
        ids, decoded = self._distinct(table.dictionary.to_pylist())
        of_word = pa.array(ids, pa.large_list(pa.int32())).take(table.indices)
        first_word = np.searchsorted(at, bounds)
        # An empty text has no ids, although its marked form is one marker.
        lengths = np.diff(of_word.offsets.to_numpy())
        empty = np.diff(bounds) == 1
        keep = np.ones(len(lengths), bool)
        keep[first_word[:-1][empty]] = False
        flat = of_word.values.to_numpy()[np.repeat(keep, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths * keep)])[first_word]
        spoken = pa.array(decoded, pa.large_string()).take(table.indices)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first_word, pa.int64()), spoken), nothing)
        return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat, pa.int32())), pc.utf8_slice_codeunits(joined, 1)


def encode(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text",
           digests: bool = False) -> DataFrame:
    """Encode each text and decode it again.

    Returns ``key``, ``n_tokens``, and either ``ids`` with ``decoded`` or, with
    ``digests``, ``ids_sha256`` (of the decimal ids joined by commas) with
    ``decoded_sha256``.  Null and empty texts have no ids.
    """
    path = piece_model(model)
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTableEncoder(path)
        decimals = pa.array([str(i) for i in range(encoder.pieces.get_piece_size())], pa.large_string())
        comma = pa.scalar(",", pa.large_string())
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                ids, decoded = encoder.encode(batch.column(1))
                n = pc.list_value_length(ids).cast(pa.int64())
                if digests:
                    said = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, decimals.take(ids.values)), comma)
                    made = [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in c], pa.string()) for c in (said, decoded)]
                else:
                    made = [ids.cast(pa.list_(pa.int32())), decoded.cast(pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0), n, *made], names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, {columns}"
    names = [key, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    return docs.select(F.col(key), F.col(text).alias("_text")).mapInArrow(run, schema)
