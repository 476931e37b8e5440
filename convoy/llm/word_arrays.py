"""Words of many texts as arrays of 64-bit hashes, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
CHUNK = 1 << 19
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
# Space and the control characters 0x09 to 0x0D separate words.
IN_WORD = np.ones(256, bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """factor ** 0 .. factor ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(factor)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK), factor, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= 8 * CHUNK:  # one very long text doesn't stay in memory
            _powers[factor] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each begins (one more for the end); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: int, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, and the number of words before each text (one more for the end)."""
    hashes, _, before = measured_words(texts, LOWER, IN_WORD)
    return hashes, before


def unspaced(raw: np.ndarray) -> np.ndarray:
    """Where a character of a script written without spaces begins: Thai to Tibetan, Burmese, Khmer, kana and Chinese; each takes three bytes."""
    second = np.append(raw[1:], np.uint8(0))
    return ((raw >= 0xE3) & (raw <= 0xE9)) | ((raw == 0xE0) & (second >= 0xB8)) | ((raw == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F)))


def measured_words(texts: pa.Array, fold: np.ndarray, in_word: np.ndarray, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length in bytes of each word, and the number of words before each text.

    ``fold`` maps bytes to those that are compared; ``in_word`` tells which bytes belong to words.
    With ``characters``, lengths are in characters, and each character of a
    script written without spaces is a word.
    """
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = in_word[raw]
    first, last = inside.copy(), inside.copy()
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    cut = np.zeros(len(raw), bool)
    cut[edges] = True
    beyond_ascii = characters and raw.max() > 127
    if beyond_ascii:
        alone = np.flatnonzero(unspaced(raw))
        cut[alone] = True
        cut[alone[alone + 3 < len(raw)] + 3] = True
    first[1:] &= ~inside[:-1] | cut[1:]
    last[:-1] &= ~inside[1:] | cut[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((fold[raw].astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * powers(INVERSE, len(raw))[begins])
    before = np.searchsorted(begins, bounds)
    if beyond_ascii:
        letters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
        return hashes, letters[ends] - letters[begins], before
    return hashes, ends - begins, before


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words of one text."""
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = (total + hashes[i:len(hashes) - n + 1 + i]) * np.uint64(FACTOR)
    return mix(total)
