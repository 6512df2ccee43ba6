"""64-bit hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text bytes hashed together; working memory is about fifty times this.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LIMIT = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of anything but ASCII white space), and where each text's begin.

    ``fold_case`` gives A-Z the hashes of a-z.  Null texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    offsets = offsets - low
    inside = _IN_WORD[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved to power 0.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[fold_case][data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, _LIMIT), len(data))
    return mix((sums[ends] - sums[begins]) * back[begins]), np.searchsorted(begins, offsets)


def chunks(batch: pa.RecordBatch, text_at: int = 1, size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of text, or one row."""
    sizes = np.nan_to_num(np.array(pa.compute.binary_length(batch.column(text_at)).to_numpy(zero_copy_only=False), dtype=float))
    part = (np.cumsum(sizes) // size).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
