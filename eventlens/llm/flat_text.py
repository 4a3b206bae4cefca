"""Whole batches of texts as one byte array: words, shingles and hashes without a loop per text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)


def slices(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``column`` in runs of rows of about ``most_bytes``: first row, end row, their bytes, text bounds.

    Nulls read as empty texts. A longer text makes a run of its own.
    """
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the 64-bit hash of ``data[start:end]`` for arrays of starts and ends."""
    size = 1 << max(18, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), size)
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with the letters A to Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, bounds: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, ...]:
    """Start, end and text number of every word, a run of bytes that ``is_gap`` does not mark."""
    inside = np.concatenate([~is_gap[data], [False]])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(bounds, start, "right") - 1


def shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of every text, A-Z in lower case, and their text numbers.

    A text of fewer words gives one hash, of all its words; one without words gives none. Sorted
    by text and hash, without repeats.
    """
    start, end, text = words(data, bounds)
    word = range_hasher(lower_ascii(data))(start, end)
    per_text = np.bincount(text, minlength=len(bounds) - 1)
    first = np.cumsum(per_text) - per_text
    found, owner = [], []
    for length in range(1, width + 1):
        if length == width:
            at = np.flatnonzero(text[: max(0, len(text) - width + 1)] == text[width - 1 :]) if len(text) >= width else first[:0]
        else:
            at = first[per_text == length]
        value = np.full(len(at), length, np.uint64)
        for i in range(length):
            value = mix(value * np.uint64(_BASE) + word[at + i])
        found.append(value)
        owner.append(text[at])
    values, texts = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return values[new], texts[new]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most_bytes: int = 0) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut anew so that no group is split; small ones are put together.

    Memory holds one group, or groups of about ``most_bytes``, whichever is more.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and size >= most_bytes:
            same = int(np.argmax(np.append(keys != held[-1].column(key)[-1].as_py(), True)))
            if same < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, size, batch, keys = [], 0, batch.slice(same), keys[same:]
        while batch.nbytes > 2 * most_bytes > 0 and not held:
            rows = max(1, batch.num_rows * most_bytes // batch.nbytes)
            cut = int(np.searchsorted(keys, keys[rows - 1], "right"))
            if cut >= len(keys):
                break
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch, keys = batch.slice(cut), keys[cut:]
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)
