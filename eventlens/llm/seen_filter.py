"""Two Bloom filters over a column of hashes: those seen once, and those seen again.

They let a job pass over rows that have no partner before it shuffles anything. No row is ever held
back wrongly. Each range of hashes has filters of its own, filled by one task that gets all hashes
of the range. Their size follows the number of distinct hashes, up to 64 MB in all; beyond
``MOST_HASHES`` filters of that size would hold back too little, so none are built and every row passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text

RANGES = 64
MOST_HASHES = 1 << 27
_MOST_BITS = 1 << 23
_PROBES = 4


def _range(hashes: np.ndarray) -> np.ndarray:
    return (flat_text.mix(hashes.view(np.uint64)) >> np.uint64(58)).astype(np.int32)


def _places(hashes: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte and bit of ``hashes`` in the filter of their range, for each probe."""
    value = flat_text.mix(hashes.view(np.uint64))
    step = (value >> np.uint64(24)) | np.uint64(1)
    for i in range(_PROBES):
        at = (value + np.uint64(i) * step) & np.uint64(bits - 1)
        yield at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each batch with their range, so that a frequent one is sent once a batch."""
    for batch in batches:
        hashes, times = np.unique(batch.column("hash").to_numpy(), return_counts=True)
        yield pa.record_batch({"range": _range(hashes), "hash": hashes, "again": times > 1})


def _fill(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        ranges, hashes = batch.column("range").to_numpy(), batch.column("hash").to_numpy()
        known = batch.column("again").to_numpy(zero_copy_only=False)
        for part in np.unique(ranges).tolist():
            once, twice = filters.setdefault(part, (np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)))
            # A batch may bring a hash from several tasks.
            own, first, times = np.unique(hashes[ranges == part], return_index=True, return_counts=True)
            again = known[ranges == part][first] | (times > 1)
            again |= np.logical_and.reduce([once[byte] & bit != 0 for byte, bit in _places(own, bits)])
            for filled, values in ((once, own), (twice, own[again])):
                for byte, bit in _places(values, bits):
                    np.bitwise_or.at(filled, byte, bit)
    for part, (once, twice) in filters.items():
        yield pa.record_batch({
            "range": pa.array([part], pa.int32()), "once": pa.array([once.tobytes()], pa.binary()), "twice": pa.array([twice.tobytes()], pa.binary())})


class Seen:
    """Tells which hashes may be in a column of hashes; without filters, all may be."""

    def __init__(self, filters: Broadcast | None, bits: int) -> None:
        self.filters, self.bits = filters, bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if self.filters is None:
            return np.ones(len(hashes), bool)
        filters = np.frombuffer(self.filters.value, np.uint8)
        begin = _range(hashes).astype(np.uint64) * np.uint64(self.bits // 8)
        return np.logical_and.reduce([filters[begin + byte] & bit != 0 for byte, bit in _places(hashes, self.bits)])

    def __call__(self, column: str) -> Column:
        """The same as a Spark condition on ``column``."""
        if self.filters is None:
            return F.lit(True)
        return F.pandas_udf(lambda hashes: pd.Series(self.has(hashes.to_numpy())), "boolean")(column)


def seen(hashes: DataFrame, again: bool) -> Seen:
    """A filter of the only column of ``hashes``; ``again`` leaves out those that occur just once.

    ``hashes`` is read twice and should be a stored table.
    """
    hashes = hashes.toDF("hash")
    distinct = hashes.agg(F.approx_count_distinct("hash")).first()[0]
    if distinct > MOST_HASHES:
        return Seen(None, 0)
    bits = min(_MOST_BITS, 1 << max(12, (16 * distinct // RANGES).bit_length()))
    filled = hashes.mapInArrow(_distinct, "range int, hash long, again boolean").repartition(RANGES, "range").mapInArrow(
        lambda batches: _fill(batches, bits), "range int, once binary, twice binary")
    parts = {r[0]: bytes(r[1]) for r in filled.select("range", "twice" if again else "once").collect()}
    empty = bytes(bits // 8)
    return Seen(hashes.sparkSession.sparkContext.broadcast(b"".join(parts.get(i, empty) for i in range(RANGES))), bits)
