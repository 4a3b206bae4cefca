"""The nearest vectors by inner product, found by multiplying blocks of 8-bit codes.

Every vector is rounded to whole steps from -127 to 127 of a length of its own. The product of two
blocks of such codes gives all inner products at once, each off by no more than the rounding errors
allow. Only pairs that may still be among a query's best are computed in full, and a heap for each
query keeps the best of them. So the result is exact, as if every pair had been computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop, merge
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vector_tiles import first_copies, matrix, tiles, usable_vectors, whole_tiles
from eventlens.session import ship_package

_QUERIES, _ROWS = 512, 2048


class _Codes:
    """Vectors as 8-bit codes: ``codes * step`` strays from each vector by ``error`` at most."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.step = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        self.codes = np.rint(vectors / self.step[:, None]).astype(np.int8)
        self.length = np.linalg.norm(vectors, axis=1)
        self.error = np.linalg.norm(vectors - self.codes * self.step[:, None], axis=1)


def best_of_tile(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, order: np.ndarray, k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query the ``k`` largest inner products with ``rows``, as a heap of (product, -place in order, row).

    ``own`` is a query's own row, which is left out, or -1. ``order`` has each row's place among ties.
    """
    longest_first = np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")  # so that the errors of a block are alike
    rows, order = rows[longest_first], order[longest_first]
    own = np.where(own >= 0, np.argsort(longest_first)[own], -1)
    left, right = _Codes(queries), _Codes(rows)
    # Sums of products of codes are whole numbers, which 32-bit floats hold up to 2 ** 24.
    kind = np.float32 if 127 * 127 * rows.shape[1] < 1 << 24 else np.float64
    for low in range(0, len(queries), _QUERIES):
        part = slice(low, low + _QUERIES)
        heaps: list[list] = [[] for _ in queries[part]]
        floor = np.full(len(heaps), -np.inf)
        codes = left.codes[part].astype(kind)
        for start in range(0, len(rows), _ROWS):
            block = slice(start, start + _ROWS)
            unit = right.step[block].max()
            about = (codes @ right.codes[block].astype(kind).T) * (right.step[block] / unit).astype(kind)
            slack = left.error[part] * right.length[block].max() + (left.length[part] + left.error[part]) * right.error[block].max()
            slack += 1e-5 * left.length[part] * right.length[block].max()  # what 32-bit floats lose
            scale = left.step[part] * unit
            if start == 0 and about.shape[1] > k:  # one more than wanted, as a query may meet itself
                floor = np.partition(about, -k - 1, axis=1)[:, -k - 1] * scale - slack
            query, row = np.nonzero(about >= ((floor - slack) / scale).astype(kind)[:, None])
            row = row + start
            apart = row != own[part][query]
            query, row = query[apart], row[apart]
            product = (queries[part][query] * rows[row]).sum(axis=1)
            first = np.lexsort((order[row], -product, query))
            query, row, product = query[first], row[first], product[first]
            ahead = np.arange(len(query)) - np.searchsorted(query, query) < k
            for q, r, p in zip(query[ahead].tolist(), row[ahead].tolist(), product[ahead].tolist()):
                entry = (p, -int(order[r]), int(longest_first[r]))
                if len(heaps[q]) < k:
                    heappush(heaps[q], entry)
                else:
                    heappushpop(heaps[q], entry)
            full = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
            floor = np.maximum(floor, full)
        yield from heaps


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for queries, rows in whole_tiles(batches):
        ids = rows.column("id").to_pylist()
        order = np.empty(len(ids), np.int64)
        order[sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i], i))] = np.arange(len(ids))
        vectors = matrix(rows)
        kept = first_copies(vectors, np.argsort(order), k + 1)
        place = {row: i for i, row in enumerate(rows.column("row").to_numpy()[kept].tolist())}
        own = np.array([place.get(row, -1) for row in queries.column("row").to_pylist()])
        found = [sorted(heap, reverse=True) for heap in best_of_tile(matrix(queries), vectors[kept], own, order[kept], k)]
        yield pa.record_batch({
            "row": queries.column("row").chunk(0), "query_id": queries.column("id").chunk(0),
            "ids": pa.array([[ids[kept[i]] for _, _, i in heap] for heap in found], pa.list_(pa.int64())),
            "scores": pa.array([[p for p, _, _ in heap] for heap in found], pa.list_(pa.float64()))})


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each query from the best of its tiles; the rows of a query follow each other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    found: list[tuple] = []
    for _, parts in groupby(rows, key=lambda row: row["row"]):
        parts = list(parts)
        lists = [[(-score, i is None, i) for score, i in zip(part["scores"], part["ids"])] for part in parts]
        best = islice(merge(*lists, key=lambda x: (x[0], x[1], x[2] or 0)), k)
        found += [(parts[0]["query_id"], rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
        if len(found) > 50_000:
            yield _ranked(found)
            found = []
    yield _ranked(found)


def _ranked(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((), (), (), ())
    kinds = {"query_id": pa.int64(), "rank": pa.int32(), "id": pa.int64(), "score": pa.float64()}
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=list(kinds))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row on which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id as ``id_col`` and ``score``, the inner
    product in double precision. Of equal scores the smaller id comes first, a null id last. A query
    is no neighbour of itself, but rows that repeat its id or vector are. Fewer than ``k`` other rows
    are all returned. Vectors that are null, zero, or hold a null or non-finite component take no part,
    neither as queries; shorter vectors count as filled up with zeros. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = usable_vectors(vectors, id_col, vector_col, asks=F.coalesce(queries, F.lit(False))).filter(F.exists("vector", lambda x: x != 0))
    found = tiles(rows.filter("asks").drop("asks"), rows.drop("asks"), least_rows=2048).mapInArrow(
        lambda batches: _search(batches, k), "row long, query_id long, ids array<long>, scores array<double>")
    return found.repartition("row").sortWithinPartitions("row").mapInArrow(
        lambda batches: _merge(batches, k), "query_id long, rank int, id long, score double").withColumnRenamed("id", id_col)
