"""Hard negatives: rows of another label that score almost as high as a row of the anchor's own.

Each half of the vectors has a codebook of its own, and a row lies in the cell of its two nearest
centres. No row of a cell can score higher than the scores of its centres and their radii allow, half
by half. For an anchor the cells are visited by that bound, highest first, from a heap that holds only
the next cells of the two sorted lists. The search ends as soon as no cell left can change the result,
which is therefore the same as if every row had been scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import stored
from eventlens.llm.vector_tiles import matrix, tiles, usable_vectors, whole_tiles
from eventlens.session import ship_package

CENTRES = 8
#: Rows that the codebooks are fitted to; all rows are indexed.
FITTED_ROWS = 10_000
_SCORED_TOGETHER = 4096


def fit_codebooks(vectors: np.ndarray, centres: int = CENTRES, rounds: int = 8) -> list[np.ndarray]:
    """Centres for the first and for the second half of ``vectors``, by k-means."""
    books = []
    for half in np.split(vectors, [vectors.shape[1] // 2], axis=1):
        book = half[np.linspace(0, len(half) - 1, min(centres, len(half))).astype(int)]
        for _ in range(rounds):
            near = _nearest(half, book)
            book = np.stack([half[near == i].mean(axis=0) if (near == i).any() else book[i] for i in range(len(book))])
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)


class MultiIndex:
    """Rows in the cells of two codebooks."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]) -> None:
        self.books, self.split = books, vectors.shape[1] // 2
        halves = np.split(vectors, [self.split], axis=1)
        near = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, own in zip(halves, books, near):
            radius = np.full(len(book), -np.inf)  # a centre without rows is never visited
            np.maximum.at(radius, own, np.linalg.norm(half - book[own], axis=1))
            self.radii.append(radius)
        cell = near[0] * len(books[1]) + near[1]
        self.rows = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.rows]
        self.starts = np.searchsorted(cell[self.rows], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows, their scores, and the most that any row not yet visited can score."""
        orders, bounds = [], []
        for half, book, radius in zip(np.split(anchor, [self.split]), self.books, self.radii):
            most = book @ half + np.where(radius >= 0, np.linalg.norm(half) * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-most)[: int((radius >= 0).sum())]
            orders.append(order.tolist())
            bounds.append(most[order].tolist())
        (first, second), (high, low) = orders, bounds
        heap = [(-high[0] - low[0], 0, 0)] if first and second else []
        held: list[tuple[int, int]] = []
        size = 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = first[i] * len(self.books[1]) + second[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                held.append((start, end))
                size += end - start
            if held and (size >= _SCORED_TOGETHER or not heap):
                scores = np.concatenate([self.vectors[a:b] @ anchor for a, b in held])
                yield np.concatenate([self.rows[a:b] for a, b in held]), scores, -heap[0][0] if heap else -np.inf
                held, size = [], 0


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; of equal ones the smaller id comes first."""
    if len(scores) > n:
        least = np.partition(scores, -n)[-n]
        among = np.flatnonzero(scores >= least)
        return among[np.lexsort((ids[among], -scores[among]))[:n]]
    return np.lexsort((ids, -scores))


def _positives(index: MultiIndex, anchor: np.ndarray, own: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``n`` best rows that ``own`` marks."""
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    for more, score, bound in index.visit(anchor):
        fits = own[more]
        rows, scores = np.append(rows, more[fits]), np.append(scores, score[fits])
        best = _best(scores, ids[rows], n)
        rows, scores = rows[best], scores[best]
        if len(rows) == n and scores[-1] > bound + 0.5:  # scores are whole numbers
            break
    return rows, scores


def _negatives(index: MultiIndex, anchor: np.ndarray, other: np.ndarray, ids: np.ndarray, positives: list[int], least: int, most: int, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each positive score the rows and scores of the ``n`` best rows in its window that ``other`` marks."""
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in positives]
    windows = [(-(-least * p // 100), most * p // 100) for p in positives]
    lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
    open_ = list(range(len(positives)))
    for more, score, bound in index.visit(anchor):
        fits = np.flatnonzero((score >= lowest) & (score <= highest))
        fits = fits[other[more[fits]]]
        more, score = more[fits], score[fits]
        for i in open_:
            inside = (score >= windows[i][0]) & (score <= windows[i][1])
            if inside.any():
                rows, scores = np.append(found[i][0], more[inside]), np.append(found[i][1], score[inside])
                best = _best(scores, ids[rows], n)
                found[i] = rows[best], scores[best]
        certain = lambda i: bound + 0.5 < windows[i][0] or (len(found[i][0]) == n and found[i][1][-1] > bound + 0.5)
        open_ = [i for i in open_ if not certain(i)]
        if not open_:
            break
    return found


def _ids(table: pa.Table) -> np.ndarray:
    """Ids that order ties; a null id comes last."""
    return table.column("id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()


def _search_positives(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], n: int) -> Iterator[pa.RecordBatch]:
    for anchors, rows in whole_tiles(batches):
        index, ids, labels, row = MultiIndex(matrix(rows), books), _ids(rows), rows.column("label").to_numpy(), rows.column("row").to_numpy()
        for own, label, anchor in zip(anchors.column("row").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors)):
            best, scores = _positives(index, anchor, (labels == label) & (row != own), ids, n)
            yield pa.record_batch({
                "row": np.full(len(best), own), "positive_row": row[best], "positive_id": rows.column("id").take(pa.array(best)).combine_chunks(),
                "positive_score": scores.astype(np.int64)})


def _search_negatives(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], least: int, most: int, n: int) -> Iterator[pa.RecordBatch]:
    for anchors, rows in whole_tiles(batches):
        index, ids, labels = MultiIndex(matrix(rows), books), _ids(rows), rows.column("label").to_numpy()
        for own, label, scores, anchor in zip(*(anchors.column(c).to_pylist() for c in ("row", "label", "positive_scores")), matrix(anchors)):
            found = _negatives(index, anchor, labels != label, ids, scores, least, most, n)
            best = np.concatenate([rows_ for rows_, _ in found])
            yield pa.record_batch({
                "row": np.full(len(best), own), "positive_score": np.repeat(np.array(scores, np.int64), [len(x) for x, _ in found]),
                "negative_id": rows.column("id").take(pa.array(best)).combine_chunks(),
                "negative_score": np.concatenate([s for _, s in found]).astype(np.int64)})


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    steps: int = 256, n_positives: int = 5, n_negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """Hard negatives for the rows on which ``anchors`` holds, for each of their best positives.

    Components count in whole steps of ``1 / steps``, rounded down, so that scores, inner products with
    the anchor, are whole numbers. An anchor's positives are the ``n_positives`` other rows of its label
    with the highest scores. A positive's negatives are the ``n_negatives`` highest among rows of other
    labels that score from ``least_percent`` to ``most_percent`` of it. Ties go to the smaller id, a null
    id comes last; each row counts by itself, also where ids or vectors repeat. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. Rows with a
    null label, or a vector that is null or has a null or non-finite component, take no part.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * steps)
    rows = usable_vectors(
        vectors.filter(F.col(label_col).isNotNull()).withColumn(vector_col, whole), id_col, vector_col,
        label=F.col(label_col).cast("long"), asks=F.coalesce(anchors, F.lit(False)))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)))
    asked, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    sample = rows.select("vector").orderBy(F.xxhash64("row")).limit(FITTED_ROWS).toPandas()["vector"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    books = fit_codebooks(np.stack(sample))

    ranked = lambda by, order: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    near = tiles(asked, rows, least_rows=8192).mapInArrow(
        lambda batches: _search_positives(batches, books, n_positives), "row long, positive_row long, positive_id long, positive_score long")
    best = [F.desc("positive_score"), F.asc_nulls_last("positive_id"), "positive_row"]
    positives = stored(near.withColumn("place", ranked(["row"], best)).filter(F.col("place") <= n_positives), "positives")
    windows = asked.join(positives.groupBy("row").agg(F.collect_set("positive_score").alias("positive_scores")), "row")
    found = tiles(windows, rows, least_rows=8192).mapInArrow(
        lambda batches: _search_negatives(batches, books, least_percent, most_percent, n_negatives),
        "row long, positive_score long, negative_id long, negative_score long")
    rank = ranked(["row", "positive_score"], [F.desc("negative_score"), F.asc_nulls_last("negative_id")])
    negatives = found.withColumn("rank", rank).filter(F.col("rank") <= n_negatives)
    return positives.join(negatives, ["row", "positive_score"]).join(asked.select("row", F.col("id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
