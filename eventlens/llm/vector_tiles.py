"""Vectors dealt out in tiles, so that a set of queries meets all rows of a table block by block.

A tile is one block of queries and one block of rows. Blocks have a largest size, so the memory of a
task is bounded however large either side is, and no task ever sees a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import flat_text
from eventlens.session import checkpointed

#: Most vector components of either side that a task holds.
BLOCK_COMPONENTS = 1 << 22


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, **more: Column) -> DataFrame:
    """``row`` (unique), ``id``, ``vector`` and the columns ``more`` of the rows with a finite vector.

    Rows whose vector is null or has a null, NaN or infinite component are left out. Shorter vectors
    get zeros up to the longest one's length. The result is stored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = checkpointed(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.when(finite, vector).alias("vector"), *(c.alias(name) for name, c in more.items())).filter("vector IS NOT NULL"), "vectors")
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    return kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))))


def tiles(queries: DataFrame, rows: DataFrame, least_rows: int) -> DataFrame:
    """Both tables' rows with ``tile`` and ``is_query``; each query shares one tile with each of ``rows``.

    ``rows`` are cut into up to 64 blocks of ``least_rows`` or more, and into more only where blocks
    would exceed ``BLOCK_COMPONENTS``. Columns that one side lacks are null there.
    """
    n_rows, length = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    most = max(1, BLOCK_COMPONENTS // max(1, length or 0))
    across = max(1, min(64, n_rows // least_rows), -(-n_rows // most))
    down = max(1, -(-queries.count() // most))
    block = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = queries.withColumns({"is_query": F.lit(True), "other": every(across)}).withColumn("tile", F.col("other") * down + block(down))
    met = rows.withColumns({"is_query": F.lit(False), "other": every(down)}).withColumn("tile", block(across) * down + F.col("other"))
    both = dealt.unionByName(met, allowMissingColumns=True).drop("other")
    return both.repartition(across * down, "tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The queries and the rows of each tile that has both."""
    for table in flat_text.whole_groups(batches, "tile", 1):
        tile = table.column("tile").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(tile)) + 1), len(tile)]
        for low, high in zip(edges[:-1], edges[1:]):
            part = table.slice(low, high - low)
            queries, rows = part.filter(part.column("is_query")), part.filter(pc.invert(part.column("is_query")))
            if len(queries) and len(rows):
                yield queries.combine_chunks(), rows.combine_chunks()


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of ``table``, one a row."""
    return pc.list_flatten(table.column("vector")).to_numpy().reshape(len(table), -1)


def first_copies(vectors: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Places of ``vectors`` without those that have ``most`` equal ones before them in ``order``.

    Where ties go to the first in order, a later copy can't be among the ``most`` best of anything.
    """
    content = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, max(1, vectors.shape[1]) * 8))).ravel() if vectors.size else np.zeros(len(vectors), "V1")
    kind = np.unique(content, return_inverse=True)[1]
    sorted_ = order[np.argsort(kind[order], kind="stable")]
    starts = np.searchsorted(kind[sorted_], np.arange(kind.max(initial=-1) + 1))
    return np.sort(sorted_[np.arange(len(sorted_)) - starts[kind[sorted_]] < most])
