"""Nearest vectors and hard negatives against plain searches over all pairs, odd rows among them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.hard_negatives import MultiIndex, fit_codebooks, hard_negatives
from eventlens.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, id string, vector string, tile string, rank string, score string"


def vectors(spark, rows):
    """Rows of (id, vector, label); the other columns only have names that operators may use inside."""
    return spark.createDataFrame([(i, v, y, *"xxxxxx") for i, v, y in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_vectors():
    """Random and clustered vectors, copies, ties, a very long and a tiny one, and unusable ones."""
    rnd = np.random.default_rng(5)
    close = rnd.normal(size=6)
    rows = [(i, (rnd.normal(size=6) if i % 3 else close + rnd.normal(size=6) / 50).round(3).astype(np.float32).tolist(), i % 4) for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(60)]
    rows += [(2000, [1e6] * 6, 1), (2001, [1e-6] * 6, 1), (2005, [1.0, 2.0], 2), (2006, [0.0] * 6, 1), (None, rows[1][1], 1), (7, rows[7][1], 3)]
    return rows + [(2010, None, 1), (2015, [1.0, None] * 3, 1), (2020, [float("nan")] * 6, 1), (2025, [float("inf")] * 6, 1), (2030, rows[3][1], None)]


def usable(rows):
    whole = [(i, v + [0.0] * (6 - len(v)), y) for i, v, y in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    return whole, np.array([np.float64(np.float32(v)) for _, v, _ in whole])


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_nearest_vectors(spark, odd_vectors, monkeypatch, block):
    monkeypatch.setattr("eventlens.llm.vector_tiles.BLOCK_COMPONENTS", block)
    rows, x = usable(odd_vectors)
    want = []
    for a, (i, v, _) in enumerate(rows):
        if i is not None and i % 5 == 0 and any(v):
            near = sorted((-float((x[a] * x[b]).sum()), j is None, j or 0, j) for b, (j, w, _) in enumerate(rows) if b != a and any(w))
            want += [(i, rank, j, -s) for rank, (s, _, _, j) in enumerate(near[:20], 1)]
    got = nearest_vectors(vectors(spark, odd_vectors), F.col("vec_id") % 5 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(want)


def test_fewer_neighbours_than_asked_for(spark):
    few = vectors(spark, [(1, [1.0], 0), (2, [-1.0], 0), (3, [0.0], 0)])
    assert [tuple(r) for r in nearest_vectors(few, F.col("vec_id") == 1).collect()] == [(1, 1, 2, -1.0)]
    assert nearest_vectors(few.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(few.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block", [1 << 22, 300])
def test_hard_negatives(spark, odd_vectors, monkeypatch, block):
    monkeypatch.setattr("eventlens.llm.vector_tiles.BLOCK_COMPONENTS", block)
    rows, x = usable(odd_vectors)
    x, rows = np.floor(256 * x)[[y is not None for _, _, y in rows]], [r for r in rows if r[2] is not None]
    want = []
    for a, (i, _, y) in enumerate(rows):
        if i is None or i % 5:
            continue
        scored = sorted((-int(x[a] @ x[b]), j is None, j or 0, j, z) for b, (j, _, z) in enumerate(rows) if b != a)
        for p, _, _, positive, _ in [s for s in scored if s[4] == y][:5]:
            inside = [(n, j) for n, _, _, j, z in scored if z != y and 50 * -p <= 100 * -n <= 95 * -p]
            want += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:3], 1)]
    got = hard_negatives(vectors(spark, odd_vectors), F.col("vec_id") % 5 == 0).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert len(want) > 100 and sorted(map(key, got)) == sorted(map(key, want))


def test_cells_are_visited_by_falling_bounds():
    rnd = np.random.default_rng(1)
    x = np.repeat(rnd.normal(size=(30, 8)) * 100, 200, axis=0) + rnd.normal(size=(6000, 8))
    index = MultiIndex(x, fit_codebooks(x))
    seen = defaultdict(int)
    steps = list(index.visit(x[0]))
    for (rows, scores, bound), later in zip(steps, steps[1:]):
        assert later[1].max() <= bound and np.allclose(scores, x[rows] @ x[0])
    for rows, _, _ in steps:
        for row in rows:
            seen[row] += 1
    assert len(seen) == 6000 and set(seen.values()) == {1}
    best = next(i for i, (_, scores, _) in enumerate(steps) if scores.max() == max(s.max() for _, s, _ in steps))
    assert best < len(steps) / 2  # the search can end long before the last cell
