"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlens import jobs
from tests.compare import duckdb_result
from eventlens.jobs_sql import ENRICH_EVENTS, BARS_PROFILE


def _rank_bounds(sorted_values, p, slack=0.01):
    n = len(sorted_values)
    lo = max(1, math.floor((p - slack) * n))
    hi = min(n, math.ceil((p + slack) * n))
    return sorted_values[lo - 1], sorted_values[hi - 1]


@pytest.fixture(scope="module")
def exact(data_root):
    data_dir = f"{data_root}/sf0.01"
    return data_dir, duckdb_result(data_dir, ENRICH_EVENTS)


def test_class_summary_approx_median_rank_error(spark, exact):
    data_dir, enriched = exact
    got = {r.classification: r for r in jobs.class_summary_approx(spark, data_dir).collect()}
    exact_rows = {r.classification: r for r in jobs.class_summary(spark, data_dir).collect()}
    assert set(got) == set(exact_rows)
    for cls, r in got.items():
        xs = np.sort(enriched.loc[enriched.classification == cls, "excess_return"].dropna().to_numpy())
        lo, hi = _rank_bounds(xs, 0.5)
        assert lo <= r.median_excess_return <= hi and r.median_excess_return in set(xs)
        assert r.event_count == exact_rows[cls].event_count
        assert r.mean_excess_return == pytest.approx(exact_rows[cls].mean_excess_return, rel=1e-9)


def test_return_quartiles_approx_rank_error(spark, exact):
    data_dir, enriched = exact
    (r,) = jobs.return_quartiles_approx(spark, data_dir).collect()
    xs = np.sort(enriched["excess_return"].dropna().to_numpy())
    assert r.n == len(xs) and r.min == xs[0] and r.max == xs[-1]
    for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
        lo, hi = _rank_bounds(xs, p)
        assert lo <= v <= hi
    assert r.q25 <= r.median <= r.q75


def test_symbol_count_approx_is_close(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    (r,) = jobs.symbol_count_approx(spark, data_dir).collect()
    (e,) = duckdb_result(data_dir, BARS_PROFILE).itertuples(index=False)
    assert r.bar_rows == e.bar_rows and r.first_date == e.first_date and r.last_date == e.last_date
    tolerance = max(0.02 * e.symbols, 1) if e.symbols < 1000 else 0.05 * e.symbols
    assert abs(r.symbols_approx - e.symbols) <= tolerance
