"""Hot keys: one bar repeated in thousands of files and one leg copied thousands of times."""

from __future__ import annotations

from datetime import datetime

import pytest

from eventlens.operators.enrich import enrich_events
from eventlens.operators.events import classify_legs
from eventlens.operators.hedges import SingleBenchmarkHedge
from eventlens.operators.stats import class_summary, flag_outliers
from eventlens.schemas import BARS_SCHEMA, LEGS_SCHEMA

DAYS = [2, 3, 4, 5, 8, 9, 10]
BAR_COPIES = 20_000
LEG_COPIES = 30_000


def d(day: int) -> datetime:
    return datetime(2020, 6, day)


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i, day in enumerate(DAYS):
        rows.append((1, i, d(day), "TICK", 100.0 + i, 101.0 + i, 1))
        rows.append((1, 100 + i, d(day), "QQQ", 200.0 + i, 201.0 + i, 1))
    # The exit bar of TICK and the entry bar of QQQ arrive again in thousands of later files,
    # restated; the first line in input order must still supply the prices.
    for k in range(BAR_COPIES):
        rows.append((2 + k, 0, d(10), "TICK", 1.0, 999.0, 1))
        rows.append((2 + k, 1, d(2), "QQQ", 1.0, 999.0, 1))
    legs = [(7, 2 + k, d(1), d(10), "TICK", "add", "adhoc", None) for k in range(LEG_COPIES)]
    legs.append((8, 2, d(3), d(9), "TICK", "del", "annual", None))
    return spark.createDataFrame(legs, LEGS_SCHEMA), spark.createDataFrame(rows, BARS_SCHEMA)


def test_copies_are_priced_alike_and_counted(skewed):
    legs, bars = skewed
    out = enrich_events(legs, bars, SingleBenchmarkHedge("QQQ"))
    values = out.groupBy(
        "delivery_id", "entry_open", "exit_close", "hedge_entry_open", "hedge_exit_close",
        "holding_period_trading_days", "excess_return",
    ).count().collect()
    by_delivery = {r.delivery_id: r for r in values}
    assert len(values) == 2
    hot = by_delivery[7]
    assert hot["count"] == LEG_COPIES
    assert (hot.entry_open, hot.exit_close) == (100.0, 107.0)
    assert (hot.hedge_entry_open, hot.hedge_exit_close) == (200.0, 207.0)
    assert hot.holding_period_trading_days == len(DAYS) + BAR_COPIES
    assert hot.excess_return == pytest.approx(0.07 - 0.035, rel=1e-12)
    other = by_delivery[8]
    assert other.holding_period_trading_days == 4 and other["count"] == 1


def test_summary_and_flags_over_a_hot_class(skewed):
    legs, bars = skewed
    enriched = enrich_events(classify_legs(legs), bars, SingleBenchmarkHedge("QQQ"))
    summary = {r.classification: r for r in class_summary(enriched).collect()}
    assert summary["adhoc_add"].event_count == LEG_COPIES
    assert summary["adhoc_add"].median_excess_return == pytest.approx(0.035, rel=1e-12)
    assert flag_outliers(enriched).where("is_outlier").count() == 0
