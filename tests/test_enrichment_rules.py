"""Each pricing rule on bars of its own: a stock, a benchmark, one window and what the rule makes of it."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from eventlens.errors import DataQualityError
from eventlens.operators.enrich import enrich_events
from eventlens.operators.hedges import NoHedge, SingleBenchmarkHedge, get_hedge
from eventlens.schemas import BARS_SCHEMA, ENRICHMENT_COLUMNS, LEGS_SCHEMA


def at(days: float) -> datetime:
    """A moment so many days after the last midnight of 2009."""
    return datetime(2009, 12, 31) + timedelta(days=days)


def price(spark, windows, stock, benchmark=(), hedge=None):
    """Legs on KELP in ``windows``, priced with bars of (day, open, close) for KELP and for the benchmark REEF."""
    lines = [("KELP", *bar) for bar in stock] + [("REEF", *bar) for bar in benchmark]
    bars = spark.createDataFrame([(4, n, at(day), symbol, o, c, None) for n, (symbol, day, o, c) in enumerate(lines)], BARS_SCHEMA)
    legs = spark.createDataFrame([(3, n, at(a), at(e), ticker, "del", "", None) for n, (ticker, a, e) in enumerate(windows)], LEGS_SCHEMA)
    return [r.asDict() for r in enrich_events(legs, bars, hedge or SingleBenchmarkHedge("reef")).orderBy("sheet_row").collect()]


RULES = {
    "returns run from the first open to the last close": (
        (1, 3), [(2, 50.0, 49.0), (3, 51.0, 55.0)], [(2, 400.0, 1.0), (3, 1.0, 420.0)],
        {"stock_return": 0.10, "hedge_return": 0.05, "excess_return": 0.05, "first_day_return": -0.02, "holding_period_trading_days": 2}),
    "the day of the announcement is too early to enter": (
        (10, 14), [(10, 5.0, 5.0), (13, 8.0, 10.0)], [], {"entry_date": at(13), "entry_open": 8.0, "stock_return": 0.25}),
    "the effective day itself still counts": (
        (10, 14), [(12, 8.0, 8.0), (14, 1.0, 6.0), (15, 1.0, 99.0)], [], {"exit_date": at(14), "stock_return": -0.25}),
    "an old bar stands in for a missing one at the end": (
        (30, 300), [(31, 20.0, 20.0), (40, 20.0, 21.0)], [], {"exit_date": at(40), "exit_close": 21.0, "holding_period_trading_days": 2}),
    "entry may lie far behind the announcement": (
        (1, 900), [(800, 3.0, 6.0)], [], {"entry_date": at(800), "stock_return": 1.0, "first_day_return": 1.0, "holding_period_trading_days": 1}),
    "a bar later on the day of the announcement is an entry": (
        (20, 25), [(20.5, 7.0, 7.0), (21, 9.0, 14.0)], [], {"entry_date": at(20.5), "stock_return": 1.0}),
    "a bar later on the effective day is no exit": (
        (20, 25), [(24, 7.0, 14.0), (25.5, 9.0, 70.0)], [], {"exit_date": at(24), "stock_return": 1.0}),
    "the first line of a repeated bar has the price and every line counts": (
        (1, 5), [(2, 10.0, 10.0), (4, 10.0, 12.0), (4, 10.0, 77.0), (4, 66.0, 66.0)], [],
        {"exit_close": 12.0, "stock_return": 0.2, "holding_period_trading_days": 4}),
    "a zero close at the end leaves no return": (
        (1, 5), [(2, 10.0, 11.0), (4, 10.0, 0.0)], [], {"exit_close": 0.0, "stock_return": None, "first_day_return": 0.1}),
    "a zero close on the first day is a total loss of that day": (
        (1, 5), [(2, 10.0, 0.0), (4, 10.0, 15.0)], [], {"first_day_return": -1.0, "stock_return": 0.5}),
    "a missing open does not move the entry": (
        (1, 5), [(2, None, 11.0), (3, 10.0, 12.0)], [], {"entry_date": at(2), "entry_open": None, "stock_return": None, "first_day_return": None}),
    "an open that is no number is missing": (
        (1, 5), [(2, math.nan, 11.0), (3, 10.0, 12.0)], [], {"entry_date": at(2), "entry_open": None, "stock_return": None}),
    "the benchmark trades on days of its own": (
        (1, 9), [(2, 10.0, 10.0), (8, 10.0, 13.0)], [(1, 9.0, 9.0), (5, 40.0, 41.0), (9, 1.0, 44.0)],
        {"hedge_entry_open": 40.0, "hedge_exit_close": 44.0, "hedge_return": 0.1, "excess_return": 0.2}),
    "without a benchmark the stock keeps its columns": (
        (1, 9), [(2, 10.0, 13.0)], [(10, 1.0, 1.0)], {"stock_return": 0.3, "hedge_return": None, "hedge_entry_open": None, "excess_return": None}),
}


@pytest.mark.parametrize("rule", RULES)
def test_rule(spark, rule):
    window, stock, benchmark, expected = RULES[rule]
    (leg,) = price(spark, [("KELP", *window)], stock, benchmark)
    for column, value in expected.items():
        assert leg[column] == (pytest.approx(value, rel=1e-9) if isinstance(value, float) else value), column


@pytest.mark.parametrize("hedge", [None, NoHedge()])
def test_windows_without_a_bar_stay_empty(spark, hedge):
    windows = [("KELP", 4, 6), ("KELP", 7, 2), ("MOSS", 1, 9)]  # between bars, reversed, unknown ticker
    legs = price(spark, windows, [(3, 1.0, 2.0), (7, 3.0, 4.0)], [(5, 1.0, 1.0)], hedge)
    assert [leg[c] for leg in legs for c in ENRICHMENT_COLUMNS] == [None] * 3 * 11


def test_unhedged_legs_keep_the_stock_return(spark):
    (leg,) = price(spark, [("KELP", 1, 9)], [(2, 4.0, 7.0)], [(2, 1.0, 9.0)], NoHedge())
    assert (leg["excess_return"], leg["hedge_return"], leg["hedge_exit_close"]) == (0.75, 0.0, None)


def test_equal_legs_are_each_priced(spark):
    legs = price(spark, [("KELP", 1, 9)] * 3 + [("KELP", 2, 9)], [(2, 4.0, 7.0), (3, 7.0, 7.0)], hedge=NoHedge())
    assert [leg["excess_return"] for leg in legs] == [0.75, 0.75, 0.75, 0.0]


def test_no_legs_and_no_prices(spark):
    assert price(spark, [], [(2, 4.0, 7.0)]) == []
    legs, bars = spark.createDataFrame([], LEGS_SCHEMA), spark.createDataFrame([], BARS_SCHEMA)
    with pytest.raises(DataQualityError):
        enrich_events(legs, bars.drop("close"))


def test_hedge_names():
    assert isinstance(get_hedge("no_hedge"), NoHedge)
    assert get_hedge("single_benchmark", " ixew ").symbol == "IXEW"
    with pytest.raises(ValueError):
        get_hedge("beta_weighted")
