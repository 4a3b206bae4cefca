"""Enrichment of random legs against random bars equals a brute-force pricing of each leg."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from eventlens.operators.enrich import enrich_events
from eventlens.operators.hedges import NoHedge, SingleBenchmarkHedge
from eventlens.schemas import BARS_SCHEMA, LEGS_SCHEMA

START = datetime(2021, 3, 1)
SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "QQQ"]


def random_bars(rnd: random.Random):
    """Lines over 40 days: gaps, afternoon stamps, repeats (often restated), odd prices."""
    lines = []
    for delivery in range(1, 5):
        for symbol in SYMBOLS:
            for day in range(40):
                if rnd.random() < 0.35:
                    continue
                stamp = START + timedelta(days=day, hours=16 if rnd.random() < 0.1 else 0)
                price = rnd.choice([None, 0.0, -1.0] + [round(rnd.uniform(10, 20), 2)] * 12)
                close = rnd.choice([None, 0.0] + [round(rnd.uniform(10, 20), 2)] * 12)
                lines.append([delivery, stamp, symbol, price, close])
    rnd.shuffle(lines)
    rows = []
    per_file = {}
    for delivery, stamp, symbol, o, c in lines:
        n = per_file.get(delivery, 0)
        per_file[delivery] = n + 1
        rows.append((delivery, n, stamp, symbol, o, c, 1))
    return rows


def random_legs(rnd: random.Random):
    legs = []
    for i in range(160):
        ann = START + timedelta(days=rnd.randint(-5, 44), hours=rnd.choice([0, 0, 0, 9, 16]))
        eff = ann + timedelta(days=rnd.randint(-3, 12), hours=rnd.choice([0, 0, 9, 16]))
        ticker = rnd.choice(SYMBOLS[:-1] + ["ZZZ"])
        legs.append((7, i, ann, eff, ticker, rnd.choice(["add", "del"]), "adhoc", None))
    return legs + legs[:20]


def brute_force(legs, bars, hedge_symbol):
    def first_line(symbol, date):
        lines = [b for b in bars if b[3] == symbol and b[2] == date]
        return min(lines, key=lambda b: (b[0], b[1]))

    def ret(o, c):
        return None if o is None or c is None or o == 0 or c == 0 else (c - o) / o

    out = {}
    for key, ann, eff, ticker in ((leg[:2], leg[2], leg[3], leg[4]) for leg in legs):
        dates = sorted({b[2] for b in bars if b[3] == ticker})
        entry = next((d for d in dates if d > ann), None)
        exit_ = next((d for d in reversed(dates) if d <= eff), None)
        if entry is None or exit_ is None or exit_ < entry:
            out[key] = None
            continue
        e, x = first_line(ticker, entry), first_line(ticker, exit_)
        hold = sum(1 for b in bars if b[3] == ticker and entry <= b[2] <= exit_)
        stock = ret(e[4], x[5])
        first_day = None if e[4] is None or e[4] == 0 or e[5] is None else (e[5] - e[4]) / e[4]
        h_open = h_close = h_ret = None
        if hedge_symbol is None:
            h_ret = 0.0
        else:
            hd = sorted({b[2] for b in bars if b[3] == hedge_symbol})
            he = next((d for d in hd if d > ann), None)
            hx = next((d for d in reversed(hd) if d <= eff), None)
            if he is not None and hx is not None and hx >= he:
                h_open, h_close = first_line(hedge_symbol, he)[4], first_line(hedge_symbol, hx)[5]
                h_ret = ret(h_open, h_close)
        excess = None if stock is None or h_ret is None else stock - h_ret
        out[key] = (entry, exit_, e[4], x[5], h_open, h_close, hold, stock, h_ret, excess, first_day)
    return out


COLUMNS = ("entry_date", "exit_date", "entry_open", "exit_close", "hedge_entry_open", "hedge_exit_close",
           "holding_period_trading_days", "stock_return", "hedge_return", "excess_return", "first_day_return")


@pytest.mark.parametrize("seed,hedge_symbol", [(1, "QQQ"), (2, None), (3, "QQQ")])
def test_random_legs_match_brute_force(spark, seed, hedge_symbol):
    rnd = random.Random(seed)
    bars, legs = random_bars(rnd), random_legs(rnd)
    hedge = SingleBenchmarkHedge(hedge_symbol) if hedge_symbol else NoHedge()
    got = enrich_events(spark.createDataFrame(legs, LEGS_SCHEMA), spark.createDataFrame(bars, BARS_SCHEMA), hedge)
    rows = got.collect()
    assert len(rows) == len(legs)
    expected = brute_force(legs, bars, hedge_symbol)
    for r in rows:
        want = expected[(r.delivery_id, r.sheet_row)]
        have = tuple(r[c] for c in COLUMNS)
        if want is None:
            assert all(v is None for v in have), have
            continue
        for c, a, b in zip(COLUMNS, have, want):
            assert a == pytest.approx(b, rel=1e-12) if isinstance(b, float) else a == b, (c, a, b)
