"""Strategy and revision jobs against plain Python over the priced legs, odd rows included."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from eventlens import jobs, research
from tests.test_research import Sample, key, sample


def gain(prices, opened, closed):
    o, c = prices[opened][0], prices[closed][1]
    return (c - o) / o if o and c else None


def excess(prices, ticker, after, until):
    """Excess return over QQQ between two times, and the exit date."""
    found = []
    for symbol in (ticker, "QQQ"):
        days = sorted(d for d in prices.get(symbol, ()) if after < d <= until)
        found.append((gain(prices[symbol], days[0], days[-1]), days[-1]) if days else (None, None))
    (own, last), (hedge, _) = found
    return (None if own is None or hedge is None else own - hedge), last


def same(got, want):
    assert got.keys() == want.keys() and want
    for k, row in want.items():
        for x, y in zip(got[k], row, strict=True):
            assert x == (pytest.approx(y, abs=1e-9) if isinstance(y, float) else y), k


def test_window_search(spark, sample):
    groups = defaultdict(list)
    for r in sample.legs:
        for a in range(8) if r.eff_date > r.ann_date else ():
            for b in (-7, 0, 7, 14, 21, 28):
                until = r.eff_date + timedelta(days=b)
                value, last = excess(sample.prices, r.ticker, r.ann_date + timedelta(days=a), until)
                if value is not None:
                    groups[r.classification, a, b].append((value, until - last > timedelta(days=7)))
    want = {k: (len(v), mean(x for x, _ in v), median(x for x, _ in v), mean(x > 0 for x, _ in v), sum(s for _, s in v)) for k, v in groups.items()}
    same({tuple(r[:3]): r[3:] for r in research.window_search(spark, sample.folder).collect()}, want)


def test_strategy_backtest(spark, sample):
    kept = {key(r) for r in research.corrected_event_study(spark, sample.folder).collect()}
    positions, done = defaultdict(list), set()
    for r in sample.measurable:
        if key(r) in kept - done and min(r.entry_open, r.exit_close, r.hedge_entry_open, r.hedge_exit_close) >= 0:
            done.add(key(r))
            values = {}
            for d in sample.inside(r.ticker, r.ann_date, r.exit_date):
                close, hedge = sample.prices[r.ticker][d][1], sample.inside("QQQ", r.ann_date, d)
                hedge_close = sample.prices["QQQ"][hedge[-1]][1] if hedge else None
                if (close or 0) > 0 and (hedge_close or 0) > 0:
                    values[d.date()] = close / r.entry_open - hedge_close / r.hedge_entry_open
            values[r.exit_date.date()] = r.excess_return
            positions[r.classification].append((r.entry_date.date(), r.exit_date.date(), values))
    want = {}
    for name, mine in positions.items():
        profits = defaultdict(float)
        for *_, values in mine:
            before = 0.0
            for d in sorted(values):
                profits[d] += values[d] - before
                before = values[d]
        running = peak = 0.0
        for d in sorted(profits):
            running += profits[d]
            peak = max(peak, running)
            want[name, d] = (sum(a <= d <= b for a, b, _ in mine), profits[d], running, peak - running)
    same({tuple(r[:2]): r[2:] for r in research.strategy_backtest(spark, sample.folder).collect()}, want)


def test_placebo_test(spark, sample):
    daily = defaultdict(dict)
    for symbol, prices in sample.prices.items():
        for d in sorted(prices):
            first = daily[symbol].get(d.date(), prices[d])
            daily[symbol][d.date()] = (first[0], prices[d][1])
    groups = defaultdict(list)
    for r in sample.measurable:
        entry, exit_, values = r.entry_date.date(), r.exit_date.date(), []
        for start in daily[r.ticker]:
            end = start + (exit_ - entry)
            if (entry - start).days % 7 == 0 and end < entry:
                prices = [daily[s].get(d, (None, None))[i] for s in (r.ticker, "QQQ") for i, d in enumerate((start, end))]
                if all(p is not None and p > 0 for p in prices):
                    values.append((prices[1] - prices[0]) / prices[0] - (prices[3] - prices[2]) / prices[2])
        if values:
            groups[r.classification].append((len(values), r.excess_return, mean(values), mean(v < r.excess_return for v in values)))
    want = {(k,): (len(v), sum(x[0] for x in v), *(mean(x[i] for x in v) for i in (1, 2, 3))) for k, v in groups.items()}
    same({tuple(r[:1]): r[1:] for r in research.placebo_test(spark, sample.folder).collect()}, want)


def test_trade_pressure(spark, sample):
    lines = {}
    for r in jobs.load_bars_job(spark, sample.folder).collect():
        at = (r.symbol, r.date)
        if at not in lines or (r.delivery_id, r.row_in_file) < lines[at][0]:
            lines[at] = ((r.delivery_id, r.row_in_file), r.close, r.volume)
    turnover = defaultdict(list)
    for (symbol, date), (_, close, volume) in sorted(((k, v) for k, v in lines.items() if k[0] is not None), key=lambda x: x[0]):
        if (close or 0) > 0 and (volume or 0) > 0:
            turnover[symbol].append((date, close * volume))
    pressed = defaultdict(list)
    for r in sample.measurable:
        dates = turnover[r.ticker]
        latest = dates[: bisect.bisect_right(dates, r.ann_date, key=lambda x: x[0])][-20:]
        if (r.trade_est_mm or 0) > 0 and len(latest) == 20:
            pressed[r.action].append((r.trade_est_mm * 1e6 / mean(x for _, x in latest), r.excess_return))
    groups = defaultdict(list)
    for action, legs in pressed.items():
        for p, value in legs:
            groups[action, 1 + 5 * sum(q < p * (1 - 1e-12) for q, _ in legs) // len(legs)].append((p, value))
    want = {k: (len(v), min(v)[0], max(v)[0], mean(x for _, x in v), mean(x > 0 for _, x in v)) for k, v in groups.items()}
    same({tuple(r[:2]): r[2:] for r in research.trade_pressure(spark, sample.folder).collect()}, want)


def test_result_revisions(spark, sample):
    received = {r.delivery_id: r.received_at for r in spark.read.parquet(f"{sample.folder}/deliveries.parquet").collect()}
    lines = defaultdict(list)
    for r in jobs.load_bars_job(spark, sample.folder).collect():
        lines[r.delivery_id].append((r.symbol, r.date, (r.delivery_id, r.row_in_file), r.open, r.close))
    order = lambda i: (received.get(i) or datetime.min, i)
    first, prices, days, want, last = {}, defaultdict(dict), defaultdict(list), defaultdict(list), {}
    legs = {key(r): r for r in sample.legs}
    for file in sorted({*lines, *(r.delivery_id for r in sample.legs)}, key=order):
        touched = set()
        for symbol, date, place, *price in lines[file]:
            if (symbol, date) not in first or place < first[symbol, date]:
                if symbol is not None and (symbol, date) not in first:
                    bisect.insort(days[symbol], date)
                first[symbol, date], prices[symbol][date] = place, price
                touched.add(symbol)
        for r in legs.values():
            if order(r.delivery_id) > order(file) or (file != r.delivery_id and not touched & {r.ticker, "QQQ"}):
                continue
            own, hedge = (days[s][bisect.bisect_right(days[s], r.ann_date) : bisect.bisect_right(days[s], r.eff_date)] for s in (r.ticker, "QQQ"))
            state = (None,) * 6
            if own:
                a, b = own[0], own[-1]
                state = (a, b, prices[r.ticker][a][0], prices[r.ticker][b][1], *(
                    (prices["QQQ"][hedge[0]][0], prices["QQQ"][hedge[-1]][1]) if hedge else (None, None)))
            if key(r) not in last or state != last[key(r)]:
                last[key(r)] = state
                before = want[key(r)][-1][2] if want[key(r)] else None
                o, c, p, q = state[2:]
                want[key(r)].append((file, received.get(file), (c - o) / o - (q - p) / p if o and c and p and q else None, before))
    got = {(*key(r), r.revision): r[4:] for r in research.result_revisions(spark, sample.folder).collect()}
    same(got, {(*k, n): row for k, rows in want.items() for n, row in enumerate(rows, start=1)})
    final = {k[:3]: got[k][2] for k in sorted(got)}
    assert final == pytest.approx({key(r): r.excess_return for r in sample.legs})
