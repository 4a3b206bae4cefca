"""Research jobs against plain Python over the loaded legs and bars, odd rows included."""

from __future__ import annotations

import logging
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest

from eventlens import jobs, research
from eventlens.errors import DataQualityError
from eventlens.operators.changes import index_membership
from eventlens.plans.study import Stages, run_event_study
from eventlens.sources.tables import read_announcements, read_daily_bars, read_deliveries


class Sample:
    """Legs priced against QQQ, and each symbol's first price per timestamp."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.legs = jobs.enrich_events_job(spark, folder).collect()
        self.measurable = [r for r in self.legs if r.excess_return is not None]
        self.prices = defaultdict(dict)
        for r in jobs.price_lookup(spark, folder).collect():
            self.prices[r.symbol][r.date] = (r.open, r.close)

    def inside(self, symbol, after, until):
        return sorted(d for d in self.prices.get(symbol, ()) if after < d <= until)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    return Sample(spark, folder)


def key(r):
    return r.delivery_id, r.sheet_row, r.action


def test_benchmark_gaps(spark, sample):
    want = Counter()
    for r in sample.legs:
        days = {d.date() for d in sample.inside(r.ticker, r.ann_date, r.eff_date)}
        for b in ("QQQ", "IXEW", "ABSENT"):
            if not sample.inside(b, r.ann_date, r.eff_date):
                want.update((*key(r), b, d) for d in days)
    got = research.benchmark_gaps(spark, sample.folder, ("qqq", " IXEW", "absent")).collect()
    assert want and Counter((*key(r), r.benchmark, r.missing_date) for r in got) == want


def test_excess_return_path(spark, sample):
    values = defaultdict(list)
    for r in sample.measurable:
        for day, d in enumerate(sample.inside(r.ticker, r.ann_date, r.exit_date), start=1):
            close, hedge = sample.prices[r.ticker][d][1], sample.inside("QQQ", r.ann_date, d)
            hedge_close = sample.prices["QQQ"][hedge[-1]][1] if hedge else None
            if close and hedge_close:
                values[r.classification, day].append(close / r.entry_open - hedge_close / r.hedge_entry_open)
    got = {(r.classification, r.day): r for r in research.excess_return_path(spark, sample.folder).collect()}
    assert values and got.keys() == values.keys()
    for k, v in values.items():
        assert got[k].legs == len(v) and got[k].mean_excess_return == pytest.approx(mean(v), abs=1e-9)
        assert got[k].win_rate == pytest.approx(mean(x > 1e-15 for x in v))


def test_beta_hedged_returns(spark, sample):
    got = research.beta_hedged_returns(spark, sample.folder).collect()
    assert Counter(map(key, got)) == Counter(map(key, sample.measurable))
    found = {key(r): r for r in got}
    positive = lambda s, d: (sample.prices[s].get(d, (0, 0))[1] or 0) > 0
    seen = 0
    for r in sample.measurable:
        dates = sorted(d for d in sample.prices[r.ticker] if d <= r.ann_date and positive(r.ticker, d) and positive("QQQ", d))
        pairs = [(a, b) for a, b in zip(dates, dates[1:]) if b - a <= timedelta(days=7)]
        change = lambda s: np.array([sample.prices[s][b][1] / sample.prices[s][a][1] - 1 for a, b in pairs])
        own = found[key(r)]
        assert own.pairs == len(pairs) or Counter(map(key, got))[key(r)] > 1
        if len(pairs) >= 20 and own.pairs == len(pairs):
            both = np.cov(change(r.ticker), change("QQQ"))
            assert own.beta == pytest.approx(both[0, 1] / both[1, 1], rel=1e-6)
            assert own.beta_excess_return == pytest.approx(own.stock_return - own.beta * own.hedge_return)
            seen += 1
        elif len(pairs) < 20:
            assert own.beta is None or Counter(map(key, got))[key(r)] > 1
    assert seen


def test_class_summary_by_year(spark, sample):
    groups = defaultdict(list)
    for r in sample.measurable:
        groups[r.classification, r.ann_date.year].append(r.excess_return)
    got = research.class_summary_by_year(spark, sample.folder).collect()
    assert {(r.classification, r.ann_year): r.event_count for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        assert r.median_excess_return == pytest.approx(median(groups[r.classification, r.ann_year]), abs=1e-12)


def test_latest_versions_and_their_study(spark, sample, tmp_out):
    received = {}
    for d in read_deliveries(spark, sample.folder).collect():
        received[d.delivery_id] = max(received.get(d.delivery_id, datetime.min), d.received_at or datetime.min)
    changes = defaultdict(list)
    for r in sample.legs:
        changes[r.ticker, r.action, r.ann_date.date()].append((received.get(r.delivery_id, datetime.min), r.delivery_id, r.sheet_row))
    got = research.corrected_event_study(spark, sample.folder, tmp_out + "/out").collect()
    assert {(r.ticker, r.action, r.ann_date.date()): (r.delivery_id, r.sheet_row, r.versions) for r in got} == {
        k: (*max(v)[1:], len(v)) for k, v in changes.items()}
    assert len(got) == len(changes) and set(os.listdir(tmp_out + "/out")) == {"enriched_events.csv", "summary_by_group.csv"}


def test_membership_of_the_sample(spark, sample):
    stays = research.index_membership(spark, sample.folder).collect()
    assert {s.ticker for s in stays} == {r.ticker for r in sample.legs}


def test_index_membership(spark):
    day = lambda n: datetime(2020, 1, n)
    steps = [("A", "add", 1), ("A", "add", 2), ("A", "del", 3), ("A", "del", 4), ("A", "add", 5), ("B", "del", 2), ("B", "del", 3),
             ("C", "add", 1), ("C", "add", 6), ("C", "del", 6), ("D", "add", 4), ("D", "del", 4)]
    legs = spark.createDataFrame([(t, a, day(n)) for t, a, n in steps], "ticker string, action string, eff_date timestamp_ntz")
    got = {(r.ticker, r.member_from and r.member_from.day, r.member_until and r.member_until.day) for r in index_membership(legs).collect()}
    assert got == {("A", 1, 3), ("A", 5, None), ("B", None, 2), ("C", 1, 6), ("C", 6, None), ("D", None, 4), ("D", 4, None)}


def test_unpaired_workbooks(spark, sample):
    files = read_deliveries(spark, sample.folder).collect()
    bar_files = {f.file_name for f in files if f.kind == "bars"}
    pair = lambda name: name.replace("index_changes_", "daily_bars_").replace(".xlsx", ".parquet")
    want = {}
    for f in files:
        if f.kind == "events" and (f.file_name is None or pair(f.file_name) not in bar_files):
            legs = [r for r in sample.legs if r.delivery_id == f.delivery_id]
            want[f.delivery_id] = (len(legs), sum(r.ticker in sample.prices for r in legs),
                                   sum(bool(sample.inside(r.ticker, r.ann_date, r.eff_date)) for r in legs))
    got = research.unpaired_workbooks(spark, sample.folder).collect()
    assert {r.delivery_id: (r.legs, r.legs_with_bars, r.legs_with_window) for r in got} == want


def test_input_quarantine(spark, sample, tmp_out, caplog):
    with caplog.at_level(logging.INFO, "eventlens"):
        got = research.input_quarantine(spark, sample.folder, tmp_out + "/q").collect()
    want = Counter()
    bad = lambda x: x is None or not 0 < x < float("inf")
    for r in read_daily_bars(spark, sample.folder).collect():
        want.update(name for name, wrong in (
            ("no_date", r.Date is None), ("no_symbol", not (r.Symbol or "").strip()),
            ("bad_open", bad(r.open_daily)), ("bad_close", bad(r.close_daily))) if wrong)
    for r in jobs.parse_event_dates(spark, sample.folder).collect():
        want.update(name for name, wrong in (
            ("bad_ann_date", r.ann_date is None), ("bad_eff_date", r.eff_date is None),
            ("empty_window", r.ann_date and r.eff_date and r.eff_date <= r.ann_date)) if wrong)
    for r in read_announcements(spark, sample.folder).collect():
        want.update(name for name, cell in (("blank_add", r["add"]), ("blank_del", r["del"])) if not (cell or "").strip())
    assert Counter(r.fault for r in got) == want and "rows set aside" in caplog.text


def test_own_stages(spark, sample):
    got = research.event_study_own_stages(spark, sample.folder).collect()
    assert len(got) == sum(r.eff_date > r.ann_date for r in sample.legs)
    for action in ("add", "del"):
        mine = [r for r in got if r.classification == action and r.excess_return is not None]
        m = median(r.excess_return for r in mine)
        d = median(abs(r.excess_return - m) for r in mine)
        assert all(r.is_outlier == (abs(r.excess_return - m) > 3 * 1.4826 * d) for r in mine)
    assert not any(r.is_outlier for r in got if r.excess_return is None)


def test_a_stage_must_return_what_the_next_needs(spark, sample):
    raw = read_announcements(spark, sample.folder), read_daily_bars(spark, sample.folder)
    for stages, column in ((Stages(classify=lambda legs: legs.drop("ticker")), "ticker"),
                           (Stages(enrich=lambda legs, bars: legs), "excess_return"),
                           (Stages(flag=lambda legs: legs), "is_outlier")):
        with pytest.raises(DataQualityError, match=column):
            run_event_study(*raw, stages=stages, report=False)


def test_own_column_names(spark, sample):
    events, bars = read_announcements(spark, sample.folder), read_daily_bars(spark, sample.folder)
    names = {"Date": "day", "Symbol": "sym", "open_daily": "first", "close_daily": "last"}
    own = dict(bar_columns={"day": "date", "sym": "symbol", "first": "open", "last": "close"},
               required=("ann_date_after_close", "eff_date_morning_of", "add", "del", "type", "notes"))
    got = run_event_study(events.drop("trade_est_mm"), bars.withColumnsRenamed(names).drop("volume_daily"), **own).flagged
    assert Counter((*key(r), r.excess_return) for r in got.collect()) == Counter((*key(r), r.excess_return) for r in sample.legs)
    with pytest.raises(DataQualityError, match="notes"):
        run_event_study(events.drop("notes"), bars, required=own["required"])
