"""Loading announcements and bars, classification, audits and the CSV round trip."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest

from eventlens.errors import DataQualityError
from eventlens.operators.bars import bars_profile, check_bar_columns, collapse_bars, first_symbols, load_bars
from eventlens.operators.events import (
    check_event_columns,
    classify_legs,
    load_events,
    rejected_rows,
    unknown_vocabulary,
)
from eventlens.schemas import ANNOUNCEMENTS_SCHEMA, FLAGGED_SCHEMA, RAW_BARS_SCHEMA
from eventlens.sources.csv import read_csv, write_csv

NBSP = " "


def ann(rows):
    """Raw announcement rows: (sheet_row, ann, eff, add, del, type, trade)."""
    return [(7, r[0], r[1], r[2], r[3], r[4], r[5], r[6], None) for r in rows]


BASE = [
    (2, "2016-03-04", "2016-03-21", "NOVA", "KELP", "adhoc", 12.5),
    (3, "2018-11-30", "2018-12-24", "MARL", "ORYX", "ANNUAL", 40.0),
]


def legs_of(spark, rows):
    return load_events(spark.createDataFrame(ann(rows), ANNOUNCEMENTS_SCHEMA))


def test_two_legs_per_row(spark):
    legs = legs_of(spark, BASE).orderBy("sheet_row", "action").collect()
    assert [(r.ticker, r.action) for r in legs] == [("NOVA", "add"), ("KELP", "del"), ("MARL", "add"), ("ORYX", "del")]
    assert legs[2].event_type == "annual" and legs[2].trade_est_mm == 40.0 and legs[3].trade_est_mm == 40.0


@pytest.mark.parametrize("blank", [None, "", "   ", f"\t{NBSP}"])
def test_blank_tickers_drop_their_leg(spark, blank):
    rows = [BASE[0], (3, "2018-11-30", "2018-12-24", blank, "ORYX", "annual", 2.0)]
    assert legs_of(spark, rows).count() == 3


def test_tickers_are_stripped_and_upper_cased(spark):
    rows = [(2, "2016-03-04", "2016-03-21", f" nova{NBSP}", "\tkelp ", f"{NBSP}Ad hoc\t", float("nan"))]
    legs = legs_of(spark, rows).orderBy("action").collect()
    assert [r.ticker for r in legs] == ["NOVA", "KELP"]
    assert legs[0].event_type == "ad hoc" and legs[0].trade_est_mm is None


def test_bad_dates_drop_the_row(spark):
    rows = BASE + [(4, "TBD", "2018-12-24", "X", "Y", "adhoc", None), (5, "2019-02-30", "2019-03-01", "X", "Y", "adhoc", None)]
    raw = spark.createDataFrame(ann(rows), ANNOUNCEMENTS_SCHEMA)
    assert load_events(raw).count() == 4
    (audit,) = rejected_rows(raw).collect()
    assert (audit.raw_rows, audit.bad_date_rows, audit.kept_rows, audit.legs, audit.blank_ticker_legs) == (4, 2, 2, 4, 0)


def test_time_of_day_and_us_dates_are_kept(spark):
    rows = [(2, "2020-05-05 16:00:00", "5/13/2020", "A", "B", "adhoc", None)]
    (leg, _) = legs_of(spark, rows).collect()
    assert leg.ann_date == datetime(2020, 5, 5, 16) and leg.eff_date == datetime(2020, 5, 13)


def test_missing_required_columns_are_all_named(spark):
    raw = spark.createDataFrame(ann(BASE), ANNOUNCEMENTS_SCHEMA).drop("add", "type")
    with pytest.raises(DataQualityError, match="add.*type"):
        load_events(raw)


def test_missing_optional_column_warns(spark, caplog):
    with caplog.at_level(logging.WARNING):
        report = check_event_columns(["ann_date_after_close", "eff_date_morning_of", "add", "del", "type"])
    assert ("trade_est_mm", False, False) in report
    assert "trade_est_mm" in caplog.text


def test_column_names_count_case():
    with pytest.raises(DataQualityError):
        check_event_columns(["ANN_DATE_AFTER_CLOSE", "eff_date_morning_of", "add", "del", "type"])


def test_header_only_gives_no_legs(spark):
    assert legs_of(spark, []).count() == 0


@pytest.mark.parametrize(
    "etype,action,label",
    [("adhoc", "del", "adhoc_del"), ("Adhoc", "del", "adhoc_del"), ("ANNUAL", "add", "annual_add"),
     ("adhoc", "addition", "adhoc_add"), ("adhoc", "delete", "adhoc_del"), ("adhoc", "deletion", "adhoc_del"),
     ("adhoc", "drop", "adhoc_del"), ("unknown_type", "add", "unknown_type_add"), (None, "add", "_add"),
     (" annual\t", "add", "annual_add")],
)
def test_classification_labels(spark, etype, action, label):
    df = spark.createDataFrame([(etype, action)], "event_type string, action string")
    (r,) = classify_legs(df).collect()
    assert r.classification == label and r.event_type == etype and r.action == action


def test_unknown_vocabulary_reports_empty_type_but_not_null(spark):
    rows = [("", "add"), (None, "del"), ("special", "add"), ("adhoc", "drop"), ("adhoc", "swap")]
    out = {(r.field, r.value): r.legs for r in unknown_vocabulary(spark.createDataFrame(rows, "event_type string, action string")).collect()}
    assert out == {("event_type", ""): 1, ("event_type", "special"): 1, ("action", "swap"): 1}


def raw_bars(spark, rows):
    return spark.createDataFrame(rows, RAW_BARS_SCHEMA)


BARS = [
    (1, 0, datetime(2014, 5, 6), "QQQ", 87.5, 88.25, 640_000),
    (1, 1, datetime(2014, 5, 6), " dune ", 31.0, 30.5, 12_500),
    (1, 2, datetime(2014, 5, 7), "QQQ", 88.0, 87.0, 710_000),
    (1, 3, None, "QQQ", 1.0, 1.0, None),
    (1, 4, datetime(2014, 5, 7), None, float("nan"), 1.0, None),
    (2, 0, datetime(2014, 5, 6), "qqq", 555.0, 556.0, None),
]


def test_bars_are_cleaned(spark):
    bars = load_bars(raw_bars(spark, BARS))
    assert bars.columns == ["delivery_id", "row_in_file", "date", "symbol", "open", "close", "volume"]
    rows = bars.orderBy("delivery_id", "row_in_file").collect()
    assert len(rows) == 5 and rows[1].symbol == "DUNE" and rows[3].symbol is None and rows[3].open is None
    (p,) = bars_profile(bars).collect()
    assert (p.bar_rows, p.symbols, p.first_date, p.last_date) == (5, 2, datetime(2014, 5, 6), datetime(2014, 5, 7))


def test_collapse_keeps_first_line_and_counts_repeats(spark):
    out = {(r.symbol, r.date): r for r in collapse_bars(load_bars(raw_bars(spark, BARS))).collect()}
    q = out[("QQQ", datetime(2014, 5, 6))]
    assert (q.open, q.close, q.bar_rows) == (87.5, 88.25, 2)
    assert sum(r.bar_rows for r in out.values()) == 4


def test_first_symbols_in_input_order(spark):
    out = [(r.position, r.symbol) for r in first_symbols(load_bars(raw_bars(spark, BARS)), 20).collect()]
    assert out == [(1, "QQQ"), (2, "DUNE")]


def test_bar_column_checks():
    with pytest.raises(DataQualityError):
        check_bar_columns(["date", "symbol", "open", "close"])
    with pytest.raises(DataQualityError):
        check_bar_columns(["Date", "open_daily"])
    report = check_bar_columns(["Date", "Symbol", "row_in_file"])
    assert ("open_daily", "open", False) in report


def test_csv_round_trip_loses_nothing(spark, tmp_out):
    row = {f.name: None for f in FLAGGED_SCHEMA.fields}
    odd = dict(row, delivery_id=1, sheet_row=2, action="add", ticker=" SP ACE ", event_type="",
               classification="_add", ann_date=datetime(2020, 1, 2, 3, 4, 5, 123456),
               excess_return=0.1 + 0.2, stock_return=1e-05, trade_est_mm=-0.0, is_outlier=True,
               holding_period_trading_days=3)
    nulls = dict(row, delivery_id=1, sheet_row=3, action="del", is_outlier=False)
    quoted = dict(row, delivery_id=2, sheet_row=2, action="add", ticker='A"B,C', event_type="x\\y")
    df = spark.createDataFrame([tuple(r[f.name] for f in FLAGGED_SCHEMA.fields) for r in (odd, nulls, quoted)], FLAGGED_SCHEMA)
    path = f"{tmp_out}/flagged.csv"
    write_csv(df, path)
    back = sorted(read_csv(spark, path, FLAGGED_SCHEMA).collect(), key=lambda r: (r.delivery_id, r.sheet_row))
    assert [r.asDict() for r in back] == [r.asDict() for r in sorted(df.collect(), key=lambda r: (r.delivery_id, r.sheet_row))]


def test_reading_a_missing_csv_folder_fails(spark, tmp_out):
    with pytest.raises(DataQualityError):
        read_csv(spark, f"{tmp_out}/nowhere", FLAGGED_SCHEMA)
