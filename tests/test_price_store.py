"""The price store and the stored study over files that come in parts, late, twice, or are taken back."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.bars import collapse_bars, load_bars
from eventlens.operators.events import load_events
from eventlens.plans.incremental import IncrementalStudy
from eventlens.plans.price_store import PriceStore
from eventlens.plans.study import run_event_study
from eventlens.session import passing_tables
from eventlens.sources.tables import read_announcements, read_daily_bars
from tests.compare import assert_same_rows

COLUMNS = [f.name for f in S.FLAGGED_SCHEMA.fields]
DAY = [datetime(2020, 1, d) for d in range(1, 8)]


def bars(spark, *lines):
    """Made-up cleaned bar lines of (delivery, row, day, symbol, open, close)."""
    return spark.createDataFrame([(f, r, DAY[d], s, o, c, None) for f, r, d, s, o, c in lines], S.BARS_SCHEMA)


def prices(store):
    return {(r.symbol, r.date.day): (r.open, r.close, r.bar_rows, r.delivery_id, r.row_in_file) for r in store.prices().collect()}


def test_first_line_wins_whatever_the_arrival(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "prices"), buckets=3)
    late = bars(spark, (2, 0, 0, "AA", 5.0, 6.0), (2, 1, 0, "AA", 5.0, 7.0), (2, 2, 1, "BB", 1.0, 1.0), (2, 3, 1, None, 1.0, 1.0))
    store.merge(late)
    assert prices(store) == {("AA", 1): (5.0, 6.0, 2, 2, 0), ("BB", 2): (1.0, 1.0, 1, 2, 2)}
    store.merge(bars(spark, (1, 9, 0, "AA", None, 0.0), (2, 1, 0, "AA", 5.0, 7.0)))
    assert prices(store) == {("AA", 1): (None, 0.0, 3, 1, 9), ("BB", 2): (1.0, 1.0, 1, 2, 2)}
    store.merge(late)  # again, as after a stop
    assert prices(store)["AA", 1] == (None, 0.0, 3, 1, 9)
    assert [r.symbol for r in store.prices(spark.createDataFrame([("BB",), ("XX",)], "symbol string")).collect()] == ["BB"]


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "prices"), buckets=50)
    store.merge(bars(spark, *((1, i, 0, f"S{i}", 1.0, 1.0) for i in range(30))))
    before = set(store._folders())
    store.merge(bars(spark, (2, 0, 1, "S7", 1.0, 1.0)))
    assert len(before - set(store._folders())) == 1


def test_merge_stopped_before_its_mark_is_repeated(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "prices"))
    first = bars(spark, (1, 0, 0, "AA", 1.0, 2.0))
    store.lines.add(first)  # the lines are in, the prices are not
    assert prices(store) == {}
    store.merge(first)
    assert prices(store) == {("AA", 1): (1.0, 2.0, 1, 1, 0)}


def test_withdrawn_lines_give_way_to_the_next(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "prices"))
    store.merge(bars(spark, (1, 0, 0, "AA", 1.0, 2.0), (1, 1, 1, "BB", 1.0, 2.0)))
    store.merge(bars(spark, (2, 0, 0, "AA", 3.0, 4.0)))
    out = spark.createDataFrame([(1,), (77,)], "delivery_id long")
    store.withdraw(out)
    assert prices(store) == {("AA", 1): (3.0, 4.0, 1, 2, 0)}
    store.withdraw(out)
    store.merge(bars(spark, (3, 0, 1, "BB", 8.0, 9.0)))
    assert prices(store) == {("AA", 1): (3.0, 4.0, 1, 2, 0), ("BB", 2): (8.0, 9.0, 1, 3, 0)}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_announcements(spark, f"{data_root}/sf0.001"), read_daily_bars(spark, f"{data_root}/sf0.001")


def test_deliveries_split_over_batches_lose_no_rows(spark, tables, tmp_path):
    announcements, raw = tables
    store = IncrementalStudy(spark, str(tmp_path / "store"))
    odd = F.col("row_in_file") % 2 == 1
    for part in (odd, ~odd, odd):
        lines = load_bars(raw.where(part))
        store.add_bars(lines)
    for part in ("sheet_row % 3 = 0", "sheet_row % 3 > 0", "sheet_row % 3 = 0"):
        legs = load_events(announcements.where(part))
        store.add_legs(legs)
        store.refresh(legs.select(F.col("ticker").alias("symbol")))
    assert_same_rows(store.prices.prices().select("symbol", "date", "open", "close", "bar_rows"), collapse_bars(load_bars(raw)).toPandas())
    batch = run_event_study(announcements, raw, report=False, run_summary=False).flagged
    assert_same_rows(store.enriched().select(*COLUMNS), batch.toPandas())


def test_withdrawn_files_leave_the_study_as_without_them(spark, tables, tmp_path):
    announcements, raw = tables
    store = IncrementalStudy(spark, str(tmp_path / "store"))
    legs, lines = load_events(announcements), load_bars(raw)
    store.add_legs(legs)
    store.add_bars(lines)
    store.refresh(legs.select(F.col("ticker").alias("symbol")))
    ids = sorted(r.delivery_id for r in announcements.select("delivery_id").union(raw.select("delivery_id")).distinct().collect())
    out = spark.createDataFrame([(i,) for i in ids[::3]], "delivery_id long")
    store.withdraw(out.where(F.col("delivery_id") == ids[0]))
    store.withdraw(out)
    store.withdraw(out)
    assert len(store.versions()) == 3
    left = [t.join(out, "delivery_id", "left_anti") for t in tables]
    assert_same_rows(store.enriched().select(*COLUMNS), run_event_study(*left, report=False, run_summary=False).flagged.toPandas())


def test_new_lines_are_stored_once(spark, tmp_path):
    log = PriceStore(spark, str(tmp_path / "prices")).lines
    with passing_tables(spark) as folder:
        log.add(bars(spark, *((1, r, 0, "AA", 1.0, 1.0) for r in range(50))))
        passing = spark.read.option("recursiveFileLookup", "true").schema("delivery_id bigint").parquet(folder).count()
    assert log.rows().count() == 50
    assert passing < 50  # a list of files, no second copy of their lines


def test_lines_stay_where_they_are_unless_their_file_repeats_some(spark, tmp_path):
    log = PriceStore(spark, str(tmp_path / "prices")).lines
    log.add(bars(spark, *((1, r, 0, "AA", 1.0, 1.0) for r in range(30))).repartition(3))
    assert log.rows().select(F.input_file_name()).distinct().count() == 3
    twice = bars(spark, (2, 0, 0, "AA", 1.0, 1.0), (3, 0, 0, "BB", 1.0, 1.0), (2, 0, 0, "AA", 1.0, 1.0), (2, 1, 0, "AA", 1.0, 1.0))
    log.add(twice)
    assert sorted((r.delivery_id, r.row_in_file) for r in log.rows(after=1).collect()) == [(2, 0), (2, 1), (3, 0)]


def test_a_merge_does_not_write_many_stored_prices_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eventlens.plans.price_store.FEW_RECORDS", 2)
    monkeypatch.setattr("eventlens.plans.price_store.MOST_PARTS", 3)
    store = PriceStore(spark, str(tmp_path / "prices"), buckets=1)
    store.merge(bars(spark, *((5, i, i, "AA", 1.0, 1.0) for i in range(4))))
    parts = []
    for delivery in (4, 6, 3):
        store.merge(bars(spark, (delivery, 0, 0, "AA", float(delivery), 9.0)))
        parts.append([p.records for p in store._parts()[0]])
    assert parts == [[4, 1], [4, 1, 1], [4]]
    assert prices(store) == {("AA", 1): (3.0, 9.0, 4, 3, 0)} | {("AA", d): (1.0, 1.0, 1, 5, d - 1) for d in (2, 3, 4)}


def test_parts_are_read_as_one_price_per_date(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eventlens.plans.price_store.FEW_RECORDS", 0)
    store = PriceStore(spark, str(tmp_path / "prices"), buckets=2)
    for line in ((7, 1, 0, "AA", 7.0, None), (2, 5, 0, "AA", None, 2.0), (2, 4, 0, "AA", float("nan"), 4.0), (9, 0, 1, "AA", 9.0, 9.0)):
        store.merge(bars(spark, line))
    assert prices(store) == {("AA", 1): (None, 4.0, 3, 2, 4), ("AA", 2): (9.0, 9.0, 1, 9, 0)}
    store.withdraw(spark.createDataFrame([(2,)], "delivery_id long"))
    assert prices(store) == {("AA", 1): (7.0, None, 1, 7, 1), ("AA", 2): (9.0, 9.0, 1, 9, 0)}


def test_row_numbers_far_apart_are_told_apart(spark, tmp_path):
    log = PriceStore(spark, str(tmp_path / "prices")).lines
    log.add(bars(spark, *((1, r, 0, "AA", 1.0, 1.0) for r in (0, 63, 64, 127, 128, 63, 2**40, 2**40 + 64))))
    assert sorted(r.row_in_file for r in log.rows().collect()) == [0, 63, 64, 127, 128, 2**40, 2**40 + 64]


def test_a_refresh_reads_no_earlier_prices_of_known_windows(spark, tmp_path, monkeypatch):
    store = IncrementalStudy(spark, str(tmp_path / "store"), hedge="no_hedge")
    # A leg made up for the test.
    store.add_legs(spark.sql("""SELECT 1L AS delivery_id, 2L AS sheet_row, 'add' AS action, 'AA' AS ticker, 'annual' AS event_type,
        (SELECT min(date) FROM {b}) AS ann_date, (SELECT max(date) FROM {b}) AS eff_date""", b=bars(spark, (0, 0, 0, "AA", 0.0, 0.0), (0, 1, 5, "AA", 0.0, 0.0))))
    store.add_bars(bars(spark, (5, 0, 1, "AA", 10.0, 11.0), (5, 1, 4, "AA", 12.0, 13.0)))
    store.refresh()
    asked, prices_of = [], PriceStore.prices
    monkeypatch.setattr(PriceStore, "prices", lambda self, symbols=None: asked.append(symbols and symbols.count()) or prices_of(self, symbols))

    def stored():
        return [(r.entry_open, r.exit_close, r.holding_period_trading_days) for r in store.enriched().collect()]

    store.add_bars(bars(spark, (4, 0, 1, "AA", 20.0, 21.0), (6, 0, 4, "AA", 30.0, 31.0)))  # the first file of a day counts
    store.refresh()
    assert stored() == [(20.0, 13.0, 4)]
    assert set(asked) == {0, None}
