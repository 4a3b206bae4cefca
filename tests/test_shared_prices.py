"""Jobs that price legs and then follow their prices collapse the bar lines once for both."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from eventlens import research
from eventlens import schemas as S
from eventlens.operators import bars


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: one addition of AA, and forty days of bars of AA and QQQ."""
    root = str(tmp_path_factory.mktemp("tables"))
    row = {"delivery_id": 1, "sheet_row": 2, "ann_date_after_close": "2020-02-03", "eff_date_morning_of": "2020-02-06", "add": "AA", "type": "annual"}
    spark.createDataFrame([tuple(row.get(f.name) for f in S.ANNOUNCEMENTS_SCHEMA.fields)], S.ANNOUNCEMENTS_SCHEMA).write.parquet(f"{root}/announcements.parquet")
    lines = [(2, i, datetime(2020, 1, 1) + timedelta(i // 2), ("AA", "QQQ")[i % 2], 10.0 + i, 11.0 + i, 5) for i in range(80)]
    spark.createDataFrame(lines, S.RAW_BARS_SCHEMA).write.parquet(f"{root}/daily_bars.parquet")
    return root


@pytest.mark.parametrize("job, rows", [(research.excess_return_path, 3), (research.beta_hedged_returns, 1)])
def test_bar_lines_are_collapsed_once(spark, folder, monkeypatch, job, rows):
    collapsed, order = [], bars.input_order
    monkeypatch.setattr(bars, "input_order", lambda *given: collapsed.append(given) or order(*given))
    assert job(spark, folder).count() == rows
    assert len(collapsed) == 1


def test_trade_pressure_reads_bar_lines_once(spark, folder, monkeypatch):
    loaded, load = [], research.load_bars
    monkeypatch.setattr(research, "load_bars", lambda raw: loaded.append(raw) or load(raw))
    assert research.trade_pressure(spark, folder).count() == 0  # no leg has an estimated trade
    assert len(loaded) == 1
