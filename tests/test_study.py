"""The end-to-end study: result folders, reruns, the summary switch and early failures."""

from __future__ import annotations

import os

import pytest

from eventlens.errors import DataQualityError
from eventlens.plans.study import run_event_study
from eventlens.schemas import FLAGGED_SCHEMA, SUMMARY_SCHEMA
from eventlens.sources.csv import ENRICHED_FOLDER, SUMMARY_FOLDER, read_csv
from eventlens.sources.tables import read_announcements, read_daily_bars
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return read_announcements(spark, data_dir), read_daily_bars(spark, data_dir)


def _listing(folder):
    return sorted((root, tuple(sorted(files))) for root, _dirs, files in os.walk(folder))


def test_rerun_replaces_both_folders(spark, inputs, tmp_path):
    announcements, bars = inputs
    out = str(tmp_path / "out")
    first = run_event_study(announcements, bars, output_dir=out)
    second = run_event_study(announcements, bars, output_dir=out)
    flagged = read_csv(spark, f"{out}/{ENRICHED_FOLDER}", FLAGGED_SCHEMA)
    assert flagged.count() == second.flagged.count() == first.flagged.count()
    assert_same_rows(flagged, second.flagged.toPandas())
    summary = read_csv(spark, f"{out}/{SUMMARY_FOLDER}", SUMMARY_SCHEMA)
    assert_same_rows(summary, second.summary.toPandas())


def test_summary_off_still_flags_and_writes_nothing(spark, inputs, tmp_path):
    announcements, bars = inputs
    out = tmp_path / "existing"
    out.mkdir()
    (out / "keep.txt").write_text("left alone")
    before = _listing(str(out))
    result = run_event_study(announcements, bars, output_dir=str(out), run_summary=False)
    assert result.summary is None and "is_outlier" in result.flagged.columns
    assert result.flagged.where("is_outlier").count() >= 0
    assert _listing(str(out)) == before


def test_unknown_hedge_and_bad_threshold_fail_first(inputs):
    announcements, bars = inputs
    with pytest.raises(ValueError):
        run_event_study(announcements, bars, hedge="pairs_trade")
    with pytest.raises(ValueError):
        run_event_study(announcements, bars, threshold=-0.5)


def test_missing_columns_fail_first(inputs):
    announcements, bars = inputs
    with pytest.raises(DataQualityError, match="type"):
        run_event_study(announcements.drop("type"), bars)
    with pytest.raises(DataQualityError):
        run_event_study(announcements, bars.drop("Symbol"))
