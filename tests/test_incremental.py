"""The incremental store and the streams end where the batch study ends, however they are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.bars import load_bars
from eventlens.operators.events import load_events, typed
from eventlens.plans.incremental import IncrementalStudy
from eventlens.plans.study import run_event_study
from eventlens.sources.tables import read_announcements, read_daily_bars, read_deliveries
from eventlens.streaming.ingest import read_stream_table, start_bars_stream, start_legs_stream
from eventlens.streaming.study import run_study_streams
from tests.compare import assert_same_rows

COLUMNS = [f.name for f in S.FLAGGED_SCHEMA.fields]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return read_deliveries(spark, data_dir), read_announcements(spark, data_dir), read_daily_bars(spark, data_dir)


@pytest.fixture(scope="module")
def batch(tables):
    _, announcements, bars = tables
    return run_event_study(announcements, bars, report=False, run_summary=False).flagged.toPandas()


def _cuts(deliveries, n):
    probs = [i / n for i in range(1, n)]
    return deliveries.agg(F.percentile_approx("received_at", probs).alias("q")).first()["q"]


def test_runs_in_order_of_arrival_equal_the_batch_study(spark, tables, batch, tmp_path):
    deliveries, announcements, bars = tables
    store = IncrementalStudy(spark, str(tmp_path / "store"))
    for until in [*_cuts(deliveries, 3), None]:
        store.run(deliveries, announcements, bars, received_until=until, summary_dir=str(tmp_path / "out"))
    assert_same_rows(store.enriched().select(*COLUMNS), batch)
    assert len(store.versions()) == 3
    assert store.processed().count() == deliveries.count()


def test_a_run_stopped_part_way_is_repeated_cleanly(spark, tables, batch, tmp_path):
    deliveries, announcements, bars = tables
    store = IncrementalStudy(spark, str(tmp_path / "store"))
    (first_cut,) = _cuts(deliveries, 2)
    store.run(deliveries, announcements, bars, received_until=first_cut)
    # A stopped run: the new deliveries' rows are stored, but nothing is refreshed or recorded.
    rest = deliveries.where(F.col("received_at") > F.lit(first_cut))
    store.add_legs(load_events(announcements.join(rest.where(F.col("kind") == "events"), "delivery_id", "left_semi")))
    store.add_bars(load_bars(bars.join(rest.where(F.col("kind") == "bars"), "delivery_id", "left_semi")))
    store.run(deliveries, announcements, bars)
    assert_same_rows(store.enriched().select(*COLUMNS), batch)
    # Nothing is left to do, and running again changes nothing.
    store.run(deliveries, announcements, bars)
    assert len(store.versions()) == 2


def _land_waves(deliveries, rows, kind, landing, schema, waves):
    cuts = [None, *_cuts(deliveries, waves), None]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        cond = F.col("kind") == kind
        if lo is not None:
            cond &= F.col("received_at") > F.lit(lo)
        if hi is not None:
            cond &= F.col("received_at") <= F.lit(hi)
        wave = deliveries.where(cond).select("delivery_id")
        yield lambda w=wave: typed(rows.join(w, "delivery_id", "left_semi"), schema).write.mode("append").partitionBy(
            "delivery_id"
        ).parquet(landing)


def test_legs_and_bars_streams_survive_restarts(spark, tables, tmp_path):
    deliveries, announcements, bars = tables
    ann_landing, bar_landing = str(tmp_path / "ann"), str(tmp_path / "bars")
    legs_table, bars_table = str(tmp_path / "legs"), str(tmp_path / "bars_table")
    for land_ann, land_bars in zip(
        _land_waves(deliveries, announcements, "events", ann_landing, S.ANNOUNCEMENTS_SCHEMA, 3),
        _land_waves(deliveries, bars, "bars", bar_landing, S.RAW_BARS_SCHEMA, 3),
    ):
        land_ann()
        land_bars()
        start_legs_stream(spark, ann_landing, legs_table, str(tmp_path / "ck_legs")).awaitTermination()
        start_bars_stream(spark, bar_landing, bars_table, str(tmp_path / "ck_bars")).awaitTermination()
    assert_same_rows(read_stream_table(spark, legs_table, S.LEGS_SCHEMA).toPandas(), load_events(announcements).toPandas())
    expected_bars = typed(load_bars(bars), S.BARS_SCHEMA).toPandas()
    assert_same_rows(read_stream_table(spark, bars_table, S.BARS_SCHEMA).toPandas(), expected_bars)


def test_study_streams_equal_the_batch_study(spark, tables, batch, tmp_path):
    deliveries, announcements, bars = tables
    ann_landing, bar_landing = str(tmp_path / "ann"), str(tmp_path / "bars")
    store = IncrementalStudy(spark, str(tmp_path / "store"))
    for land_ann, land_bars in zip(
        _land_waves(deliveries, announcements, "events", ann_landing, S.ANNOUNCEMENTS_SCHEMA, 2),
        _land_waves(deliveries, bars, "bars", bar_landing, S.RAW_BARS_SCHEMA, 2),
    ):
        land_ann()
        land_bars()
        run_study_streams(spark, ann_landing, bar_landing, store, str(tmp_path / "ck"))
    assert_same_rows(store.enriched().select(*COLUMNS), batch)
    assert len(store.versions()) == 2  # one refresh for all that landed together
