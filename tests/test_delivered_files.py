"""Bar files under awkward names, CSV text with line breaks, and dates under another time zone."""

from __future__ import annotations

import logging
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventlens.errors import DataQualityError
from eventlens.operators.quality import enrichment_coverage
from eventlens.schemas import RAW_BARS_SCHEMA
from eventlens.session import checkpointed, passing_tables, path_exists
from eventlens.sources.bar_files import read_bar_files
from eventlens.sources.csv import read_csv, write_csv

NAMES = ["daily bars.parquet", "50%25 more.parquet", "a+b.parquet"]


def test_bar_file_names_with_spaces_and_signs(spark, tmp_path, caplog):
    day = datetime(2011, 8, 9)
    for i, name in enumerate([*NAMES, "unlisted.parquet"]):
        rows = spark.createDataFrame([(0, 0, day, f"S{i}", 1.0, 2.0, 3)], RAW_BARS_SCHEMA).drop("delivery_id", "row_in_file")
        rows.toPandas().astype({"Date": "datetime64[us]"}).to_parquet(tmp_path / name)
    deliveries = spark.createDataFrame([(i, n, "bars") for i, n in enumerate(NAMES)], "delivery_id bigint, file_name string, kind string")
    with caplog.at_level(logging.WARNING):
        found = read_bar_files(spark, str(tmp_path), deliveries).collect()
    assert sorted((r.delivery_id, r.Symbol) for r in found) == [(0, "S0"), (1, "S1"), (2, "S2")]
    assert "unlisted.parquet" in caplog.text
    more = deliveries.union(spark.createDataFrame([(9, "absent.parquet", "bars")], deliveries.schema))
    with pytest.raises(DataQualityError, match="1 bar files missing"):
        read_bar_files(spark, str(tmp_path), more)


def test_csv_keeps_line_breaks(spark, tmp_path):
    texts = ["one\ntwo", "one\r\ntwo", "one\rtwo", '"quoted"\n', "\n", "", None, r"C:\new\rows", "\\", "\\\\n", "\\\n", "ends in \\", r"\\\n", ',"\n\\"']
    rows = [(t, n) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, n int")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect()), key=lambda r: r[1]) == rows


def test_several_tasks_read_one_csv_file(spark, tmp_path):
    df = spark.range(20_000).select("id", F.concat(F.lit("line\n"), F.repeat(F.lit("x"), 40), F.col("id").cast("string")).alias("text"))
    write_csv(df, str(tmp_path / "out"), single_file=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_csv(spark, str(tmp_path / "out"), df.schema)
        assert back.select(F.spark_partition_id()).distinct().count() > 3
        assert back.exceptAll(df).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_passing_tables_go_when_their_block_ends(spark):
    lasting = checkpointed(spark.range(3), "lasting")
    with passing_tables(spark) as outer:
        own = checkpointed(spark.range(5), "own")
        with passing_tables(spark) as inner:
            assert checkpointed(own, "inner").count() == 5
            assert inner.startswith(outer)
        assert own.count() == 5 and not path_exists(spark, inner)
    with pytest.raises(ZeroDivisionError), passing_tables(spark) as failed:
        checkpointed(spark.range(1), "failed")
        1 / 0
    assert not path_exists(spark, outer) and not path_exists(spark, failed)
    assert lasting.count() == 3


def test_coverage_dates_do_not_follow_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        first, last = datetime(2012, 3, 1), datetime(2012, 3, 9)
        schema = ("ann_date timestamp_ntz, excess_return double, found_entry_date timestamp_ntz, found_exit_date timestamp_ntz, "
                  "ticker_has_bars boolean, stock_return double")
        legs = spark.createDataFrame([(datetime(2012, 2, 29, 22), None, None, None, False, None), (datetime(2012, 3, 2), 0.1, first, last, True, 0.1)], schema)
        bars = spark.createDataFrame([(first,), (last,)], "date timestamp_ntz")
        (row,) = enrichment_coverage(legs, bars).collect()
        assert (row.first_bar_date, row.last_bar_date, row.legs_before_first_bar) == (first, last, 1)
        assert (row.total_legs, row.enriched_legs, row.pct_unenriched, row.no_entry_legs) == (2, 1, 50.0, 1)
    finally:
        monkeypatch.undo()
        time.tzset()
        assert os.environ.get("TZ") != "America/New_York"
