"""The filters of hashes seen before hold back most single ones and never a repeated one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.seen_filter import seen


@pytest.mark.parametrize("size", [1, 1000, 300_000])
def test_filters_grow_with_the_hashes(spark, size):
    once = spark.range(size).select(F.xxhash64("id").alias("h"))
    often = spark.range(50).crossJoin(spark.range(1, 8).toDF("n")).select(F.xxhash64("id", F.lit("often")).alias("h"))
    table = once.union(often).repartition(7)
    single = np.array(once.toPandas()["h"])
    repeated = np.array(often.distinct().toPandas()["h"])
    assert seen(table, again=True).has(repeated).all()
    assert seen(table, again=True).has(single).mean() < 0.05
    assert seen(table, again=False).has(np.append(single, repeated)).all()
    assert table.filter(seen(table, again=True)("h")).count() >= 350


def test_nothing_is_in_an_empty_table(spark):
    assert not seen(spark.createDataFrame([], "h long"), again=False).has(np.arange(5)).any()


def test_every_row_passes_where_filters_would_be_too_large(spark, monkeypatch):
    monkeypatch.setattr("eventlens.llm.seen_filter.MOST_HASHES", 10)
    table = spark.range(100)
    found = seen(table, again=True)
    assert found.has(np.arange(5)).all() and table.filter(found("id")).count() == 100
