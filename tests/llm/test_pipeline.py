"""The stages of the corpus pipeline over rows without ids and with repeated ones."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose, table


def test_mix_takes_rows_without_an_id(spark):
    # One source, taken one and a half times: every document comes once or twice.
    rows = [(None if i % 2 else i // 4, prose(i, 50 + i), "a") for i in range(40)]
    got = Counter(r.text for r in corpus_pipeline.mix(spark, table(spark, rows), "").collect())
    assert set(got) == {text for _, text, _ in rows} and set(got.values()) == {1, 2}


def test_each_row_is_judged_by_itself(spark, tmp_path, odd_rows):
    docs = table(spark, odd_rows)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).collect()
    assert good and all(len((r.text or "").split()) >= 50 for r in good)

    bare = lambda text: "".join((text or "").split())
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert Counter(bare(r.text) for r in exact) == Counter({bare(text) for _, text, _ in odd_rows})

    near = Counter(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert near[prose(8, 70)] == 1 and near[prose(1, 300)] == 1
