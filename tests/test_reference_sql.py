"""Every job equals its DuckDB reference SQL on the sample tables, including the odd copy."""

from __future__ import annotations

import os

import pytest

from eventlens import jobs
from eventlens.jobs_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result

JOBS = {
    "classify_legs": jobs.classify_legs,
    "asof_entry": jobs.asof_entry,
    "asof_exit": jobs.asof_exit,
    "price_lookup": jobs.price_lookup,
    "holding_period": jobs.holding_period,
    "first_day_return": jobs.first_day_return,
    "benchmark_hedge": jobs.benchmark_hedge,
    "enrich_events": jobs.enrich_events_job,
    "enrich_unhedged": jobs.enrich_unhedged,
    "enrich_other_benchmark": jobs.enrich_other_benchmark,
    "load_events": jobs.load_events_job,
    "load_bars": jobs.load_bars_job,
    "event_schema_check": jobs.event_schema_check,
    "bars_schema_check": jobs.bars_schema_check,
    "parse_event_dates": jobs.parse_event_dates,
    "events_valid_dates": jobs.events_valid_dates,
    "event_study": jobs.event_study,
    "event_study_unhedged": jobs.event_study_unhedged,
    "event_study_no_summary": jobs.event_study_no_summary,
    "summarise_and_flag": jobs.summarise_and_flag_job,
    "enriched_csv_round_trip": jobs.enriched_csv_round_trip,
    "summary_csv_reload": jobs.summary_csv_reload,
    "hedge_comparison": jobs.hedge_comparison,
    "rejected_rows": jobs.rejected_rows,
    "unknown_vocabulary": jobs.unknown_vocabulary,
    "bars_profile": jobs.bars_profile,
    "enrichment_coverage": jobs.enrichment_coverage,
    "unenriched_legs": jobs.unenriched_legs,
    "class_summary": jobs.class_summary,
    "outlier_flags": jobs.outlier_flags,
    "return_distribution": jobs.return_distribution,
    "class_counts": jobs.class_counts,
    "leg_frequencies": jobs.leg_frequencies,
    "distinct_tickers": jobs.distinct_tickers,
    "distinct_event_types": jobs.distinct_event_types,
    "first_legs": jobs.first_legs,
    "first_symbols": jobs.first_symbols,
    "measurable_legs": jobs.measurable_legs,
    "outlier_counts": jobs.outlier_counts,
    "incremental_event_study": jobs.incremental_event_study,
    "delivery_withdrawal": jobs.delivery_withdrawal,
    "enrich_custom_hedge": jobs.enrich_custom_hedge,
    "bar_restatements": jobs.bar_restatements,
    "repeated_legs": jobs.repeated_legs,
    "workbook_arrival_lag": jobs.workbook_arrival_lag,
}

ORDERED = {"first_legs", "first_symbols", "distinct_tickers", "class_summary", "leg_frequencies",
           "class_counts", "outlier_counts", "hedge_comparison"}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, tmp_out, name, sample):
    data_dir = f"{data_root}/{sample}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} absent")
    fn = JOBS[name]
    if name in {"event_study", "event_study_unhedged", "summarise_and_flag", "enriched_csv_round_trip",
                "summary_csv_reload"}:
        got = fn(spark, data_dir, output_dir=f"{tmp_out}/out")
    else:
        got = fn(spark, data_dir)
    expected = duckdb_result(data_dir, REFERENCE_SQL[name])
    assert_same_rows(got, expected, ordered=name in ORDERED)
