"""Ready-made jobs over a folder of delivered tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``announcements.parquet``,
``daily_bars.parquet`` and ``deliveries.parquet``, and returns a DataFrame. Jobs that write
result folders put them in a fresh folder under the session's shared checkpoint folder unless
given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.returns import holding_return
from eventlens.operators import asof, bars as bars_ops, events, quality, stats
from eventlens.operators.bars import collapse_bars, load_bars
from eventlens.operators.enrich import enrich_events
from eventlens.operators.hedges import Hedge, NoHedge, SingleBenchmarkHedge, get_hedge, normalize_symbol_text
from eventlens.plans.incremental import IncrementalStudy
from eventlens.plans.study import run_event_study, summarise_and_flag
from eventlens.session import fresh_folder
from eventlens.sources import csv as csv_io
from eventlens.sources.tables import read_announcements, read_daily_bars, read_deliveries

LEG_KEY = list(S.LEG_KEY)
STORED_LEG_COLUMNS = (
    *LEG_KEY, "ticker", "classification", "entry_date", "exit_date", "holding_period_trading_days", "stock_return",
    "hedge_return", "excess_return", "first_day_return", "is_outlier",
)


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.load_events(read_announcements(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.classify_legs(_legs(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bars(read_daily_bars(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str, hedge: Hedge | None = None, diagnostics: bool = False) -> DataFrame:
    return enrich_events(_classified(spark, data_dir), _bars(spark, data_dir), hedge, diagnostics)


# Loading and validation -------------------------------------------------------------------


def load_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the announcement rows: validated, dated, split and normalised (rejections logged)."""
    return events.load_events(read_announcements(spark, data_dir), report=True)


def load_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bars: renamed columns, normalised symbols, NaN prices as null, dated lines only."""
    bars = load_bars(read_daily_bars(spark, data_dir), report=True)
    return bars.select(*[f.name for f in S.BARS_SCHEMA.fields])


def event_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which expected announcement columns the table has, required or optional."""
    return events.event_schema_report(spark, read_announcements(spark, data_dir))


def bars_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw bar columns the table has and the names they map to."""
    return bars_ops.bars_schema_report(spark, read_daily_bars(spark, data_dir))


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's date cells next to their lenient parse (null when a cell is not a date)."""
    parsed = events.parse_event_dates(read_announcements(spark, data_dir))
    return parsed.select(
        "delivery_id", "sheet_row",
        F.col(S.ANN_DATE_RAW).alias("ann_raw"), F.col(S.EFF_DATE_RAW).alias("eff_raw"),
        "ann_date", "eff_date",
    )


def events_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose two date cells parse, with the cells replaced by timestamps; logs how many do not."""
    raw = read_announcements(spark, data_dir)
    events.log_rejections(raw)
    return events.events_with_valid_dates(raw)


def classify_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs labelled ``<type>_<action>``; unknown types and actions are logged."""
    return events.classify_legs(_legs(spark, data_dir), report=True)


# As-of lookups and enrichment -------------------------------------------------------------


def asof_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, the first bar of its ticker strictly after the announcement, and its open."""
    out = asof.asof_entry(_legs(spark, data_dir), collapse_bars(_bars(spark, data_dir)))
    return out.select(*LEG_KEY, "ticker", "ann_date", "entry_date", "entry_open")


def asof_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, the last bar of its ticker on or before the effective time, and its close."""
    out = asof.asof_exit(_legs(spark, data_dir), collapse_bars(_bars(spark, data_dir)))
    return out.select(*LEG_KEY, "ticker", "eff_date", "exit_date", "exit_close")


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price record per (symbol, timestamp): first line's prices and the line count."""
    return collapse_bars(_bars(spark, data_dir))


def holding_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, entry and exit dates and the bar lines between them, for valid windows."""
    out = _enriched(spark, data_dir, NoHedge())
    return out.select(*LEG_KEY, "entry_date", "exit_date", "holding_period_trading_days")


def first_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg with a valid window, the open-to-close return on the entry day."""
    out = _enriched(spark, data_dir, NoHedge())
    return out.select(*LEG_KEY, "entry_date", "first_day_return")


def benchmark_hedge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, QQQ's own entry open, exit close and return over the leg's window."""
    out = _enriched(spark, data_dir, SingleBenchmarkHedge("QQQ"))
    return out.select(*LEG_KEY, "hedge_entry_open", "hedge_exit_close", "hedge_return")


def enrich_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified legs with the eleven enrichment columns, hedged with QQQ (coverage logged)."""
    return enrich_events(
        _classified(spark, data_dir), _bars(spark, data_dir), get_hedge("single_benchmark", "QQQ"), report=True
    )


def enrich_unhedged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified legs enriched with no hedge: excess return equals stock return."""
    return _enriched(spark, data_dir, get_hedge("no_hedge"))


def enrich_other_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified legs hedged with the second benchmark, named in lower case by the caller."""
    return _enriched(spark, data_dir, get_hedge("single_benchmark", "ixew"))


class StockCalendarBenchmarkHedge(Hedge):
    """An example of a user-supplied hedge: the benchmark priced on the *stock's* dates.

    It enters at the benchmark's open on the stock's entry date and exits at its close on the
    stock's exit date (first line in input order), so both legs of the trade span the same
    days; when the benchmark has no bar on either date the hedge is missing. It sees all bars
    and the four dates of each window, as every hedge does.
    """

    def __init__(self, symbol: str = "QQQ"):
        self.symbol = normalize_symbol_text(symbol)

    def apply(self, windows: DataFrame, bars: DataFrame, answers: DataFrame | None) -> DataFrame:
        bench = collapse_bars(bars.where(F.col("symbol") == self.symbol))
        at_entry = bench.select(F.col("date").alias("entry_date"), F.col("open").alias("hedge_entry_open"))
        at_exit = bench.select(F.col("date").alias("exit_date"), F.col("close").alias("hedge_exit_close"))
        out = windows.join(at_entry, "entry_date", "left").join(at_exit, "exit_date", "left")
        return out.withColumn("hedge_return", holding_return("hedge_entry_open", "hedge_exit_close"))


def enrich_custom_hedge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified legs enriched with a user-supplied hedge (QQQ on the stock's own dates)."""
    return _enriched(spark, data_dir, StockCalendarBenchmarkHedge("QQQ"))


# Statistics -------------------------------------------------------------------------------


def measurable_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hedged legs that have an excess return: the set every summary metric uses."""
    m = stats.measurable_legs(_enriched(spark, data_dir))
    return m.select(*LEG_KEY, "classification", "excess_return", "holding_period_trading_days", "first_day_return")


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: count, mean and exact median excess return, win rate and two averages."""
    return stats.class_summary(_enriched(spark, data_dir))


def class_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class summary with a sketch median, for very large classes."""
    return stats.class_summary(_enriched(spark, data_dir), approximate_median=True)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg, whether its excess return is over 2 sample deviations from its class mean."""
    flagged = stats.flag_outliers(_enriched(spark, data_dir), 2.0)
    return flagged.select(*LEG_KEY, "classification", "excess_return", "is_outlier")


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, measurable legs and how many are flagged at k = 2."""
    return stats.outlier_counts(stats.flag_outliers(_enriched(spark, data_dir), 2.0))


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of excess returns over all legs."""
    return stats.return_distribution(_enriched(spark, data_dir))


def return_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of excess return with exact count, min and max."""
    return stats.return_quartiles_approx(_enriched(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per class label, measurable or not."""
    return stats.class_counts(_classified(spark, data_dir))


def hedge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the summary hedged with QQQ next to the unhedged summary.

    Unhedged, the hedge return is 0.0 on every valid window, so the unhedged excess return is
    the stock return. One enrichment therefore serves both hedges: each leg is emitted once per
    hedge and the summary is grouped by class and hedge.
    """
    enriched = _enriched(spark, data_dir, SingleBenchmarkHedge("QQQ"))
    both = enriched.select(
        "classification", "holding_period_trading_days", "first_day_return",
        F.inline(F.array(
            F.struct(F.lit("QQQ").alias("hedge"), F.col("excess_return").alias("excess_return")),
            F.struct(F.lit("none").alias("hedge"), F.col("stock_return").alias("excess_return")),
        )),
    )
    return stats.class_summary(both, extra_keys=("hedge",))


# Audits and research ----------------------------------------------------------------------


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: rows dropped for bad dates and legs dropped for blank tickers."""
    return events.rejected_rows(read_announcements(spark, data_dir))


def unknown_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised event types and actions outside the canonical sets, with leg counts."""
    return events.unknown_vocabulary(_classified(spark, data_dir))


def bars_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last date and distinct symbols of the cleaned bars."""
    return bars_ops.bars_profile(_bars(spark, data_dir))


def symbol_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, date range and a sketch estimate of the distinct symbols."""
    return bars_ops.symbol_count_approx(_bars(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many legs got an excess return, the date ranges, and why legs failed."""
    bars = _bars(spark, data_dir)
    enriched = enrich_events(_classified(spark, data_dir), bars, SingleBenchmarkHedge("QQQ"), keep_diagnostics=True)
    return quality.enrichment_coverage(enriched, bars)


def unenriched_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg without an excess return and the first reason explaining it."""
    return quality.unenriched_legs(_enriched(spark, data_dir, SingleBenchmarkHedge("QQQ"), diagnostics=True))


def leg_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of action and event type, most frequent first."""
    return events.leg_frequencies(_legs(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct normalised tickers named by legs, sorted."""
    return events.distinct_tickers(_legs(spark, data_dir))


def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw type cells of the dated rows, exactly as stored, with row counts."""
    return events.distinct_event_types(events.events_with_valid_dates(read_announcements(spark, data_dir)))


def first_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten legs in source order."""
    return events.first_legs(_legs(spark, data_dir), 10)


def first_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty distinct bar symbols in order of first appearance."""
    return bars_ops.first_symbols(_bars(spark, data_dir), 20)


# Whole study ------------------------------------------------------------------------------


def event_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The hedged study from raw tables; writes both result folders and returns flagged legs."""
    out = output_dir or fresh_folder(spark, "event_study")
    result = run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir),
        hedge="single_benchmark", hedge_symbol="QQQ", threshold=2.0, output_dir=out,
    )
    return result.flagged


def event_study_unhedged(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The study with no hedge; writes both result folders and returns flagged legs."""
    out = output_dir or fresh_folder(spark, "event_study_unhedged")
    result = run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir),
        hedge="no_hedge", threshold=2.0, output_dir=out,
    )
    return result.flagged


def event_study_no_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The study with the summary off: legs are enriched and flagged, nothing is written."""
    result = run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir),
        threshold=2.0, output_dir=output_dir, run_summary=False, report=False,
    )
    return result.flagged.select(*LEG_KEY, "classification", "excess_return", "is_outlier")


def summarise_and_flag_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Class summary and flagged legs from hedged legs in one job; writes both folders."""
    out = output_dir or fresh_folder(spark, "summarise_and_flag")
    summary, _flagged = summarise_and_flag(_enriched(spark, data_dir), 2.0, out)
    return summary


def enriched_csv_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flagged legs of the study written as a CSV folder and read back, value for value."""
    out = output_dir or fresh_folder(spark, "enriched_csv")
    flagged = run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir), report=False,
        run_summary=False,
    ).flagged
    csv_io.write_csv(flagged, out)
    return csv_io.read_csv(spark, out, S.FLAGGED_SCHEMA)


def summary_csv_reload(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The summary folder written by the hedged study, read back as a typed table."""
    out = output_dir or fresh_folder(spark, "event_study")
    run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir), output_dir=out, report=False,
    )
    return csv_io.read_csv(spark, f"{out}/{csv_io.SUMMARY_FOLDER}", S.SUMMARY_SCHEMA)


# Incremental ------------------------------------------------------------------------------


def incremental_event_study(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The study kept in a store and updated run by run as deliveries are received.

    Deliveries are taken in order of arrival in four runs, cut at the quartiles of their
    arrival times; each run processes only the files not yet processed, re-prices stored legs
    whose tickers received bars, and rewrites the summary folder. Returns the stored legs after
    the last run, which equal the hedged study on all files.
    """
    store = IncrementalStudy(spark, store_dir or fresh_folder(spark, "incremental_study"))
    deliveries = read_deliveries(spark, data_dir)
    announcements, raw_bars = read_announcements(spark, data_dir), read_daily_bars(spark, data_dir)
    # Three timestamps from a one-row sketch aggregate: the run boundaries.
    cuts = deliveries.agg(F.percentile_approx("received_at", [0.25, 0.5, 0.75]).alias("q")).first()["q"] or []
    for until in [*cuts, None]:
        store.run(deliveries, announcements, raw_bars, received_until=until, summary_dir=store.root)
    return store.enriched().select(*STORED_LEG_COLUMNS)


def delivery_withdrawal(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """A stored study after faulty files were taken back out, as if they had never come.

    Taken out are bar files with a time of day in their dates, whose bars miss their day's midnight
    events, and workbooks that re-issue an earlier one. Returns the stored legs that are left.
    """
    store = IncrementalStudy(spark, store_dir or fresh_folder(spark, "study_with_withdrawals"))
    deliveries, raw_bars = read_deliveries(spark, data_dir), read_daily_bars(spark, data_dir)
    store.run(deliveries, read_announcements(spark, data_dir), raw_bars, summary_dir=store.root)
    timed = raw_bars.where(F.date_trunc("day", "Date") != F.col("Date")).select("delivery_id")
    reissued = deliveries.where((F.col("kind") == "events") & F.contains("file_name", F.lit("_rev2"))).select("delivery_id")
    return store.withdraw(timed.unionByName(reissued).distinct(), store.root).select(*STORED_LEG_COLUMNS)


# Further data-quality reports ---------------------------------------------------------------


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated bars whose prices disagree, with first and last line in input order."""
    return quality.bar_restatements(_bars(spark, data_dir))


def repeated_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs repeated by pasted rows or re-issued workbooks, with their effective-date range."""
    return quality.repeated_legs(_legs(spark, data_dir))


def workbook_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, days between its latest announcement and its arrival; backfills flagged."""
    parsed = events.parse_event_dates(read_announcements(spark, data_dir))
    return quality.workbook_arrival_lag(parsed, read_deliveries(spark, data_dir))
