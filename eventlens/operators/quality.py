"""Data-quality reports on enrichment: coverage and the reason each unpriced leg failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.dates import zoneless
from eventlens.operators.enrich import DIAGNOSTIC_COLUMNS


def _require_diagnostics(enriched: DataFrame) -> None:
    missing = [c for c in DIAGNOSTIC_COLUMNS if c not in enriched.columns]
    if missing:
        raise ValueError(
            "coverage needs legs enriched with keep_diagnostics=True; missing " + ", ".join(missing)
        )


def enrichment_coverage(enriched: DataFrame, bars: DataFrame, bar_range: tuple | None = None) -> DataFrame:
    """One row: leg counts, bar and announcement date ranges, and failure reasons.

    ``enriched`` must carry the diagnostics of ``enrich_events(..., keep_diagnostics=True)``;
    reasons use the dates found before invalid windows were nulled, so one leg may count as both
    ``no_entry_legs`` and ``no_exit_legs``. ``bar_range`` (first, last bar date), when already
    known, saves the pass over the bars.
    """
    _require_diagnostics(enriched)
    # The bar range is one aggregate row, read as two scalars for the leg aggregate below.
    first_bar, last_bar = bar_range if bar_range is not None else bars.agg(F.min("date"), F.max("date")).first()
    entry, exit_ = F.col("found_entry_date"), F.col("found_exit_date")
    first_bar_col = zoneless(first_bar)
    total = F.count(F.lit(1))
    enriched_n = F.count("excess_return")
    return enriched.agg(
        total.alias("total_legs"),
        enriched_n.alias("enriched_legs"),
        (total - enriched_n).alias("unenriched_legs"),
        F.coalesce(100.0 * (total - enriched_n) / F.nullif(total, F.lit(0)), F.lit(0.0)).alias("pct_unenriched"),
        first_bar_col.alias("first_bar_date"),
        zoneless(last_bar).alias("last_bar_date"),
        F.min("ann_date").alias("first_ann_date"),
        F.max("ann_date").alias("last_ann_date"),
        F.count_if(F.col("ann_date") < first_bar_col).alias("legs_before_first_bar"),
        F.count_if(entry.isNull()).alias("no_entry_legs"),
        F.count_if(exit_.isNull()).alias("no_exit_legs"),
        F.count_if(entry.isNotNull() & exit_.isNotNull() & (exit_ < entry)).alias("empty_window_legs"),
    )


def unenriched_legs(enriched: DataFrame) -> DataFrame:
    """Every leg without an excess return, with the first reason that explains it.

    Reasons in order: ``no_bars``, ``no_entry``, ``no_exit``, ``empty_window``,
    ``no_stock_return`` (a missing or zero entry open or exit close) and ``no_hedge_return``.
    """
    _require_diagnostics(enriched)
    entry, exit_ = F.col("found_entry_date"), F.col("found_exit_date")
    reason = (
        F.when(~F.coalesce(F.col("ticker_has_bars"), F.lit(False)), F.lit("no_bars"))
        .when(entry.isNull(), F.lit("no_entry"))
        .when(exit_.isNull(), F.lit("no_exit"))
        .when(exit_ < entry, F.lit("empty_window"))
        .when(F.col("stock_return").isNull(), F.lit("no_stock_return"))
        .otherwise(F.lit("no_hedge_return"))
    )
    return enriched.where(F.col("excess_return").isNull()).select(
        "delivery_id", "sheet_row", "action", "ticker", "ann_date", "eff_date", reason.alias("reason")
    )


def bar_restatements(bars: DataFrame, order_cols=("delivery_id", "row_in_file")) -> DataFrame:
    """Repeated bars (same symbol and timestamp) whose prices disagree.

    Pricing takes the first line in input order, so a later restated line never changes a
    return; this lists where that choice matters: line count, the first and last line's prices
    in input order, and the lowest and highest close. All aggregates combine partially, so a
    pair repeated in many files costs one row per partition before the shuffle.
    """
    order = F.struct(*order_cols)
    prices = F.struct("open", "close")
    grouped = bars.where(F.col("symbol").isNotNull()).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.min_by(prices, order).alias("first"),
        F.max_by(prices, order).alias("last"),
        F.min("open").alias("_min_open"), F.max("open").alias("_max_open"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.count("open").alias("_n_open"), F.count("close").alias("_n_close"),
    )
    mixed_nulls = ((F.col("_n_open") > 0) & (F.col("_n_open") < F.col("bar_rows"))) | (
        (F.col("_n_close") > 0) & (F.col("_n_close") < F.col("bar_rows"))
    )
    differ = (F.col("_min_open") != F.col("_max_open")) | (F.col("min_close") != F.col("max_close")) | mixed_nulls
    return grouped.where((F.col("bar_rows") > 1) & differ).select(
        "symbol", "date", "bar_rows",
        F.col("first.open").alias("first_open"), F.col("first.close").alias("first_close"),
        F.col("last.open").alias("last_open"), F.col("last.close").alias("last_close"),
        "min_close", "max_close",
    )


def repeated_legs(legs: DataFrame) -> DataFrame:
    """Legs naming the same ticker, action and announcement time more than once.

    Rows pasted twice in a sheet and rows repeated by re-issued workbooks (often with a
    corrected effective date) all stay in the study as separate legs; this shows where, with the
    first and last workbook and the range of effective dates among the repeats.
    """
    return (
        legs.groupBy("ticker", "action", "ann_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
            F.min("eff_date").alias("first_eff_date"),
            F.max("eff_date").alias("last_eff_date"),
        )
        .where(F.col("legs") > 1)
    )


def workbook_arrival_lag(parsed: DataFrame, deliveries: DataFrame, backfill_days: int = 90) -> DataFrame:
    """Per workbook: its announcement dates, arrival time and how long after them it arrived.

    ``parsed`` holds raw rows with parsed ``ann_date``. A workbook arriving more than
    ``backfill_days`` after its latest announcement is a backfill: its events were priced late.
    Workbooks whose dates all fail to parse have null dates and lag.
    """
    per_workbook = parsed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ann_date").alias("first_ann_date"),
        F.max("ann_date").alias("last_ann_date"),
    )
    listed = deliveries.where(F.col("kind") == "events").select("delivery_id", "file_name", "received_at")
    lag = F.datediff(F.to_date("received_at"), F.to_date("last_ann_date"))
    return per_workbook.join(listed, "delivery_id").select(
        "delivery_id", "file_name", "received_at", "rows", "first_ann_date", "last_ann_date",
        lag.alias("lag_days"),
        F.coalesce(lag > F.lit(backfill_days), F.lit(False)).alias("is_backfill"),
    )


def unpaired_workbooks(deliveries: DataFrame, enriched: DataFrame) -> DataFrame:
    """Workbooks delivered without a bar file of the same name ending, and how their legs fared.

    ``enriched`` needs its diagnostic columns. ``legs_with_bars`` counts legs whose ticker has a bar
    in any file, ``legs_with_window`` those with a bar inside the window.
    """
    bar_file = F.regexp_replace("file_name", r"^index_changes_(.*)\.xlsx$", "daily_bars_$1.parquet")
    bar_files = deliveries.where("kind = 'bars'").select(F.col("file_name").alias("_bar_file"))
    unpaired = deliveries.where("kind = 'events'").withColumn("_bar_file", bar_file).join(bar_files, "_bar_file", "left_anti")
    counts = enriched.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if("ticker_has_bars").alias("legs_with_bars"),
        F.count("entry_date").alias("legs_with_window"),
    )
    return unpaired.join(counts, "delivery_id", "left").select(
        "delivery_id", "file_name", "received_at",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("legs", "legs_with_bars", "legs_with_window")))
