"""Price every leg: entry and exit bars, holding period, stock, hedge, excess and first-day returns.

All eleven added values depend only on the leg's ticker, announcement and effective times, so the
work is done once per distinct *window* ``(ticker, ann_date, eff_date)`` and joined back to the
legs at the end. Repeated legs, however many, cost one window.

Plan: bars collapse to one row per (symbol, timestamp) with partial aggregation (shuffle 1),
window probes and hedge probes join them in one as-of sweep partitioned by symbol (shuffle 2),
whose probe rows are stored once as a table in the shared folder; the hedge answers (one row
per distinct event time) join the windows by stored, and broadcast while small, and the priced
windows join the legs (shuffle 3, skew-split by adaptive execution). The bars are read exactly
once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.errors import DataQualityError
from eventlens.functions.returns import excess_return, holding_return, intraday_return
from eventlens.operators.asof import sweep
from eventlens.operators.bars import collapse_bars, require_price_columns
from eventlens.operators.hedges import HEDGE_COLUMNS, Hedge, SingleBenchmarkHedge
from eventlens.session import checkpointed

log = logging.getLogger(__name__)

WINDOW = ("symbol", "ann_date", "eff_date")
DIAGNOSTIC_COLUMNS = ("found_entry_date", "found_exit_date", "ticker_has_bars")


def _window_probes(windows: DataFrame) -> DataFrame:
    return windows.select(
        "symbol",
        F.inline(F.array(
            F.struct(F.col("ann_date").alias("t"), F.lit(0).alias("role")),
            F.struct(F.col("eff_date").alias("t"), F.lit(1).alias("role")),
        )),
        "ann_date",
        "eff_date",
    )


def stock_windows(
    windows: DataFrame, bars: DataFrame, extra_probes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Stock-side as-of results for distinct windows ``(symbol, ann_date, eff_date)``.

    Returns ``(stock, answers)``: per window the unmasked entry and exit bars, the line count
    between them, the first-day return, ``valid`` and ``ticker_has_bars``; and the as-of answers
    (``symbol, t, next_bar, prev_bar``) for ``extra_probes``, answered in the same sweep.
    """
    require_price_columns(bars)
    collapsed = collapse_bars(bars)
    probes = _window_probes(windows)
    if extra_probes is not None:
        probes = probes.unionByName(
            extra_probes.select(
                "symbol", "t", F.lit(2).alias("role"),
                F.lit(None).cast("timestamp_ntz").alias("ann_date"),
                F.lit(None).cast("timestamp_ntz").alias("eff_date"),
            )
        )
    # The probe results feed the stock windows and every hedge lookup. Catalyst pushes different
    # filters into each branch, so without materialising them the bars would be scanned, collapsed
    # and swept once per branch; the stored probe rows are few compared with the bars.
    swept = checkpointed(sweep(collapsed, probes), "asof-probes")
    at_ann, at_eff = F.col("role") == 0, F.col("role") == 1
    # Grouping by keys that start with the sweep's partition key needs no new shuffle.
    found = swept.where(F.col("role") < 2).groupBy("symbol", "ann_date", "eff_date").agg(
        F.max(F.when(at_ann, F.col("next_bar"))).alias("entry_bar"),
        F.max(F.when(at_ann, F.col("rows_through"))).alias("rows_ann"),
        F.max(F.when(at_eff, F.col("prev_bar"))).alias("exit_bar"),
        F.max(F.when(at_eff, F.col("next_bar"))).alias("after_eff_bar"),
        F.max(F.when(at_eff, F.col("rows_through"))).alias("rows_eff"),
    )
    answers = (
        swept.where(F.col("role") == 2).select("symbol", "t", "next_bar", "prev_bar")
        if extra_probes is not None
        else None
    )
    return windows_of_bars(found.withColumns({
        "bar_lines": F.col("rows_eff") - F.col("rows_ann"),
        "ticker_has_bars": F.col("exit_bar").isNotNull() | F.col("after_eff_bar").isNotNull(),
    })), answers


def windows_of_bars(found: DataFrame) -> DataFrame:
    """Stock-side results from each window's ``entry_bar``, ``exit_bar``, ``bar_lines`` and ``ticker_has_bars``."""
    valid = (
        F.col("entry_bar.date").isNotNull()
        & F.col("exit_bar.date").isNotNull()
        & (F.col("exit_bar.date") >= F.col("entry_bar.date"))
    )
    return found.select(
        "symbol", "ann_date", "eff_date",
        valid.alias("valid"),
        F.col("entry_bar.date").alias("entry_date"),
        F.col("exit_bar.date").alias("exit_date"),
        F.col("entry_bar.open").alias("entry_open"),
        F.col("exit_bar.close").alias("exit_close"),
        F.col("bar_lines").alias("holding_period_trading_days"),
        intraday_return("entry_bar.open", "entry_bar.close").alias("first_day_return"),
        "ticker_has_bars",
    )


def window_bars(windows: DataFrame, records: DataFrame) -> DataFrame:
    """Each window's entry and exit bar by ``records``, in a form that :func:`merge_window_bars` joins.

    ``records`` are price records with the place of their first line, as a price store has them.
    """
    place = ("delivery_id", "row_in_file")
    swept = sweep(records, _window_probes(windows), ("date", *place, "open", "close"))
    at_ann, at_eff = F.col("role") == 0, F.col("role") == 1
    # Of bars at one time the first line counts: turned round, its place is the largest.
    turned = F.struct("prev_bar.date", *[F.bitwise_not(F.coalesce(f"prev_bar.{c}", F.lit(-(2**63)))).alias(c) for c in place],
                      "prev_bar.open", "prev_bar.close")
    return swept.groupBy(*WINDOW).agg(
        F.max(F.when(at_ann, F.col("next_bar"))).alias("entry_bar"),
        F.max(F.when(at_eff & F.col("prev_bar").isNotNull(), turned)).alias("exit_bar"),
        F.sum(F.when(at_eff, F.col("rows_through")).otherwise(-F.col("rows_through"))).alias("bar_lines"),
        F.max(F.col("prev_bar").isNotNull() | F.col("next_bar").isNotNull()).alias("ticker_has_bars"))


def merge_window_bars(parts: DataFrame) -> DataFrame:
    """One row per window from rows that :func:`window_bars` made of separate lines."""
    return parts.groupBy(*WINDOW).agg(
        F.min("entry_bar").alias("entry_bar"), F.max("exit_bar").alias("exit_bar"),
        F.sum("bar_lines").alias("bar_lines"), F.max("ticker_has_bars").alias("ticker_has_bars"))


def finish_windows(
    stock: DataFrame,
    bars: DataFrame,
    hedge: Hedge,
    answers: DataFrame | None,
    keep_diagnostics: bool = False,
) -> DataFrame:
    """Apply the hedge to stock-side window results and mask invalid windows.

    The hedge sees every window; its columns are masked wherever the stock window is invalid,
    so a hedge never has to check validity itself.
    """
    priced = hedge.apply(stock, bars, answers)
    missing = [c for c in HEDGE_COLUMNS if c not in priced.columns]
    if missing:
        raise DataQualityError(f"hedge did not produce {', '.join(missing)}")

    def masked(c: str):
        return F.when(F.col("valid"), F.col(c))

    stock_return = holding_return("entry_open", "exit_close")
    return priced.select(
        "symbol", "ann_date", "eff_date",
        masked("entry_date").alias("entry_date"),
        masked("exit_date").alias("exit_date"),
        masked("entry_open").alias("entry_open"),
        masked("exit_close").alias("exit_close"),
        masked("hedge_entry_open").cast("double").alias("hedge_entry_open"),
        masked("hedge_exit_close").cast("double").alias("hedge_exit_close"),
        masked("holding_period_trading_days").cast("bigint").alias("holding_period_trading_days"),
        F.when(F.col("valid"), stock_return).alias("stock_return"),
        masked("hedge_return").cast("double").alias("hedge_return"),
        F.when(F.col("valid"), excess_return(stock_return, F.col("hedge_return"))).alias("excess_return"),
        masked("first_day_return").alias("first_day_return"),
        *(
            [
                F.col("entry_date").alias("found_entry_date"),
                F.col("exit_date").alias("found_exit_date"),
                "ticker_has_bars",
            ]
            if keep_diagnostics
            else []
        ),
    )


def price_windows(
    windows: DataFrame, bars: DataFrame, hedge: Hedge, keep_diagnostics: bool = False
) -> DataFrame:
    """Enrichment columns for distinct windows ``(symbol, ann_date, eff_date)``."""
    stock, answers = stock_windows(windows, bars, hedge.probes(windows))
    return finish_windows(stock, bars, hedge, answers, keep_diagnostics)


def leg_windows(legs: DataFrame) -> DataFrame:
    """Distinct ``(symbol, ann_date, eff_date)`` windows of legs with a ticker and both dates."""
    return (
        legs.where(
            F.col("ticker").isNotNull() & F.col("ann_date").isNotNull() & F.col("eff_date").isNotNull()
        )
        .select(F.col("ticker").alias("symbol"), "ann_date", "eff_date")
        .distinct()
    )


def attach_windows(legs: DataFrame, priced: DataFrame) -> DataFrame:
    """Join priced windows back to the legs; leg columns first and unchanged.

    Each window has one priced row, so a key repeated by many copied legs is skewed on the legs
    side only; adaptive execution splits such a partition and replicates the single window row.
    """
    priced = priced.withColumnRenamed("symbol", "ticker")
    added = [c for c in priced.columns if c not in ("ticker", "ann_date", "eff_date")]
    joined = legs.join(priced, ["ticker", "ann_date", "eff_date"], "left")
    return joined.select(*legs.columns, *added)


def enrich_events(
    legs: DataFrame,
    bars: DataFrame,
    hedge: Hedge | None = None,
    keep_diagnostics: bool = False,
    report: bool = False,
) -> DataFrame:
    """Append the eleven enrichment columns to every leg; leg columns stay unchanged.

    Needs ``ticker``, ``ann_date`` and ``eff_date`` on the legs and ``date``, ``symbol``,
    ``open`` and ``close`` on the bars (checked before any job runs). A window is valid when the
    ticker has a bar in ``(ann_date, eff_date]``; otherwise all eleven columns are null. Legs of
    unknown tickers stay, with nulls. With ``keep_diagnostics`` the unmasked entry and exit
    dates and whether the ticker has any bar are kept too, for coverage reports. With ``report``
    the total, enriched and unenriched legs are logged with percentages (one aggregate job).
    """
    for c in ("ticker", "ann_date", "eff_date"):
        if c not in legs.columns:
            raise DataQualityError(f"legs lack column {c} needed for enrichment")
    require_price_columns(bars)
    hedge = hedge if hedge is not None else SingleBenchmarkHedge()
    priced = price_windows(leg_windows(legs), bars, hedge, keep_diagnostics)
    enriched = attach_windows(legs, priced)
    if report:
        log_enrichment(enriched)
    return enriched


def log_enrichment(enriched: DataFrame) -> None:
    """Log total, enriched and unenriched legs with percentages (0% unenriched with no legs)."""
    row = enriched.agg(F.count(F.lit(1)).alias("total"), F.count("excess_return").alias("priced")).first()
    total, priced = row["total"], row["priced"]
    missing = total - priced
    share = 100.0 * missing / total if total else 0.0
    log.info(
        "enrichment: %s legs, %s enriched (%.2f%%), %s unenriched (%.2f%%)",
        total, priced, 100.0 - share if total else 0.0, missing, share,
    )
