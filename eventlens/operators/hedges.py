"""Hedges: what an event leg's return is measured against.

A hedge turns holding windows into three columns, ``hedge_entry_open``, ``hedge_exit_close`` and
``hedge_return``. It receives the distinct windows (with ``ann_date``, ``eff_date``,
``entry_date``, ``exit_date`` and ``valid``; results for invalid windows are discarded), all
cleaned bars, and the answers to any as-of probes it asked for. Probes are answered in the same
sweep that prices the stocks, so a benchmark hedge costs no second scan of the bars.

To write your own hedge, subclass :class:`Hedge` and implement :meth:`Hedge.apply`; override
:meth:`Hedge.probes` if it needs as-of lookups on some symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.returns import holding_return
from eventlens.session import stored_side

HEDGE_COLUMNS = ("hedge_entry_open", "hedge_exit_close", "hedge_return")
DEFAULT_BENCHMARK = "QQQ"


class Hedge:
    """Base class of hedges; subclasses add the three hedge columns to a windows table."""

    def probes(self, windows: DataFrame) -> DataFrame | None:
        """As-of probes ``(symbol, t)`` this hedge needs, or None."""
        return None

    def apply(self, windows: DataFrame, bars: DataFrame, answers: DataFrame | None) -> DataFrame:
        """Return ``windows`` with ``hedge_entry_open``, ``hedge_exit_close``, ``hedge_return``.

        ``answers`` holds ``symbol, t, next_bar, prev_bar`` for the probes asked for.
        """
        raise NotImplementedError


class NoHedge(Hedge):
    """No hedge: return 0.0 and no prices, so the excess return is the stock return."""

    def apply(self, windows: DataFrame, bars: DataFrame, answers: DataFrame | None) -> DataFrame:
        return windows.withColumns({
            "hedge_entry_open": F.lit(None).cast("double"),
            "hedge_exit_close": F.lit(None).cast("double"),
            "hedge_return": F.lit(0.0),
        })


def normalize_symbol_text(symbol: str) -> str:
    """A symbol parameter as bars store it: stripped and upper-cased."""
    return symbol.strip().upper()


class SingleBenchmarkHedge(Hedge):
    """Hedge with one benchmark symbol on the benchmark's own trading calendar.

    The benchmark enters at the open of its first bar strictly after the announcement and exits
    at the close of its last bar on or before the effective time — not at the stock's dates. If
    either bar is missing or the exit precedes the entry, the three columns are null. The hedge
    return is null when either price is null or zero. Prices come from the first line in input
    order of each benchmark bar.
    """

    def __init__(self, symbol: str = DEFAULT_BENCHMARK):
        self.symbol = normalize_symbol_text(symbol)

    def probes(self, windows: DataFrame) -> DataFrame:
        # Distinct event times only: their number is bounded by the calendar, not by the legs,
        # so the benchmark's single sweep partition stays small.
        return windows.select(
            F.lit(self.symbol).alias("symbol"),
            F.explode(F.array("ann_date", "eff_date")).alias("t"),
        ).distinct()

    def apply(self, windows: DataFrame, bars: DataFrame, answers: DataFrame | None) -> DataFrame:
        # One row per distinct event time: stored, and broadcast while small, so legs sharing an
        # announcement date (a rebalance day) never pile into one join task.
        mine = stored_side(answers.where(F.col("symbol") == self.symbol))
        entry = mine.select(
            F.col("t").alias("ann_date"),
            F.col("next_bar.date").alias("_h_entry_date"),
            F.col("next_bar.open").alias("_h_entry_open"),
        )
        exit_ = mine.select(
            F.col("t").alias("eff_date"),
            F.col("prev_bar.date").alias("_h_exit_date"),
            F.col("prev_bar.close").alias("_h_exit_close"),
        )
        joined = windows.join(entry, "ann_date", "left").join(exit_, "eff_date", "left")
        ok = (
            F.col("_h_entry_date").isNotNull()
            & F.col("_h_exit_date").isNotNull()
            & (F.col("_h_exit_date") >= F.col("_h_entry_date"))
        )
        return joined.withColumns({
            "hedge_entry_open": F.when(ok, F.col("_h_entry_open")),
            "hedge_exit_close": F.when(ok, F.col("_h_exit_close")),
            "hedge_return": F.when(ok, holding_return("_h_entry_open", "_h_exit_close")),
        }).drop("_h_entry_date", "_h_entry_open", "_h_exit_date", "_h_exit_close")


HEDGE_NAMES = ("single_benchmark", "no_hedge")


def get_hedge(name: str = "single_benchmark", symbol: str | None = None) -> Hedge:
    """Pick a hedge by name: ``single_benchmark`` (default symbol QQQ) or ``no_hedge``.

    Any other name raises ``ValueError`` before any data is read.
    """
    if name == "single_benchmark":
        return SingleBenchmarkHedge(symbol if symbol is not None else DEFAULT_BENCHMARK)
    if name == "no_hedge":
        return NoHedge()
    raise ValueError(f"unknown hedge {name!r}; expected one of {', '.join(HEDGE_NAMES)}")
