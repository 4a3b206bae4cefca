"""Return arithmetic on prices, null-safe and free of NaN.

Missing prices are SQL nulls (NaN is turned into null when bars are loaded), and a zero
denominator yields null rather than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into SQL null; other values pass through."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def holding_return(entry_open: Column | str, exit_close: Column | str) -> Column:
    """``(exit_close - entry_open) / entry_open``; null if either price is null or zero."""
    o, c = _col(entry_open), _col(exit_close)
    return F.when((o != 0) & (c != 0), (c - o) / o)


def intraday_return(open_: Column | str, close: Column | str) -> Column:
    """``(close - open) / open`` on one bar; only the open is guarded, so a zero close is -1."""
    o, c = _col(open_), _col(close)
    return F.when(o != 0, (c - o) / o)


def excess_return(stock_return: Column | str, hedge_return: Column | str) -> Column:
    """Stock return minus hedge return; null when either is null."""
    return _col(stock_return) - _col(hedge_return)
