"""What happens inside and before a leg's window: daily path, missing benchmark days, own betas.

Windows meet the bars of their ticker month by month: an equi-join whose groups stay small, however
many windows and bars a ticker has, where a join on the ticker alone would pair them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.returns import excess_return, holding_return
from eventlens.operators.asof import sweep
from eventlens.operators.bars import stored_prices
from eventlens.operators.enrich import leg_windows, stock_windows
from eventlens.operators.hedges import DEFAULT_BENCHMARK, SingleBenchmarkHedge, normalize_symbol_text
from eventlens.operators.stats import measurable_legs
from eventlens.session import stored_side

WINDOW = ("ticker", "ann_date", "eff_date")


def _month(c: str) -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


def bars_inside(windows: DataFrame, bars: DataFrame) -> DataFrame:
    """``windows`` with each row of ``bars`` of their ``ticker`` from ``entry_date`` to ``exit_date``."""
    months = F.sequence(_month("entry_date"), _month("exit_date"), F.expr("INTERVAL 1 MONTH"))
    monthly = bars.withColumnRenamed("symbol", "ticker").withColumn("_month", _month("date"))
    return (
        windows.withColumn("_month", F.explode(months))
        .join(monthly, ["ticker", "_month"])
        .where(F.col("date").between(F.col("entry_date"), F.col("exit_date")))
        .drop("_month")
    )


def benchmark_gaps(legs: DataFrame, bars: DataFrame, benchmarks: Sequence[str]) -> DataFrame:
    """Legs whose ticker has bars in the window while a benchmark has none, one row per missing day.

    Adds ``benchmark`` and ``missing_date`` to the columns of ``legs``: each day on which the ticker
    has a bar after ``ann_date`` and up to ``eff_date``. Bars without prices count as bars.
    """
    names = sorted({normalize_symbol_text(b) for b in benchmarks})
    windows = leg_windows(legs)
    probes = reduce(DataFrame.unionByName, (SingleBenchmarkHedge(b).probes(windows) for b in names))
    stock, answers = stock_windows(windows, bars, probes)
    last = stored_side(answers.select(
        F.col("symbol").alias("benchmark"), F.col("t").alias("eff_date"), F.col("prev_bar.date").alias("_last")))
    gaps = (
        stock.where("valid")
        .select(F.col("symbol").alias("ticker"), "ann_date", "eff_date", "entry_date", "exit_date",
                F.explode(F.array(*map(F.lit, names))).alias("benchmark"))
        .join(last, ["benchmark", "eff_date"], "left")
        .where(F.col("_last").isNull() | (F.col("_last") <= F.col("ann_date")))
    )
    days = bars_inside(gaps, bars.select("symbol", "date").distinct()).select(
        *WINDOW, "benchmark", F.col("date").cast("date").alias("missing_date")).distinct()
    return legs.join(days, list(WINDOW)).select(*legs.columns, "benchmark", "missing_date")


def holding_values(windows: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """``windows`` with one row per bar from entry to exit: its ``date`` and number ``day``, and the excess
    return ``_value`` since entry, null without a usable price.

    The benchmark counts at its last bar after the announcement and up to that date; without one the bar
    has no row.
    """
    prices = stored_prices(bars)
    numbered = bars_inside(windows, prices.select("symbol", "date", "close")).withColumn(
        "day", F.row_number().over(Window.partitionBy("classification", *WINDOW).orderBy("date")).cast("bigint"))

    name = normalize_symbol_text(benchmark)
    dates = prices.select(F.lit(name).alias("symbol"), F.col("date").alias("t")).distinct()
    hedge = stored_side(sweep(prices.where(F.col("symbol") == name), dates).select(
        F.col("t").alias("date"), F.col("prev_bar.date").alias("_hedge_date"), F.col("prev_bar.close").alias("_hedge_close")))
    value = excess_return(holding_return("entry_open", "close"), holding_return("hedge_entry_open", "_hedge_close"))
    return numbered.join(hedge, "date").where(F.col("_hedge_date") > F.col("ann_date")).withColumn("_value", value)


def excess_return_path(enriched: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Mean excess return since entry per class and holding day, with its legs and win rate.

    ``enriched`` must be hedged with ``benchmark``. Days are the ticker's bars from entry to exit,
    counted from 1. The benchmark counts at its last bar after the announcement and up to that day.
    A day without a usable price on either side adds no value; nothing is filled in.
    """
    # Equal legs are priced once and count as often as they occur.
    same = ["classification", *WINDOW, "entry_date", "exit_date", "entry_open", "hedge_entry_open"]
    windows = measurable_legs(enriched).groupBy(*same).agg(F.count(F.lit(1)).alias("_legs"))
    values = holding_values(windows, bars, benchmark)
    return (
        values.where(F.col("_value").isNotNull())
        .groupBy("classification", "day")
        .agg(
            F.sum("_legs").alias("legs"),
            (F.sum(F.col("_value") * F.col("_legs")) / F.sum("_legs")).alias("mean_excess_return"),
            (F.sum(F.when(F.col("_value") > 0, F.col("_legs")).otherwise(0)) / F.sum("_legs")).alias("win_rate"),
        )
        .orderBy(F.asc_nulls_first("classification"), "day")
    )


def beta_hedged_returns(
    enriched: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK, least_pairs: int = 20, most_days: int = 7
) -> DataFrame:
    """Measurable legs with ``pairs``, ``beta`` and ``beta_excess_return``.

    ``beta`` is the covariance of the ticker's and the benchmark's close-to-close returns over the
    benchmark's variance, up to the announcement. Returns span neighbouring dates on which both have
    a close above 0, at most ``most_days`` apart. It is null with fewer than ``least_pairs`` returns
    or a benchmark that never moved. Running moments per ticker serve all its legs in one pass.
    """
    legs = measurable_legs(enriched)
    closes = stored_prices(bars).where("close > 0").select("symbol", "date", "close")
    hedge = stored_side(closes.where(F.col("symbol") == normalize_symbol_text(benchmark)).select(
        "date", F.col("close").alias("hedge_close")))
    before = Window.partitionBy("symbol").orderBy("date")
    near = F.col("date") <= F.lag("date").over(before) + F.make_dt_interval(F.lit(most_days))
    change = lambda c: F.when(near, F.col(c) / F.lag(c).over(before) - 1)
    returns = closes.join(hedge, "date").select(
        "symbol", "date", change("close").alias("x"), change("hedge_close").alias("y"), F.lit(0).alias("asked"))
    asked = legs.select(F.col("ticker").alias("symbol"), F.col("ann_date").alias("date")).distinct().withColumn("asked", F.lit(1))
    so_far = Window.partitionBy("symbol").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    moments = returns.unionByName(asked, allowMissingColumns=True).select(
        F.col("symbol").alias("ticker"), F.col("date").alias("ann_date"), "asked",
        F.count("x").over(so_far).alias("pairs"), F.covar_samp("x", "y").over(so_far).alias("_both"),
        F.var_samp("y").over(so_far).alias("_own")).where("asked = 1")
    beta = F.when((F.col("pairs") >= least_pairs) & (F.col("_own") > 0), F.col("_both") / F.col("_own"))
    found = moments.select("ticker", "ann_date", "pairs", beta.alias("beta"))
    return legs.join(found, ["ticker", "ann_date"]).select(
        *legs.columns, "pairs", "beta", (F.col("stock_return") - F.col("beta") * F.col("hedge_return")).alias("beta_excess_return"))
