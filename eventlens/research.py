"""Ready-made research jobs beside the standard study.

Every function takes ``(spark, data_dir)`` as those of :mod:`eventlens.jobs` do and returns a
DataFrame. Result folders go to a fresh folder in the session's shared folder unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators import changes, paths, quality, quarantine, revisions, stats, strategies
from eventlens.operators.bars import load_bars, stored_prices
from eventlens.operators.enrich import enrich_events
from eventlens.operators.events import classify_legs, load_events
from eventlens.operators.hedges import Hedge, NoHedge
from eventlens.operators.quantiles import exact_quantiles, null_safe_join
from eventlens.plans.study import Stages, load_all, run_event_study
from eventlens.session import checkpointed, fresh_folder, stored_side
from eventlens.sources.tables import read_announcements, read_daily_bars, read_deliveries

KEY = S.LEG_KEY


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_events(read_announcements(spark, data_dir))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bars(read_daily_bars(spark, data_dir))


def _priced(spark: SparkSession, data_dir: str, hedge: Hedge | None = None, diagnostics: bool = False) -> DataFrame:
    return enrich_events(classify_legs(_legs(spark, data_dir)), _bars(spark, data_dir), hedge, diagnostics)


def _priced_with_prices(spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Priced legs and the price records behind them, which are collapsed once for both."""
    prices = stored_prices(_bars(spark, data_dir), also)
    return enrich_events(classify_legs(_legs(spark, data_dir)), prices), prices


def corrected_event_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The hedged study on each index change once, in the version delivered last.

    Pasted rows and re-issued workbooks then no longer count twice. Writes both result folders.
    """
    deliveries = read_deliveries(spark, data_dir)

    def load(announcements: DataFrame, raw_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
        legs, bars = load_all(announcements, raw_bars)
        return changes.latest_versions(legs, deliveries), bars

    flagged = run_event_study(
        read_announcements(spark, data_dir), read_daily_bars(spark, data_dir), hedge_symbol="QQQ",
        output_dir=output_dir or fresh_folder(spark, "corrected_event_study"), stages=Stages(load=load)).flagged
    return flagged.select(
        *KEY, "ticker", "ann_date", "eff_date", "classification", "entry_date", "exit_date", "holding_period_trading_days",
        "stock_return", "hedge_return", "excess_return", "first_day_return", "is_outlier", "versions")


def index_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's stays in the index, from the latest version of every change."""
    return changes.index_membership(changes.latest_versions(_legs(spark, data_dir), read_deliveries(spark, data_dir)))


def class_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class summary for each year of announcements, to see whether the index effect changes."""
    return stats.class_summary(_priced(spark, data_dir).withColumn("ann_year", F.year("ann_date")), extra_keys=("ann_year",))


def benchmark_gaps(spark: SparkSession, data_dir: str, benchmarks: tuple[str, ...] = ("QQQ", "IXEW")) -> DataFrame:
    """Days for which benchmark data is missing although the leg's own ticker traded."""
    gaps = paths.benchmark_gaps(_legs(spark, data_dir), _bars(spark, data_dir), benchmarks)
    return gaps.select(*KEY, "benchmark", "missing_date", "ticker", "ann_date", "eff_date")


def excess_return_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the excess return over QQQ builds up day by day, per class."""
    return paths.excess_return_path(*_priced_with_prices(spark, data_dir), "QQQ")


def beta_hedged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs hedged by their ticker's own sensitivity to QQQ before the announcement."""
    found = paths.beta_hedged_returns(*_priced_with_prices(spark, data_dir), "QQQ")
    return found.select(*KEY, "ticker", "pairs", "beta", "stock_return", "hedge_return", "beta_excess_return")


def window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each class would have returned with an earlier or later entry and exit."""
    return strategies.window_search(classify_legs(_legs(spark, data_dir)), _bars(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profit and drawdown of trading each index change once, in its latest version, against QQQ."""
    latest = changes.latest_versions(_legs(spark, data_dir), read_deliveries(spark, data_dir))
    prices = stored_prices(_bars(spark, data_dir))
    return strategies.strategy_backtest(enrich_events(classify_legs(latest), prices), prices)


def placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess returns beside those of the same tickers in earlier windows, to tell an effect from chance."""
    return strategies.placebo_test(*_priced_with_prices(spark, data_dir))


def trade_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess returns by the size of the estimated index trade against the ticker's usual turnover."""
    return strategies.trade_pressure(*_priced_with_prices(spark, data_dir, ("volume",)))


def result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each leg's reported return changed as files arrived, and which file changed it."""
    found = revisions.result_revisions(_legs(spark, data_dir), _bars(spark, data_dir), read_deliveries(spark, data_dir))
    return found.select(*KEY, "revision", "revised_by", "revised_at", "excess_return", "previous_excess_return")


def unpaired_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks without a bar file of their own, and how many of their legs other files could price."""
    return quality.unpaired_workbooks(read_deliveries(spark, data_dir), _priced(spark, data_dir, NoHedge(), diagnostics=True))


def input_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A dry run over both raw inputs: every fault by row, and the faulty rows set aside in full."""
    out = output_dir or fresh_folder(spark, "quarantine")
    tables = (
        ("announcements", read_announcements(spark, data_dir), quarantine.announcement_faults(), "sheet_row"),
        ("daily_bars", read_daily_bars(spark, data_dir), quarantine.bar_faults(), "row_in_file"),
    )
    events, bars = (
        quarantine.quarantine(raw, faults, f"{out}/{name}").select(
            F.lit(name).alias("table_name"), "delivery_id", F.col(row).alias("row_number"), "fault")
        for name, raw, faults, row in tables)
    return events.unionByName(bars)


# A study with stages of one's own -----------------------------------------------------------


def _load_tradable(announcements: DataFrame, raw_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    legs, bars = load_all(announcements, raw_bars)
    return legs.where("eff_date > ann_date"), bars.where("open > 0 AND close > 0")


def flag_by_median_distance(enriched: DataFrame, limit: float = 3.0) -> DataFrame:
    """Flag returns further from the class median than ``limit`` robust deviations.

    The deviation is 1.4826 times the median distance from the median, which a few extreme legs
    cannot inflate as they do a standard deviation.
    """
    legs = checkpointed(enriched, "legs-to-flag")
    keys = ["classification"]
    middle = stored_side(exact_quantiles(legs, "excess_return", [0.5], ["_m"], keys))
    apart = null_safe_join(legs, middle, keys, "left").withColumn("_apart", F.abs(F.col("excess_return") - F.col("_m")))
    spread = stored_side(exact_quantiles(apart.select(*keys, "_apart"), "_apart", [0.5], ["_d"], keys))
    flag = F.coalesce(F.col("_apart") > limit * 1.4826 * F.col("_d"), F.lit(False))
    return null_safe_join(apart, spread, keys, "left").select(*enriched.columns, flag.alias("is_outlier"))


def event_study_own_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study with every stage replaced: tradable bars only, classes by action, robust outliers."""
    own = Stages(
        load=_load_tradable,
        classify=lambda legs: legs.withColumn("classification", F.col("action")),
        enrich=lambda legs, bars: enrich_events(legs, bars, NoHedge()),
        flag=flag_by_median_distance,
    )
    flagged = run_event_study(read_announcements(spark, data_dir), read_daily_bars(spark, data_dir), stages=own, run_summary=False).flagged
    return flagged.select(
        *KEY, "ticker", "classification", "entry_date", "exit_date", "holding_period_trading_days", "excess_return",
        "first_day_return", "is_outlier")
