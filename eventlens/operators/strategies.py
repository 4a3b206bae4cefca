"""Can the index effect be traded: other holding windows, profit by day, chance, and the size of the trade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.returns import excess_return, holding_return, nan_to_null
from eventlens.operators.asof import sweep
from eventlens.operators.bars import collapse_bars
from eventlens.operators.enrich import leg_windows
from eventlens.operators.hedges import DEFAULT_BENCHMARK, Hedge, SingleBenchmarkHedge, normalize_symbol_text
from eventlens.operators.paths import WINDOW, holding_values
from eventlens.operators.quantiles import exact_quantiles, null_safe_join
from eventlens.operators.stats import measurable_legs
from eventlens.session import checkpointed, stored_side

ENTRY_SHIFTS = tuple(range(8))
EXIT_SHIFTS = (-7, 0, 7, 14, 21, 28)


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def _moved(c: str, shifts: Sequence[int]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias("shift"), (F.col(c) + _days(n)).alias("t")) for n in shifts]))


def window_search(
    classified: DataFrame,
    bars: DataFrame,
    entry_shifts: Sequence[int] = ENTRY_SHIFTS,
    exit_shifts: Sequence[int] = EXIT_SHIFTS,
    hedge: Hedge | None = None,
    stale_after: int = 7,
) -> DataFrame:
    """Results per class if legs were entered and left some days earlier or later.

    Each leg whose effective date follows its announcement is priced with ``entry_shift`` days added to
    the one and ``exit_shift`` to the other, for every pair of shifts. ``stale_legs`` counts the legs
    whose exit bar is more than ``stale_after`` days older than the moved effective date. Prices are
    looked up once per shift, not once per pair of shifts.
    """
    hedge = hedge or SingleBenchmarkHedge()
    legs = classified.where("eff_date > ann_date").select("classification", *WINDOW)
    windows = checkpointed(leg_windows(legs), "windows")
    both = windows.select("symbol", "eff_date", _moved("ann_date", entry_shifts)).select(
        "symbol", F.col("t").alias("ann_date"), _moved("eff_date", exit_shifts)).select("symbol", "ann_date", F.col("t").alias("eff_date"))
    probes = windows.select("*", F.lit(0).alias("role"), _moved("ann_date", entry_shifts)).unionByName(
        windows.select("*", F.lit(1).alias("role"), _moved("eff_date", exit_shifts)))
    asked = hedge.probes(both)
    if asked is not None:
        probes = probes.unionByName(asked.select("symbol", "t", F.lit(2).alias("role")), allowMissingColumns=True)
    found = checkpointed(sweep(collapse_bars(bars), probes), "asof-probes")

    own = [F.col("symbol"), F.col("ann_date").alias("_ann"), F.col("eff_date").alias("_eff")]
    entries = found.where("role = 0").select(
        *own, F.col("shift").alias("entry_shift"), F.col("t").alias("ann_date"),
        F.col("next_bar.date").alias("entry_date"), F.col("next_bar.open").alias("entry_open"))
    exits = found.where("role = 1").select(
        *own, F.col("shift").alias("exit_shift"), F.col("t").alias("eff_date"),
        F.col("prev_bar.date").alias("exit_date"), F.col("prev_bar.close").alias("exit_close"))
    pairs = entries.join(exits, ["symbol", "_ann", "_eff"]).where("exit_date >= entry_date").withColumn("valid", F.lit(True))
    answers = found.where("role = 2").select("symbol", "t", "next_bar", "prev_bar") if asked is not None else None
    priced = hedge.apply(pairs, bars, answers).select(
        F.col("symbol").alias("ticker"), F.col("_ann").alias("ann_date"), F.col("_eff").alias("eff_date"), "entry_shift", "exit_shift",
        excess_return(holding_return("entry_open", "exit_close"), F.col("hedge_return")).alias("excess_return"),
        (F.col("exit_date") < F.col("eff_date") - _days(stale_after)).alias("stale"))

    keys = ["classification", "entry_shift", "exit_shift"]
    m = checkpointed(measurable_legs(legs.join(priced, list(WINDOW))).select(*keys, "excess_return", "stale"), "measurable-legs")
    means = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("legs"), F.avg("excess_return").alias("mean_excess_return"),
        F.avg((F.col("excess_return") > 0).cast("double")).alias("win_rate"), F.count_if("stale").alias("stale_legs"))
    medians = exact_quantiles(m, "excess_return", [0.5], ["median_excess_return"], keys)
    return null_safe_join(means, medians, keys).select(
        *keys, "legs", "mean_excess_return", "median_excess_return", "win_rate", "stale_legs")


def strategy_backtest(enriched: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Profit and drawdown per class and calendar day if every leg were traded with one unit.

    ``enriched`` must be hedged with ``benchmark``. A position is worth its excess return since entry, by
    the last usable prices of each day, and on its last day the leg's own excess return. A day's profit
    is what the positions gained since their value before. Legs with a negative price are left out, and
    so are days on which no position of the class has a value. Only days, not legs, are put in order per
    class, and their number is bounded by the calendar.
    """
    first, last = F.to_date("entry_date"), F.to_date("exit_date")
    position = ["classification", *WINDOW, "entry_date", "exit_date", "entry_open", "hedge_entry_open", "excess_return"]
    positions = checkpointed(
        measurable_legs(enriched)
        .where(F.least("entry_open", "exit_close", "hedge_entry_open", "hedge_exit_close") >= 0)
        .groupBy(*position).agg(F.count(F.lit(1)).alias("_legs")), "positions")
    inside = (
        holding_values(positions, bars, benchmark)
        .where((F.col("close") >= 0) & (F.col("_hedge_close") >= 0) & F.col("_value").isNotNull() & (F.to_date("date") < last))
        .groupBy(*position, "_legs", F.to_date("date").alias("on"))
        .agg(F.max_by("_value", "date").alias("value"))
    )
    values = inside.unionByName(positions.select(*position, "_legs", last.alias("on"), F.col("excess_return").alias("value")))
    before = F.lag("value", 1, 0.0).over(Window.partitionBy(*position).orderBy("on"))
    profits = values.select(
        "classification", "on", ((F.col("value") - before) * F.col("_legs")).alias("profit"), F.lit(0).alias("opened"), F.lit(True).alias("valued"))
    turns = positions.select("classification", F.inline(F.array(
        F.struct(first.alias("on"), F.col("_legs").alias("opened")),
        F.struct(F.date_add(last, 1).alias("on"), (-F.col("_legs")).alias("opened")))))
    days = profits.unionByName(turns.withColumns({"profit": F.lit(0.0), "valued": F.lit(False)})).groupBy("classification", "on").agg(
        F.sum("profit").alias("profit"), F.sum("opened").alias("opened"), F.max("valued").alias("valued"))
    so_far = Window.partitionBy("classification").orderBy("on").rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumns({"positions": F.sum("opened").over(so_far), "running_profit": F.sum("profit").over(so_far)})
    peak = F.greatest(F.max("running_profit").over(so_far), F.lit(0.0))
    return running.withColumn("drawdown", peak - F.col("running_profit")).where("valued").select(
        "classification", F.col("on").alias("day"), "positions", "profit", "running_profit", "drawdown")


def placebo_test(enriched: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Each class's excess returns beside those of the same tickers in earlier windows of equal length.

    ``enriched`` must be hedged with ``benchmark``. A leg's earlier windows are its days from entry to exit
    moved back by whole weeks until they no longer touch the entry day, as far as both symbols have
    prices above 0 on the first and the last day. ``mean_rank`` is the mean share of them that returned
    less than the leg; chance alone gives about one half. Windows meet their prices by ticker and day, so
    a ticker in many legs spreads over many tasks.
    """
    entry, exit_ = F.to_date("entry_date"), F.to_date("exit_date")
    own = ["classification", "ticker", "entry_day", "length", "excess_return"]
    legs = measurable_legs(enriched).groupBy(
        "classification", "ticker", entry.alias("entry_day"), F.date_diff(exit_, entry).alias("length"), "excess_return",
    ).agg(F.count(F.lit(1)).alias("_legs"))

    daily = checkpointed(collapse_bars(bars).groupBy(F.col("symbol").alias("ticker"), F.to_date("date").alias("day")).agg(
        F.min_by("open", "date").alias("open"), F.max_by("close", "date").alias("close")), "daily-prices")
    hedge = stored_side(daily.where(F.col("ticker") == normalize_symbol_text(benchmark)).select(
        "day", F.col("open").alias("hedge_open"), F.col("close").alias("hedge_close")))
    both = daily.join(hedge, "day")
    starts = both.where("open > 0 AND hedge_open > 0").select("ticker", F.col("day").alias("start"), "open", "hedge_open")
    ends = both.where("close > 0 AND hedge_close > 0").select("ticker", F.col("day").alias("end"), "close", "hedge_close")

    nearest = F.floor(F.col("length") / 7) + 1
    furthest = F.floor(F.date_diff("entry_day", "first_start") / 7)
    weeks = F.when(furthest >= nearest, F.sequence(nearest, furthest))
    moved = (
        legs.join(starts.groupBy("ticker").agg(F.min("start").alias("first_start")), "ticker")
        .select(*own, "_legs", F.explode(weeks).alias("week"))
        .withColumn("start", F.date_sub("entry_day", (F.col("week") * 7).cast("int")))
        .withColumn("end", F.date_add("start", F.col("length")))
    )
    value = excess_return(holding_return("open", "close"), holding_return("hedge_open", "hedge_close"))
    ranked = (
        moved.join(starts, ["ticker", "start"]).join(ends, ["ticker", "end"]).withColumn("value", value)
        .groupBy(*own, "_legs")
        .agg(F.count(F.lit(1)).alias("windows"), F.avg("value").alias("placebo"),
             F.avg((F.col("value") < F.col("excess_return")).cast("double")).alias("rank"))
    )
    mean = lambda c: F.sum(F.col(c) * F.col("_legs")) / F.sum("_legs")
    return ranked.groupBy("classification").agg(
        F.sum("_legs").alias("legs"), F.sum(F.col("windows") * F.col("_legs")).alias("windows"),
        mean("excess_return").alias("mean_excess_return"), mean("placebo").alias("mean_placebo_return"), mean("rank").alias("mean_rank"))


def trade_pressure(enriched: DataFrame, bars: DataFrame, days: int = 20) -> DataFrame:
    """Excess returns by the size of the index trade against the ticker's usual daily turnover.

    Turnover is close times volume of the first line of each date; usual is its mean over the latest
    ``days`` dates with both above 0, up to the announcement. Legs without so many dates or without an
    estimated trade are left out. Each action's legs are cut into fifths by pressure, where equal
    pressures stay together. The cuts are exact, yet no task puts a whole action in order.
    """
    legs = checkpointed(measurable_legs(enriched).where(nan_to_null("trade_est_mm") > 0).select(
        "action", "ticker", "ann_date", "trade_est_mm", "excess_return"), "legs-with-trades")
    asked = stored_side(legs.select(F.col("ticker").alias("symbol"), F.col("ann_date").alias("date"), F.lit(1).alias("asked")).distinct())
    turnover = (
        collapse_bars(bars, also=("volume",)).join(asked, "symbol", "left_semi").where("close > 0 AND volume > 0")
        .select("symbol", "date", F.lit(0).alias("asked"), (F.col("close") * F.col("volume")).alias("turnover"))
    )
    latest = Window.partitionBy("symbol", "asked").orderBy("date").rowsBetween(1 - days, 0)
    so_far = Window.partitionBy("symbol").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    usual = F.when(F.col("asked") == 0, F.struct(F.avg("turnover").over(latest).alias("mean"), F.count("turnover").over(latest).alias("dates")))
    # Dealt by symbol once for both windows.
    known = (
        turnover.unionByName(asked, allowMissingColumns=True).repartition("symbol").withColumn("usual", usual)
        .withColumn("usual", F.last("usual", ignorenulls=True).over(so_far))
        .where((F.col("asked") == 1) & (F.col("usual.dates") == days))
        .select(F.col("symbol").alias("ticker"), F.col("date").alias("ann_date"), F.col("usual.mean").alias("usual"))
    )
    pressed = checkpointed(legs.join(known, ["ticker", "ann_date"]).select(
        "action", "excess_return", (F.col("trade_est_mm") * 1_000_000 / F.col("usual")).alias("pressure")), "pressed-legs")

    # A leg is past the i-th cut if at least i fifths of all legs have a lower pressure.
    cuts = [f"cut_{i}" for i in range(1, 5)]
    at = [lambda n, i=i: F.ceil(n * i / 5) - 1 for i in range(1, 5)]
    limits = stored_side(exact_quantiles(pressed, "pressure", at, cuts, ["action"]))
    past = sum((F.col(c) < F.col("pressure")).cast("int") for c in cuts)
    return pressed.join(limits, "action").groupBy("action", (past + 1).alias("fifth")).agg(
        F.count(F.lit(1)).alias("legs"), F.min("pressure").alias("min_pressure"), F.max("pressure").alias("max_pressure"),
        F.avg("excess_return").alias("mean_excess_return"), F.avg((F.col("excess_return") > 0).cast("double")).alias("win_rate"))
